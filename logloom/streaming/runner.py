"""Start streaming queries against a checkpoint and a keyed sink."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery



class LateRowsError(RuntimeError):
    """A watermark dropped rows, so the results are incomplete."""


BatchWriter = Callable[[DataFrame, int], None]


def skip_empty(write: BatchWriter) -> BatchWriter:
    """Wrap a batch writer so that empty micro-batches write nothing.

    The batch is persisted for the emptiness check and the write, so the
    micro-batch is computed once; lost blocks are recomputed from the source.
    """
    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if not batch.isEmpty():
                write(batch, batch_id)
        finally:
            batch.unpersist()
    return wrapped


def start(stream: DataFrame, write: BatchWriter, checkpoint: str, mode: str = "update",
          once: bool = True, interval: str | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``write`` on every micro-batch; progress and state go to ``checkpoint``.

    Offsets are committed only after ``write`` returns, so a failure replays the
    batch with the same id: writers that overwrite by batch id or upsert by key
    make the result exactly-once.  ``once=True`` processes what is available now
    and stops; otherwise batches run every ``interval``.
    """
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    if name:
        writer = writer.queryName(name)
    if once:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def run_available(stream: DataFrame, write: BatchWriter, checkpoint: str,
                  mode: str = "update") -> None:
    """Process everything available, then stop; errors of the query surface here.

    Rows that a watermark dropped as late are an error too.
    """
    query = start(stream, write, checkpoint, mode, once=True)
    late: dict[int, int] = {}
    running = True
    while running:  # the query remembers its latest batches only
        running = not query.awaitTermination(5)
        for batch in query.recentProgress:
            late[batch["batchId"]] = sum(s["numRowsDroppedByWatermark"] for s in batch["stateOperators"])
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    if sum(late.values()):
        raise LateRowsError(f"{sum(late.values())} rows came after the watermark and were dropped")
