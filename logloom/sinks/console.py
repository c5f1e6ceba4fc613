"""Previews for people: the head of a result, or of every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def preview(df: DataFrame, n: int = 20) -> None:
    """Print the first ``n`` rows of a result; ``limit`` stops the scan early."""
    df.limit(n).show(n, truncate=False)


def preview_stream(stream: DataFrame, n: int = 20, mode: str = "update",
                   interval: str | None = None) -> StreamingQuery:
    """Print the head of every micro-batch of a stream."""
    writer = stream.writeStream.format("console").outputMode(mode).option("numRows", n) \
        .option("truncate", False)
    if interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()
