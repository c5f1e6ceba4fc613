"""Players who fall silent, found while they are still away.

Each player's events are joined to runs without a silence between them.  Only the first and
last time of each open run are kept as state.  A timer waits for the end of the silence; when
the log passes it, the run is reported and forgotten, so a player who is away costs nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StatefulProcessor

def joined_runs(runs: Sequence[tuple[int, int]], silence: int) -> list[tuple[int, int]]:
    """Join ``(first, last)`` runs that lie at most ``silence`` apart."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first - joined[-1][1] <= silence:
            joined[-1] = joined[-1][0], max(last, joined[-1][1])
        else:
            joined.append((first, last))
    return joined


class _Silences(StatefulProcessor):
    """Keeps a key's open runs, in seconds, and a timer for each."""

    def __init__(self, keys: list[str], seconds: int):
        self.keys, self.seconds = keys, seconds

    def init(self, handle) -> None:
        self.handle = handle
        self.runs = handle.getListState("runs", "first long, last long")

    def _due(self, last: int) -> int:
        # timers fire once the log has passed them: this one when ``seconds`` have gone by
        return (last + self.seconds) * 1000 - 1

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        known = list(self.runs.get())
        runs = known
        for frame in rows:
            runs = joined_runs([*runs, *((t, t) for t in frame["second"].unique().tolist())], self.seconds)
        self.runs.put(runs)
        for _, last in set(runs) - set(known):
            self.handle.registerTimer(self._due(last))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        due = expiredTimerInfo.getExpiryTimeInMs()
        runs = list(self.runs.get())
        ended = [run for run in runs if self._due(run[1]) == due]
        if ended:
            left = [run for run in runs if run not in ended]
            self.runs.put(left) if left else self.runs.clear()
            yield pd.DataFrame({**dict(zip(self.keys, ([k] for k in key))), "second": [ended[0][1]]})

    def close(self) -> None:
        pass


def silences(events: DataFrame, keys: Sequence[str], seconds: int, lateness: str = "1 second") -> DataFrame:
    """``keys, last_ts, alert_ts``: events that no other of their key follows within ``seconds``.

    ``events`` is a stream of ``keys`` (strings) and ``ts`` in whole seconds.  A row comes as soon
    as the stream holds an event of any key more than ``seconds`` later, and ``lateness`` has
    passed.  Start it within ``rocksdb_state``.
    """
    keys = list(keys)
    output = ", ".join(f"`{k}` string" for k in keys) + ", second long"
    found = (events.withWatermark("ts", lateness).select(*keys, "ts", F.unix_seconds("ts").alias("second"))
             .groupBy(*keys).transformWithStateInPandas(
                 _Silences(keys, seconds), outputStructType=output, outputMode="Append", timeMode="EventTime"))
    return found.select(*keys, F.timestamp_seconds("second").alias("last_ts"),
                        F.timestamp_seconds(F.col("second") + seconds).alias("alert_ts"))
