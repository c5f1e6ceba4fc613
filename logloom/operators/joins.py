"""Join helpers: broadcast a side only when its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# rows above which a dimension is joined by shuffle instead of broadcast
DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; counts at most max_rows + 1."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it is small enough, else ``df`` for a shuffle join.

    Beyond the bound the planner picks a shuffled join and adaptive execution
    splits skewed partitions.
    """
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def row_hash(df: DataFrame):
    """A deterministic 64-bit hash of a row's hashable columns (maps excluded).

    Used to spread rows that share a key over several tasks; being a function
    of the row, it gives the same spread when a task is retried.
    """
    cols = [F.col(f.name) for f in df.schema.fields if "map<" not in f.dataType.simpleString()]
    return F.xxhash64(*cols) if cols else F.lit(0).cast("bigint")
