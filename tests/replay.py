"""Replay a table as a sequence of parquet files, in arrival order, for file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def write_in_chunks(df: DataFrame, folder: str, chunks: int, order: str = "arrival_ts",
                    first: int = 0, last: int | None = None) -> None:
    """Append chunks ``first..last-1`` of ``df`` (split by ``order``) as separate files."""
    # a test-sized table: one ordered window over it is fine here
    tagged = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(order)) - 1).cache()
    for c in range(first, chunks if last is None else last):
        tagged.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode("append").parquet(folder)
    tagged.unpersist()
