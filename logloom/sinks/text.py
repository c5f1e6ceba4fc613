"""Delimited text output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from logloom.operators.joins import row_hash


def as_delimited(df: DataFrame, columns: Sequence[str], sep: str = ",") -> DataFrame:
    """One ``value`` column: the columns as text joined by ``sep``.

    ``concat_ws`` skips nulls, which would shift fields, so nulls become empty
    text first.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return df.select(F.concat_ws(sep, *parts).alias("value"))


def write_text(df: DataFrame, path: str, columns: Sequence[str] | None = None,
               sep: str = ",", mode: str = "errorifexists") -> None:
    """Write rows as delimited text part files; by default fails if ``path`` exists.

    A sorted DataFrame keeps its order across the part files.
    """
    as_delimited(df, columns or df.columns, sep).write.mode(mode).text(path)


def clustered_by(df: DataFrame, key: str) -> DataFrame:
    """Range-partition rows on the key plus a hash of the whole row.

    Each task then holds a contiguous run of keys, so a key's rows land in few
    files; a key too large for one task is split over several, because the
    hash orders rows inside it.
    """
    return df.repartitionByRange(F.col(key), row_hash(df))


def write_by_key(df: DataFrame, key: str, path: str, fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write each key's rows to its own ``key=<value>`` folder; no folder holds
    another key's rows."""
    clustered_by(df, key).write.mode(mode).partitionBy(key).format(fmt).save(path)
