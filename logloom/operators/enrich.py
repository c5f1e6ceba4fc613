"""Table-level enrichments: each adds columns to a whole table or stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logloom.functions.codes import event_name
from logloom.functions.text import decode_utf8
from logloom.functions.times import game_time, iso_second_time, utc_date, utc_day_start
from logloom.sources.layouts import bind


def with_game_time(df: DataFrame, col: str, name: str = "ts") -> DataFrame:
    """Parse localised game times such as ``2016年2月1日,星期一,10:01:08`` (UTC)."""
    return bind(df, game_time(F.col(col)).alias(name))


def with_event_time(df: DataFrame, col: str, name: str = "ts", millis: str = "epoch_ms") -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` (UTC) and add epoch milliseconds."""
    return bind(df, iso_second_time(F.col(col)).alias(name)).withColumn(millis, F.unix_millis(F.col(name)))


def with_day_bounds(df: DataFrame, col: str = "ts", offset: int = 0) -> DataFrame:
    """Reporting ``day`` (UTC date shifted by ``offset`` days) with its
    ``day_start`` and exclusive ``day_end``."""
    return (df.withColumn("day", F.date_add(utc_date(F.col(col)), offset))
              .withColumn("day_start", utc_day_start(F.col("day")))
              .withColumn("day_end", utc_day_start(F.date_add("day", 1))))


def with_event_name(df: DataFrame, col: str = "event_type", name: str = "event_name") -> DataFrame:
    return df.withColumn(name, event_name(F.col(col)))


def decode_payloads(df: DataFrame, col: str = "value", name: str = "line",
                    drop: tuple[str, ...] = ("key",)) -> DataFrame:
    """Message bytes to text lines (U+FFFD for invalid UTF-8); drops the key."""
    out = df.withColumn(name, decode_utf8(F.col(col)))
    present = [c for c in drop if c in out.columns]
    return out.drop(*present)
