"""Row filters for parsed event logs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, functions as F


def utc_instant(value) -> Column:
    """A timestamp literal; naive datetimes and ISO strings are read as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if isinstance(value, datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


_ts = utc_instant


def in_time_range(df: DataFrame, start, end, ts: str = "ts") -> DataFrame:
    """Half-open ``start <= ts < end``."""
    return df.where((F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))


def of_event_type(df: DataFrame, code: str, col: str = "event_type") -> DataFrame:
    """Exact string equality: ``01`` and `` 1`` differ from ``1``."""
    return df.where(F.col(col) == code)


def of_event_types(df: DataFrame, codes: Sequence[str], col: str = "event_type") -> DataFrame:
    """Any of ``codes``; an empty list keeps nothing."""
    if not codes:
        return df.where(F.lit(False))
    return df.where(F.col(col).isin(list(codes)))


def of_type_in_range(df: DataFrame, code: str, start, end, ts: str = "ts",
                     col: str = "event_type") -> DataFrame:
    return df.where((F.col(col) == code) & (F.col(ts) >= _ts(start)) & (F.col(ts) < _ts(end)))
