"""Log-time parsing that never depends on the session time zone.

Each parser checks the text's exact shape with one regular expression and
parses it once with ``try_to_timestamp`` after appending a ``+0000`` offset, so
the instant is read as UTC whatever the session zone is.  The strict parser
rejects impossible dates such as 30 February instead of rolling them over.
Every input is referenced once per branch: Spark does not share work between
the branches of a conditional, so repeated references would repeat the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# 14 digits: yyyyMMddHHmmss
COMPACT_TIME = r"^[0-9]{14}\z"
# yyyy-MM-dd HH:mm:ss, zero-padded
ISO_SECOND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# localised game time: Y年M月D日,<weekday>,HH:mm:ss (month and day unpadded)
GAME_TIME = r"^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,.*,[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _utc(text: Column, pattern: str) -> Column:
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def compact_time(text: Column) -> Column:
    """``yyyyMMddHHmmss`` in UTC; null unless 14 digits forming a real time."""
    return F.when(text.rlike(COMPACT_TIME), _utc(text, "yyyyMMddHHmmss"))


def iso_second_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC; null for any other form or an impossible date."""
    return F.when(text.rlike(ISO_SECOND_TIME), _utc(text, "yyyy-MM-dd HH:mm:ss"))


def game_time(text: Column) -> Column:
    """``2016年2月1日,星期一,10:01:08`` in UTC; the weekday part is ignored."""
    # drop the free-text middle part: "2016年2月1日 10:01:08"
    core = F.regexp_replace(text, ",.*,", " ")
    return F.when(text.rlike(GAME_TIME), _utc(core, "yyyy年M月d日 HH:mm:ss"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_day_start(day: Column) -> Column:
    """Midnight UTC at the start of ``day``."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
