"""Delimited record layouts: raw lines in, typed rows and quarantined lines out.

Each parser takes a DataFrame of lines (an id column and a ``value`` text) and
returns :class:`Parsed`: the typed rows of valid lines and the rejected lines,
kept whole so that a job can store them for inspection.  Every line lands in
exactly one of the two.  Parsing uses ``split`` with no limit (trailing empty
fields count), ``get`` (null past the end) and ``try_cast``/regular-expression
checks, so no malformed line can fail a job.  The same functions accept
streaming DataFrames.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from logloom.functions.text import decode_utf8
from logloom.functions.times import compact_time, game_time, iso_second_time

PIPE = r"\|"
TAB = "\t"
COMMA = ","

ASCII_DIGITS = r"^[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BYTE_ORDER_MARK = "\ufeff"
REJECT_PREFIX = "_reject_"


class Parsed(NamedTuple):
    rows: DataFrame
    rejects: DataFrame
    # every line once: ``_valid``, the typed columns, and the rejected line's
    # columns prefixed ``_reject_`` (null on valid lines); written with
    # ``partitionBy("_valid")`` it stores rows and quarantine in one pass
    flagged: DataFrame | None = None


def fields(value: Column, sep: str) -> Column:
    return F.split(value, sep, -1)


def bind(df: DataFrame, *cols: Column) -> DataFrame:
    """Add computed columns that later filters cannot recompute.

    A filter on a computed column is pushed below the projection that computes
    it, with the expression copied in, so a parse would run twice per row.
    Columns produced by a one-element ``inline`` generator are attributes to
    every operator above it, so each expression is evaluated once.
    """
    return df.select("*", F.inline(F.array(F.struct(*cols))))


def field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _partition(df: DataFrame, valid: Column, keep: list[Column],
               reject_cols: list[str]) -> Parsed:
    flagged = bind(df, F.coalesce(valid, F.lit(False)).alias("_valid"))
    rows = flagged.where(F.col("_valid")).select(*keep)
    rejects = flagged.where(~F.col("_valid")).select(*reject_cols)
    bad = [F.when(~F.col("_valid"), F.col(c)).alias(f"{REJECT_PREFIX}{c}") for c in reject_cols]
    both = flagged.select("_valid", *keep, *bad)
    return Parsed(rows, rejects, both)


def strip_bom(value: Column) -> Column:
    """Drop one leading U+FEFF; text readers only strip it at the start of a file."""
    return F.when(value.startswith(BYTE_ORDER_MARK), F.substring(value, 2, 1 << 30)).otherwise(value)


# ---------------------------------------------------------------- web access log
def parse_url_log(lines: DataFrame) -> Parsed:
    """Tab layout: 0 time ``yyyyMMddHHmmss``, 1 URL, 2 client IP, 3 status.

    Lines with fewer than two fields have no URL and are quarantined.
    """
    df = bind(lines, fields(F.col("value"), TAB).alias("_f"))
    keep = [
        F.col("line_id"),
        compact_time(field(F.col("_f"), 0)).alias("log_time"),
        field(F.col("_f"), 1).alias("url"),
        field(F.col("_f"), 2).alias("client_ip"),
        field(F.col("_f"), 3).try_cast("int").alias("status"),
    ]
    return _partition(df, F.size("_f") >= 2, keep, ["line_id", "value"])


def url_field(lines: DataFrame) -> DataFrame:
    """``line_id, url`` for every web log line that has a URL field."""
    return parse_url_log(lines).rows.select("line_id", "url")


# ---------------------------------------------------------------- gateway log
def parse_gateway_log(lines: DataFrame) -> Parsed:
    """Pipe layout: 0 time, 1 client IPv4, 2 host, 3 path, 4 status, 5 bytes, 6 agent."""
    df = bind(lines, fields(F.col("value"), PIPE).alias("_f"))
    keep = [
        F.col("line_id"),
        compact_time(field(F.col("_f"), 0)).alias("log_time"),
        field(F.col("_f"), 1).alias("ip"),
        field(F.col("_f"), 2).alias("host"),
        field(F.col("_f"), 4).try_cast("int").alias("status"),
    ]
    return _partition(df, F.size("_f") >= 2, keep, ["line_id", "value"])


def gateway_addresses(lines: DataFrame) -> DataFrame:
    """``line_id, ip`` for every gateway line with an address field; a narrow scan."""
    df = bind(lines.select("line_id", "value"), fields(F.col("value"), PIPE).alias("_f"))
    return df.where(F.size("_f") >= 2).select("line_id", field(F.col("_f"), 1).alias("ip"))


def gateway_traffic(lines: DataFrame) -> DataFrame:
    """``host, ts, bytes`` of gateway lines with a real time, a host and a size of up to 12 digits.

    Hosts are given in lower case; only ASCII letters change.
    """
    df = bind(lines.select("value"), fields(F.col("value"), PIPE).alias("_f"))
    host, size = field(F.col("_f"), 2), field(F.col("_f"), 5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return df.select(F.translate(host, letters, letters.lower()).alias("host"),
                     compact_time(field(F.col("_f"), 0)).alias("ts"),
                     F.when(size.rlike(r"^[0-9]{1,12}\z"), size.try_cast("bigint")).alias("bytes")
                     ).where("host != '' AND ts IS NOT NULL AND bytes IS NOT NULL")


# ---------------------------------------------------------------- IP range table
def parse_ip_rules(lines: DataFrame) -> Parsed:
    """Pipe layout of 15 fields; 2 start_num, 3 end_num, 6 province, 7 city, 9 ISP.

    Valid lines have 7+ fields and integer bounds with start <= end; the header
    and broken lines are quarantined.
    """
    df = bind(lines, fields(F.col("value"), PIPE).alias("_f")).select(
        "line_id", "value", "_f",
        field(F.col("_f"), 2).try_cast("bigint").alias("start_num"),
        field(F.col("_f"), 3).try_cast("bigint").alias("end_num"),
    )
    valid = (F.size("_f") >= 7) & F.col("start_num").isNotNull() & F.col("end_num").isNotNull() \
        & (F.col("start_num") <= F.col("end_num"))
    keep = [
        F.col("line_id"), F.col("start_num"), F.col("end_num"),
        field(F.col("_f"), 6).alias("province"),
        field(F.col("_f"), 7).alias("city"),
        field(F.col("_f"), 9).alias("isp"),
    ]
    return _partition(df, valid, keep, ["line_id", "value"])


# ---------------------------------------------------------------- cell stations
def parse_station_log(lines: DataFrame, keep_time_text: bool = False) -> Parsed:
    """Comma layout: 0 mobile, 1 time (digits), 2 station, 3 flag (``1`` enters).

    Fields are kept untrimmed; the time is the written number as a ``bigint``.
    ``keep_time_text`` adds ``time_text``, the field as written, for readers
    that interpret it as a clock time.
    """
    df = bind(lines, fields(F.col("value"), COMMA).alias("_f")).select(
        "line_id", "value", "_f", field(F.col("_f"), 1).alias("_t"))
    time_num = F.col("_t").try_cast("bigint")
    valid = (F.size("_f") >= 4) & F.col("_t").rlike(ASCII_DIGITS) & time_num.isNotNull()
    keep = [
        F.col("line_id"),
        field(F.col("_f"), 0).alias("mobile"),
        time_num.alias("time"),
        field(F.col("_f"), 2).alias("station"),
        field(F.col("_f"), 3).alias("flag"),
    ] + ([F.col("_t").alias("time_text")] if keep_time_text else [])
    return _partition(df, valid, keep, ["line_id", "value"])


def parse_station_info(lines: DataFrame) -> Parsed:
    """Comma layout: 0 station, 1 longitude, 2 latitude (decimal numbers)."""
    df = bind(lines, fields(F.col("value"), COMMA).alias("_f")).select(
        "line_id", "value", "_f",
        field(F.col("_f"), 1).alias("_lon"), field(F.col("_f"), 2).alias("_lat"))
    valid = (F.size("_f") >= 3) & F.col("_lon").rlike(DECIMAL_NUMBER) & F.col("_lat").rlike(DECIMAL_NUMBER)
    keep = [
        F.col("line_id"),
        field(F.col("_f"), 0).alias("station"),
        F.col("_lon").try_cast("double").alias("longitude"),
        F.col("_lat").try_cast("double").alias("latitude"),
    ]
    return _partition(df, valid, keep, ["line_id", "value"])


# ---------------------------------------------------------------- game log
def game_fields(lines: DataFrame) -> DataFrame:
    return bind(lines, fields(strip_bom(F.col("value")), PIPE).alias("_f"))


def parse_game_log(lines: DataFrame) -> Parsed:
    """Pipe layout: 0 event code, 1 localised time, 2 IP, 3 user, 4 class, ...

    A leading byte-order mark is dropped on every line.  Valid lines have 4+
    fields and a real time; codes and user names are kept exactly as written.
    """
    df = bind(game_fields(lines), game_time(field(F.col("_f"), 1)).alias("_ts"))
    keep = [
        F.col("line_id"), F.col("path"),
        field(F.col("_f"), 0).alias("event_type"),
        F.col("_ts").alias("ts"),
        field(F.col("_f"), 2).alias("ip"),
        field(F.col("_f"), 3).alias("user"),
    ]
    return _partition(df, (F.size("_f") >= 4) & F.col("_ts").isNotNull(), keep, ["line_id", "value"])


def game_log_times(lines: DataFrame) -> DataFrame:
    """``line_id, raw, ts`` for every game line with 2+ fields; ts null if not a real time."""
    df = game_fields(lines).where(F.size("_f") >= 2)
    raw = field(F.col("_f"), 1)
    return df.select("line_id", raw.alias("raw"), game_time(raw).alias("ts"))


# ---------------------------------------------------------------- item-use records
def item_fields(records: DataFrame) -> DataFrame:
    """Decode record bytes and split them on tabs into ``_f``."""
    decoded = bind(records, decode_utf8(F.col("value")).alias("line"))
    return bind(decoded, fields(F.col("line"), TAB).alias("_f"))


def parse_item_log(records: DataFrame) -> Parsed:
    """Tab layout of 13+ fields: 3 event code, 7 user, 8 item, 12 logged time.

    ``event_ms`` is the logged time (``yyyy-MM-dd HH:mm:ss``, UTC) in epoch ms.
    Short records and bad or empty times are quarantined with partition, offset
    and the decoded line.
    """
    df = bind(item_fields(records), iso_second_time(field(F.col("_f"), 12)).alias("_ts"))
    keep = [
        F.col("partition"), F.col("offset"),
        field(F.col("_f"), 3).alias("event_type"),
        field(F.col("_f"), 7).alias("user"),
        field(F.col("_f"), 8).alias("item"),
        F.unix_millis(F.col("_ts")).alias("event_ms"),
        F.col("arrival_ts"),
    ]
    valid = (F.size("_f") >= 13) & F.col("_ts").isNotNull()
    return _partition(df, valid, keep, ["partition", "offset", "line"])


def item_event_times(records: DataFrame) -> DataFrame:
    """``partition, offset, raw, ts, epoch_ms`` for records with 13+ fields."""
    df = item_fields(records).where(F.size("_f") >= 13)
    raw = field(F.col("_f"), 12)
    ts = iso_second_time(raw)
    return df.select("partition", "offset", raw.alias("raw"), ts.alias("ts"),
                     F.unix_millis(ts).alias("epoch_ms"))


# ---------------------------------------------------------------- by name
PARSERS = {
    "url_log": parse_url_log,
    "gateway_log": parse_gateway_log,
    "ip_rules": parse_ip_rules,
    "station_log": parse_station_log,
    "station_info": parse_station_info,
    "game_log": parse_game_log,
    "item_log": parse_item_log,
}

QUARANTINE = "quarantine"
DROP = "drop"
FAIL = "fail"
NULLS = "null"


class MalformedInputError(ValueError):
    """Raised by ``on_error="fail"`` when some input lines do not parse."""


def parse_delimited(lines: DataFrame, layout: str, on_error: str = QUARANTINE):
    """Parse ``lines`` with the named layout.

    ``on_error`` decides what happens to lines that do not parse:
    ``quarantine`` returns :class:`Parsed` (rows and rejected lines),
    ``drop`` returns only the valid rows, ``fail`` raises
    :class:`MalformedInputError` if any line is rejected (one extra pass over the
    input), and ``null`` keeps a row for every line, with null typed fields for
    rejected ones.
    """
    parsed = PARSERS[layout](lines)
    if on_error == QUARANTINE:
        return parsed
    if on_error == DROP:
        return parsed.rows
    if on_error == FAIL:
        bad = parsed.rejects.limit(5).collect()
        if bad:
            raise MalformedInputError(f"{layout}: lines that do not parse, for example {bad}")
        return parsed.rows
    if on_error == NULLS:
        ids = [c for c in parsed.rejects.columns if c in parsed.rows.columns]
        blanks = parsed.rejects.select(*ids)
        return parsed.rows.unionByName(blanks, allowMissingColumns=True)
    raise ValueError(f"on_error must be one of {QUARANTINE}, {DROP}, {FAIL}, {NULLS}")
