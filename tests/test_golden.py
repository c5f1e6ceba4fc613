"""Hand-worked cases for each operator, on small rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from logloom.operators import documents, stations
from logloom.sources import layouts

UTC = dt.timezone.utc


def ts(second):
    return dt.datetime.fromtimestamp(second, UTC)


# ------------------------------------------------------------------ dwell
STAYS = [("m1", "A", 20160327082400, 20160327170000), ("m1", "B", 20160327180000, 20160327231200),
         ("m2", "A", 20160327082500, 20160327180000), ("m2", "B", 20160327181000, 20160327235000),
         ("m1", "C", 20160327235000, 20160327235100)]


def _station_log(spark):
    rows = []
    for i, (m, s, enter, leave) in enumerate(STAYS):
        rows += [(2 * i, m, enter, s, "1"), (2 * i + 1, m, leave, s, "0")]
    return spark.createDataFrame(rows, "line_id long, mobile string, time long, station string, flag string")


def test_dwell_raw_and_parsed(spark):
    log = _station_log(spark)
    raw = {(r.mobile, r.station): r.dwell for r in stations.station_dwell(log).collect()}
    parsed = {(r.mobile, r.station): r.dwell for r in stations.station_dwell(log, "parsed").collect()}
    assert raw == {("m1", "A"): 87600, ("m1", "B"): 51200, ("m2", "A"): 97500, ("m2", "B"): 54000,
                   ("m1", "C"): 100}
    assert parsed == {("m1", "A"): 30960, ("m1", "B"): 18720, ("m2", "A"): 34500, ("m2", "B"): 20400,
                      ("m1", "C"): 60}


def test_join_before_ranking_drops_unknown_stations(spark):
    dwell = stations.station_dwell(_station_log(spark))
    sites = spark.createDataFrame([("B", 116.3, 39.9), ("C", 116.4, 39.8)],
                                  "station string, longitude double, latitude double")
    plain = {r.station for r in stations.top_stations(dwell, 2).collect() if r.mobile == "m1"}
    joined = {r.station for r in stations.top_stations_with_coords(dwell, sites, 2).collect() if r.mobile == "m1"}
    assert plain == {"A", "B"}
    assert joined == {"B", "C"}


def test_station_parser_quarantines_broken_lines(spark):
    lines = spark.createDataFrame(
        [(1, "100,20260301080000,AB,1"), (2, "100,2026-03-01T08:00:00,AB,1"), (3, ""),
         (4, "100, 20260301080000,AB,0"), (5, "100,20260301080000,AB")], "line_id long, value string")
    parsed = layouts.parse_station_log(lines)
    assert [tuple(r) for r in parsed.rows.collect()] == [(1, "100", 20260301080000, "AB", "1")]
    assert sorted(r.line_id for r in parsed.rejects.collect()) == [2, 3, 4, 5]


# ------------------------------------------------------------------ addresses
# one line of the range-table layout (sample values)
RULE = "1.2.0.0|1.2.1.255|16908288|16908799|亚洲|中国|福建|福州||电信|350100|China|CN|119.306239|26.075302"


# ------------------------------------------------------------------ game KPIs
def _game_line(code, day, hms, user, bom=False):
    text = f"{code}|2016年2月{day}日,星期一,{hms}|10.0.0.1|{user}|法师|男|1|0|0/800"
    return ("\ufeff" if bom else "") + text


# ------------------------------------------------------------------ detectors
USES = {"a": [0, 1, 2, 3, 4], "b": [0, 5, 10, 15, 20], "c": [0, 1, 2], "d": [0, 1, 3], "e": [0, 0],
        "f": [0, 10, 20, 30, 50]}


def _uses(spark):
    rows = [(0, i, u, 1_000_000_000 + s * 1000, ts(105)) for u, secs in USES.items() for i, s in enumerate(secs)]
    return spark.createDataFrame(rows, "partition int, offset long, user string, event_ms long, arrival_ts timestamp")


def test_access_document_count(spark):
    rows = [(f"{t}-{s}", (t, s), "ip", "u") for t in (1, 2) for s in range(1463998396, 1463998401)]
    rows.append(("null-access", None, "ip", "u"))
    docs = spark.createDataFrame(rows, "doc_id string, access struct<type:int,time:bigint>, client_ip string, url string")
    assert documents.count_matching(docs, 1, 1463998396, 1463998398).first().cnt == 3


def test_composite_keys_keep_fields_in_place(spark):
    from logloom.functions.text import composite_key, prefix_key

    df = spark.createDataFrame([("m1", "s1", 5), (None, "s2", 7)], "a string, b string, n long")
    keys = [r[0] for r in df.select(composite_key(F.col("a"), F.col("b"), F.col("n"))).collect()]
    assert keys == ["m1_s1_5", "_s2_7"]
    assert df.select(prefix_key(F.lit("abcdefghijklmn"), 10, F.col("b"))).first()[0] == "abcdefghij_s1"


def test_parse_by_layout_name_and_error_modes(spark):
    from logloom.sources.layouts import MalformedInputError, parse_delimited

    lines = spark.createDataFrame([(1, "20260301000000|1.2.3.4"), (2, "no-address")], "line_id long, value string")
    assert parse_delimited(lines, "gateway_log", "drop").count() == 1
    assert parse_delimited(lines, "gateway_log").rejects.count() == 1
    nulls = sorted(parse_delimited(lines, "gateway_log", "null").collect(), key=lambda r: r.line_id)
    assert [(r.line_id, r.ip) for r in nulls] == [(1, "1.2.3.4"), (2, None)]
    with pytest.raises(MalformedInputError):
        parse_delimited(lines, "gateway_log", "fail")


def test_enrichments(spark):
    from logloom.operators.enrich import decode_payloads, with_day_bounds, with_event_name, with_event_time

    # the body ends in a deliberately invalid UTF-8 byte, made up for the test
    df = spark.createDataFrame([("11", "2026-03-01 10:00:00", bytearray(b"ok\xff"), b"k")],
                               "event_type string, t string, value binary, key binary")
    row = with_event_name(with_day_bounds(with_event_time(df, "t"), "ts", -1)).transform(decode_payloads).first()
    assert row.epoch_ms == 1772359200000 and row.day == dt.date(2026, 2, 28)
    assert row.day_start == dt.datetime(2026, 2, 28) and row.day_end == dt.datetime(2026, 3, 1)
    assert row.event_name == "divine_protection" and row.line == "ok�" and "key" not in row.asDict()


def test_parsed_clock_reads_the_time_as_written(spark):
    lines = spark.createDataFrame(
        [(1, "m,20160327082400,A,1"), (2, "m,20160327170000,A,0"), (3, "m,020160327180000,A,0")],
        "line_id long, value string")
    log = layouts.parse_station_log(lines, keep_time_text=True).rows
    assert log.count() == 3  # a digit string fitting a bigint is a valid raw time
    parsed = stations.station_dwell(log, "parsed").first()
    assert parsed.dwell == 30960  # the 15-digit time is not a clock time and drops out
