"""Intervals from opening and closing events: small cases, some of them across midnight."""

import datetime

from logloom.operators.intervals import paired_intervals, peak_load, visits


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(f"2026-03-{text}+00:00")


def seconds(rows):
    return sorted(tuple(int(v.timestamp()) if isinstance(v, datetime.datetime) else v for v in r)
                  for r in rows.collect())


def stamp(*row):
    return tuple(int(v.timestamp()) if isinstance(v, datetime.datetime) else v for v in row)


def test_an_opening_event_is_closed_by_the_next_event_only(spark):
    events = spark.createDataFrame([
        ("u", at("01 10:00:00"), True), ("u", at("01 10:05:00"), True), ("u", at("01 10:05:00"), True),
        ("u", at("01 10:20:00"), False), ("u", at("01 10:30:00"), False),
        ("u", at("01 23:50:00"), True), ("u", at("03 00:10:00"), False), ("u", at("03 00:10:00"), True),
    ], "user string, ts timestamp, opens boolean")
    found = paired_intervals(events, ["user"]).selectExpr("start", "coalesce(end, timestamp_seconds(0)) end")
    none = datetime.datetime.fromtimestamp(0, datetime.timezone.utc)
    assert seconds(found) == [
        stamp(at("01 10:00:00"), none), stamp(at("01 10:05:00"), at("01 10:20:00")),
        stamp(at("01 23:50:00"), at("03 00:10:00")), stamp(at("03 00:10:00"), none)]


def test_peak_load_counts_intervals_that_began_on_earlier_days(spark):
    intervals = spark.createDataFrame([
        ("a", at("01 08:00:00"), at("01 09:00:00")), ("a", at("01 08:30:00"), at("01 10:00:00")),
        ("a", at("01 09:00:00"), at("01 11:00:00")),
        ("b", at("01 22:00:00"), at("03 01:00:00")), ("b", at("02 05:00:00"), at("02 06:00:00")),
        ("b", at("03 00:30:00"), at("03 02:00:00")),
    ], "place string, start timestamp, end timestamp")
    assert seconds(peak_load(intervals, "place")) == [
        stamp("a", 3, 2, at("01 08:30:00")), stamp("b", 3, 2, at("02 05:00:00"))]


def test_a_visit_ends_after_more_than_half_an_hour_of_silence(spark):
    requests = spark.createDataFrame([
        (1, at("01 08:00:00"), "x"), (1, at("01 08:30:00"), "y"), (1, at("01 09:00:01"), None),
        (2, at("01 23:45:00"), "x"), (2, at("02 00:15:00"), "x"), (2, at("02 00:15:00"), "x"),
    ], "client long, ts timestamp, host string")
    assert seconds(visits(requests, "client")) == [
        stamp(1, at("01 08:00:00"), at("01 08:30:00"), 2, 2), stamp(1, at("01 09:00:01"), at("01 09:00:01"), 1, 0),
        stamp(2, at("01 23:45:00"), at("02 00:15:00"), 3, 1)]


def test_no_events_give_no_rows(spark):
    events = spark.createDataFrame([], "user string, ts timestamp, opens boolean")
    assert peak_load(paired_intervals(events, ["user"]), "user").isEmpty()
