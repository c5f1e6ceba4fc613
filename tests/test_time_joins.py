"""Joins and baselines over time against plain Python, on small rows made up for the tests."""

import datetime
import random
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql import functions as F

from logloom.operators.daily_sketches import active_and_gone, daily_users
from logloom.operators.nearest import with_latest
from logloom.operators.overlaps import clashes
from logloom.operators.surges import surges
from logloom.operators.traffic import monthly_p95

SECOND = "timestamp_seconds(t) AS ts"


@pytest.mark.parametrize("bin_seconds", [1, 7, 1000])
def test_latest_earlier_event(spark, bin_seconds):
    pick = random.Random(1)
    key = lambda: pick.choice(["busy", "busy", "busy", "a", "b", None])
    known = [(key(), pick.randint(0, 60), i, pick.choice(["x", None])) for i in range(150)]
    asked = [(key(), pick.randint(-5, 70), i) for i in range(150)]
    got = with_latest(spark.createDataFrame(asked, "k string, t long, id long").selectExpr("k", SECOND, "id"),
                      spark.createDataFrame(known, "k string, t long, n long, v string").selectExpr("k", SECOND, "n", "v"),
                      ["k"], "ts", "was", bin_seconds)
    found = {r.id: (r.was.ts.timestamp(), r.was.n, r.was.v) if r.was else None for r in got.collect()}
    assert found == {i: max(((t, n, v) for k, t, n, v in known if k == key and t <= at), key=lambda x: x[:2],
                            default=None) for key, at, i in asked}


@pytest.mark.parametrize("slice_seconds", [1, 10, 10_000])
def test_pairs_of_overlapping_stays_count_once(spark, slice_seconds):
    pick = random.Random(2)
    rows = []
    for _ in range(200):
        start = pick.randint(0, 300)
        rows.append((pick.choice("hhhab"), pick.choice("xyz"), start, start + pick.randint(0, 40)))
    table = spark.createDataFrame(rows, "k string, place string, s long, e long").selectExpr(
        "k", "place", "timestamp_seconds(s) AS start", "timestamp_seconds(e) AS end")
    shared = defaultdict(list)
    for i, (k, p, s, e) in enumerate(rows):
        for k2, p2, s2, e2 in rows[i + 1:]:
            if k == k2 and p != p2 and max(s, s2) < min(e, e2):
                shared[k].append((max(s, s2), min(e, e2) - max(s, s2), frozenset((p, p2))))
    got = {r.k: (r.clashes, r.pairs, r.first_clash.timestamp(), r.longest_seconds)
           for r in clashes(table, "k", "place", slice_seconds).collect()}
    assert got == {k: (len(v), len({p for *_, p in v}), min(v)[0], max(n for _, n, _ in v)) for k, v in shared.items()}


def test_planted_surges_are_found_and_steady_hours_are_not(spark):
    pick, days = random.Random(3), 9
    hits = {("steady", d, h): 100 for d in range(days) for h in range(24)}
    hits |= {("noisy", d, h): 50 + 10 * h + pick.randint(-5, 5) for d in range(days) for h in range(24)}
    hits[("noisy", 4, 20)] += 400
    hits[("rare", 2, 3)] = 6  # usually none, and one more than the least spread allows
    hits[("rare", 2, 4)] = 5
    table = spark.createDataFrame([(p, (d * 24 + h) * 3600, n) for (p, d, h), n in hits.items()],
                                  "place string, s long, hits long").selectExpr(
                                      "place", "timestamp_seconds(s) AS hour", "hits")
    got = {(r.place, r.hour_start.timestamp() / 3600): (r.hits, r.usual, r.spread)
           for r in surges(table, "place", days).collect()}
    expected = {}
    for (place, d, h), n in hits.items():
        row = [hits.get((place, x, h), 0) for x in range(days)]
        usual = median(row)
        spread = median(abs(x - usual) for x in row)
        if n > usual + 5 * max(spread, 1):
            expected[place, d * 24 + h] = n, usual, spread
    assert got == expected and {("noisy", 116), ("rare", 51)} <= set(got)
    assert not any(place == "steady" or (place, at) == ("rare", 52) for place, at in got)


@pytest.mark.parametrize("busy", [446, 447, 8928])
def test_the_95th_percentile_counts_silent_intervals(spark, busy):
    march = int(datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc).timestamp())
    requests = spark.range(busy).select(F.lit("h").alias("host"), F.timestamp_seconds(
        F.lit(march) + F.col("id") * 300).alias("ts"), (F.col("id") + 1).alias("bytes"))
    row = monthly_p95(requests).first()
    traffic = sorted([*range(1, busy + 1), *[0] * (8928 - busy)])
    least = next(v for i, v in enumerate(traffic, 1) if i >= 0.95 * 8928)
    assert (row.month, row.total_bytes, row.peak_bytes, row.p95_bytes) == (
        datetime.date(2026, 3, 1), sum(traffic), busy, least)


def test_ranges_of_days_are_estimated_within_five_percent(spark):
    size, days = 40_000, 12
    # user i is active for four days from day i % days on, which wraps around
    events = spark.range(size).select(F.concat(F.lit("user"), "id").alias("user"), F.explode(F.expr(
        f"transform(sequence(0, 3), x -> date_add(DATE'2026-03-01', int((id + x) % {days})))")).alias("day"))
    active = [{(d - x) % days for x in range(4)} for d in range(days)]
    share = size / days
    rows = active_and_gone(daily_users(events)).collect()
    assert len(rows) == days * (days + 1) // 2
    for r in rows:
        first, last = r.first_day.day - 1, r.last_day.day - 1
        here = set().union(*active[first:last + 1])
        later = set().union(*active[last + 1:last + 8])
        assert abs(r.active - len(here) * share) <= 0.05 * len(here) * share
        assert abs(r.gone - len(here - later) * share) <= 0.05 * len(here | later) * share
