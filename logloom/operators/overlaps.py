"""Intervals of one key that overlap, by an equi-join on slices of time.

Every interval is listed in the slices that it touches, and only intervals in one slice are
compared.  A pair that shares several slices counts in the one where its overlap begins.  A key
with very many intervals is spread over its slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SLICE_SECONDS = 1800


def overlaps(intervals: DataFrame, key: str, place: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``key, place, other, start, seconds`` of each pair of intervals at different places that overlap.

    ``intervals`` has ``key, place, start, end`` and lasts from ``start`` up to but not including
    ``end``, in whole seconds.  The lesser place comes first.  ``start`` is the first shared moment
    and ``seconds`` the time shared.
    """
    at = lambda c: F.floor(F.unix_seconds(c) / slice_seconds)
    listed = intervals.where(F.col("end") > F.col("start")).select(
        key, place, "start", "end", F.explode(F.sequence(at("start"), F.floor(
            (F.unix_seconds("end") - 1) / slice_seconds))).alias("slice"))
    other = listed.select(key, "slice", F.col(place).alias("other"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"))
    start, end = F.greatest("start", "other_start"), F.least("end", "other_end")
    return (listed.join(other, [key, "slice"]).where((F.col(place) < F.col("other")) & (start < end)
                                                     & (at(start) == F.col("slice")))
            .select(key, place, "other", start.alias("start"),
                    (F.unix_seconds(end) - F.unix_seconds(start)).alias("seconds")))


def clashes(intervals: DataFrame, key: str, place: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """``key, clashes, pairs, first_clash, longest_seconds`` for each key in two places at once."""
    found = overlaps(intervals, key, place, slice_seconds).groupBy(key, place, "other").agg(
        F.count(F.lit(1)).alias("n"), F.min("start").alias("start"), F.max("seconds").alias("seconds"))
    return found.groupBy(key).agg(F.sum("n").alias("clashes"), F.count(F.lit(1)).alias("pairs"),
                                  F.min("start").alias("first_clash"), F.max("seconds").alias("longest_seconds"))
