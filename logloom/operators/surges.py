"""Hours that stand out from what is usual at their time of day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def median(values: Column) -> Column:
    """The median of an array without nulls; of an even number, the mean of the middle two."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / F.lit(2.0)


def surges(hourly: DataFrame, place: str, days: int, factor: float = 5.0) -> DataFrame:
    """``place, hour_start, hits, usual, spread`` of hours far above the usual for their time of day.

    ``hourly`` has a row ``place, hour, hits`` for each hour with hits; ``days`` counts the days
    observed, and hours without a row count as 0.  ``usual`` is the median over all days, and
    ``spread`` the median distance from it, so that single surges change neither.  An hour
    stands out if it exceeds the usual by ``factor`` times the spread, at least 1.  A place and
    time of day has one number for each day.
    """
    clock = F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24))
    grouped = hourly.groupBy(place, clock.alias("_clock")).agg(
        F.collect_list(F.struct("hour", "hits")).alias("_hours"))
    quiet = F.array_repeat(F.lit(0).cast("bigint"), F.greatest(F.lit(days) - F.size("_hours"), F.lit(0)))
    usual = grouped.withColumn("_all", F.concat("_hours.hits", quiet)).withColumn("usual", median(F.col("_all")))
    spread = median(F.transform("_all", lambda x: F.abs(x - F.col("usual"))))
    hours = usual.withColumn("spread", spread).select(place, "usual", "spread", F.inline("_hours"))
    return (hours.where(F.col("hits") > F.col("usual") + factor * F.greatest("spread", F.lit(1.0)))
            .select(place, F.col("hour").alias("hour_start"), "hits", "usual", "spread"))
