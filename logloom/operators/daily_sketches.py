"""Distinct users of any range of days, from one small summary for each day.

A theta sketch keeps a fixed number of the least hashes of a set.  Sketches can be merged and
subtracted, so the log is read once, and later questions only read the summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# 8,192 hashes: at most 64 KB a day, and a standard error of about 1 %
LG_ENTRIES = 13


def daily_users(events: DataFrame) -> DataFrame:
    """``day, users``: a sketch of each day's distinct users, merged within map tasks first."""
    return events.groupBy("day").agg(F.theta_sketch_agg("user", LG_ENTRIES).alias("users"))


def active_and_gone(summaries: DataFrame, away_days: int = 7) -> DataFrame:
    """``first_day, last_day, active, gone`` for each pair of days in ``summaries``.

    ``active`` estimates the distinct users from ``first_day`` to ``last_day``, and ``gone`` those
    of them who are not seen in the ``away_days`` days after.  Both windows hold one row a day.
    """
    merged = F.theta_union_agg("users", F.lit(LG_ENTRIES))
    calendar = Window.orderBy(F.unix_date("day"))
    later = summaries.withColumn("later", merged.over(calendar.rangeBetween(1, away_days))).withColumn(
        "start", F.min("day").over(calendar))
    ranges = later.withColumn("first_day", F.explode(F.sequence("start", "day"))).join(
        summaries.select(F.col("day").alias("first_day")), "first_day", "left_semi")
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    users = ranges.withColumn("users", merged.over(so_far))
    left = F.when(F.col("later").isNull(), F.col("users")).otherwise(F.theta_difference("users", "later"))
    return users.select("first_day", F.col("day").alias("last_day"),
                        F.theta_sketch_estimate("users").alias("active"), F.theta_sketch_estimate(left).alias("gone"))
