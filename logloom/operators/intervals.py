"""Opening and closing events as intervals, and how many of them run at once.

A key with very many events is spread over its UTC days: a day holds at most one opening
and one closing event a second after repeats are merged, and days meet as one row each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from logloom.functions.times import utc_date


def paired_intervals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, start, end``: every opening event, with the closing one if that comes next.

    ``events`` has ``keys, ts, opens``.  At equal times closing events come first, and equal
    events count once.  ``end`` is null where another opening event, or none, comes next.
    """
    moments = events.select(*keys, "ts", "opens").distinct().withColumn("day", utc_date(F.col("ts")))
    event = F.struct("ts", "opens")  # false, which closes, sorts first
    within = moments.select(*keys, event.alias("this"), F.lead(event).over(
        Window.partitionBy(*keys, "day").orderBy("ts", "opens")).alias("next"))
    days = moments.groupBy(*keys, "day").agg(F.min(event).alias("first"), F.max(event).alias("this"))
    between = days.select(*keys, "this", F.lead("first").over(
        Window.partitionBy(*keys).orderBy("day")).alias("next"))
    return (within.where("next is not null").union(between).where("this.opens")
            .select(*keys, F.col("this.ts").alias("start"),
                    F.when(~F.col("next.opens"), F.col("next.ts")).alias("end")))


def peak_load(intervals: DataFrame, key: str) -> DataFrame:
    """``key, intervals, peak, peak_start``: most intervals in progress at once, and since when.

    An interval lasts from ``start`` up to but not including ``end``, in whole seconds.
    """
    step = F.explode(F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("change")),
                             F.struct(F.col("end").alias("ts"), F.lit(-1).alias("change"))))
    changes = (intervals.select(key, step.alias("step")).groupBy(key, F.col("step.ts").alias("ts"))
               .agg(F.sum("step.change").alias("change"),
                    F.count(F.when(F.col("step.change") > 0, 1)).alias("started"))
               .withColumn("day", utc_date(F.col("ts"))))
    levels = changes.withColumn("level", F.sum("change").over(
        Window.partitionBy(key, "day").orderBy("ts")))
    earliest_highest = F.max(F.struct("level", (-F.unix_seconds("ts")).alias("before")))
    days = levels.groupBy(key, "day").agg(F.sum("change").alias("change"), F.sum("started").alias("started"),
                                          earliest_highest.alias("top"))
    carried = F.coalesce(F.sum("change").over(
        Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = days.select(key, "started", F.struct(
        (F.col("top.level") + carried).alias("level"), F.col("top.before").alias("before")).alias("top"))
    best = tops.groupBy(key).agg(F.sum("started").alias("intervals"), F.max("top").alias("top"))
    return best.select(key, "intervals", F.col("top.level").alias("peak"),
                       F.timestamp_seconds(-F.col("top.before")).alias("peak_start"))


def _after_silence(start: str, previous: Column, silence_s: int) -> Column:
    """``start`` where nothing came before it for more than ``silence_s`` seconds, else null."""
    begins = previous.isNull() | (F.unix_seconds(start) - F.unix_seconds(previous) > silence_s)
    return F.when(begins, F.col(start))


def visits(requests: DataFrame, client: str, silence_s: int = 1800) -> DataFrame:
    """``client, visit_start, visit_end, requests, hosts`` of ``client, ts, host``.

    A visit ends where more than ``silence_s`` seconds pass without a request of the client.
    Requests are counted per second and host first, then joined to runs within each day, and
    the few runs of each day to visits.
    """
    seconds = (requests.groupBy(client, "ts", "host").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("day", utc_date(F.col("ts"))))
    day = Window.partitionBy(client, "day").orderBy("ts")
    runs = (seconds.withColumn("begin", _after_silence("ts", F.lag("ts").over(day), silence_s))
            .withColumn("run", F.max("begin").over(day))
            .groupBy(client, "run").agg(F.max("ts").alias("end"), F.sum("n").alias("n"),
                                        F.collect_set("host").alias("hosts")))
    days = Window.partitionBy(client).orderBy("run")
    return (runs.withColumn("begin", _after_silence("run", F.lag("end").over(days), silence_s))
            .withColumn("visit_start", F.max("begin").over(days))
            .groupBy(client, "visit_start")
            .agg(F.max("end").alias("visit_end"), F.sum("n").alias("requests"),
                 F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("bigint").alias("hosts")))
