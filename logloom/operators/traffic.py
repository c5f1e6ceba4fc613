"""Traffic percentiles, as hosting firms bill them."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from logloom.functions.times import utc_date

INTERVAL_SECONDS = 300


def monthly_p95(requests: DataFrame) -> DataFrame:
    """``host, month, total_bytes, peak_bytes, p95_bytes`` from ``host, ts, bytes``.

    A month is cut into five-minute intervals.  ``p95_bytes`` is the least traffic of an
    interval that at least 95 % of the month's intervals don't exceed; those without requests
    count as 0.  A host has at most 8,928 intervals a month, and a busy one is added up
    before each shuffle.
    """
    interval = F.floor(F.unix_seconds("ts") / INTERVAL_SECONDS)
    month = F.trunc(utc_date(F.timestamp_seconds(F.col("interval") * INTERVAL_SECONDS)), "month")
    traffic = requests.groupBy("host", interval.alias("interval")).agg(F.sum("bytes").alias("bytes"))
    months = traffic.groupBy("host", month.alias("month")).agg(
        F.sum("bytes").alias("total_bytes"), F.sort_array(F.collect_list("bytes"), asc=False).alias("busiest"))
    intervals = F.dayofmonth(F.last_day("month")) * int(86400 / INTERVAL_SECONDS)
    return months.select("host", "month", "total_bytes", F.get("busiest", F.lit(0)).alias("peak_bytes"),
                         F.coalesce(F.get("busiest", F.floor(intervals * 5 / 100).cast("int")),
                                    F.lit(0)).alias("p95_bytes"))
