"""As-of join: each event with the latest earlier one of its key.

There is no join.  Both sides share one window over a key's hour, so a very busy key is
spread over its hours.  An hour also gets the latest event of the hours before it, which is
found among one row per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

HOUR = 3600


def with_latest(events: DataFrame, earlier: DataFrame, keys: Sequence[str], ts: str, name: str = "latest",
                bin_seconds: int = HOUR) -> DataFrame:
    """``events`` with the latest row of ``earlier`` at or before their own ``ts``.

    ``earlier`` has the ``keys``, ``ts`` and further columns that can be ordered.  The struct
    ``name`` holds ``ts`` and those columns; at equal times the greatest values count.  It is null
    where nothing came before.  Null keys are equal to each other.
    """
    keys, value = list(keys), [c for c in earlier.columns if c not in keys]
    value = [ts, *[c for c in value if c != ts]]
    bin_of = F.floor(F.unix_seconds(ts) / bin_seconds).alias("_bin")
    known = earlier.select(*keys, bin_of, F.struct(*value).alias("_known")).groupBy(*keys, "_bin", F.col(
        f"_known.{ts}").alias("_at")).agg(F.max("_known").alias("_known"))
    asking = events.select(*keys, bin_of, F.col(ts).alias("_at"), F.struct("*").alias("_event"))

    # what each hour inherits from those before it
    hours = (known.groupBy(*keys, "_bin").agg(F.max("_known").alias("_last"), F.lit(False).alias("_asks"))
             .unionByName(asking.select(*keys, "_bin", F.lit(None).cast(known.schema["_known"].dataType)
                                        .alias("_last"), F.lit(True).alias("_asks")).distinct())
             .groupBy(*keys, "_bin").agg(F.max("_last").alias("_last"), F.max("_asks").alias("_asks")))
    before = Window.partitionBy(*keys).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (hours.withColumn("_known", F.max("_last").over(before)).where("_asks AND _known IS NOT NULL")
                 .select(*keys, "_bin", F.col(f"_known.{ts}").alias("_at"), "_known"))

    rows = known.unionByName(inherited).unionByName(asking, allowMissingColumns=True)
    so_far = Window.partitionBy(*keys, "_bin").orderBy("_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (rows.withColumn("_known", F.max("_known").over(so_far)).where("_event IS NOT NULL")
            .select("_event.*", F.col("_known").alias(name)))
