"""Which active players will stay away: a logistic regression on their recent days.

A player's history up to a day becomes a few numbers.  The model learns from a week whose
outcome is known, and is tested on the week after it before it learns from that one too.
"""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, functions as F

WEEK = 7
FEATURES = ["days", "days_before", "since_last", "longest_gap", "age", "is_new", "per_day", "last_two"]


def histories(activity: DataFrame, player: list[str], day: datetime.date) -> DataFrame:
    """``player``, ``FEATURES`` and ``away`` of those active in the week up to ``day``.

    ``activity`` has one row ``player, day, events, registered`` for each active day.  Only rows up
    to ``day`` reach the features; ``away`` tells whether the week after has none.
    """
    ago = F.datediff(F.lit(day), F.col("day"))
    rows = activity.withColumn("ago", ago).where(F.col("ago") >= -WEEK)
    past = lambda value: F.when(F.col("ago") >= 0, value)
    between = lambda low, high: F.count_if(F.col("ago").between(low, high)).cast("double")
    one = rows.groupBy(*player).agg(
        between(0, WEEK - 1).alias("days"), between(WEEK, 2 * WEEK - 1).alias("days_before"),
        between(0, 1).alias("last_two"), F.min(past(F.col("ago"))).cast("double").alias("since_last"),
        F.max(past(F.col("ago"))).cast("double").alias("age"),
        F.array_sort(F.collect_set(past(F.col("ago")))).alias("all_days"),  # one number for each active day
        F.max(past(F.col("registered").cast("double"))).alias("is_new"),
        F.log1p(F.avg(past(F.col("events")))).alias("per_day"), (between(-WEEK, -1) == 0).cast("double").alias("away"))
    gaps = F.zip_with(F.slice("all_days", 2, 400), F.slice("all_days", 1, F.greatest(F.size("all_days") - 1, F.lit(0))),
                      lambda later, sooner: later - sooner)
    return one.where("days > 0").withColumn("longest_gap", F.coalesce(F.array_max(gaps), F.lit(0)).cast("double")) \
        .select(*player, *FEATURES, "away")


@dataclass
class ChurnModel:
    """A fitted model with its squared error on a week it had not seen, and that of the plain share."""

    model: PipelineModel
    error: float | None
    share_error: float | None

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``p_away``."""
        return self.model.transform(rows).withColumn("p_away", vector_to_array("probability")[1]) \
            .drop("features", "rawPrediction", "probability", "prediction")


def _fit(rows: DataFrame) -> PipelineModel:
    steps = [VectorAssembler(inputCols=FEATURES, outputCol="features"),
             LogisticRegression(labelCol="away", regParam=0.01, family="binomial")]
    return Pipeline(stages=steps).fit(rows)


def _both_outcomes(rows: DataFrame) -> bool:
    return rows.select("away").distinct().count() == 2


def fit_churn(activity: DataFrame, player: list[str], day: datetime.date) -> ChurnModel | None:
    """Learn from the weeks whose outcome is known on ``day``; None if all players did the same."""
    known = activity.where(F.col("day") <= F.lit(day))
    newest = histories(known, player, day - datetime.timedelta(days=WEEK)).cache()
    before = histories(known.where(F.col("day") <= F.lit(day - datetime.timedelta(days=WEEK))), player,
                       day - datetime.timedelta(days=2 * WEEK)).cache()
    try:
        error = share_error = None
        if _both_outcomes(before) and not newest.isEmpty():
            tested = ChurnModel(_fit(before), None, None).predict(newest)
            share = newest.agg(F.avg("away")).first()[0]
            error, share_error = tested.agg(F.avg((F.col("p_away") - F.col("away")) ** 2),
                                            F.avg((F.lit(share) - F.col("away")) ** 2)).first()
        learned = newest.union(before)
        return ChurnModel(_fit(learned), error, share_error) if _both_outcomes(learned) else None
    finally:
        newest.unpersist()
        before.unpersist()
