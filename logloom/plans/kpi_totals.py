"""Daily game KPIs per zone, per game and overall, kept up from new log files only.

What a day's KPIs need of a log line is a small fact: a registration by its line, or that a
user logged in or was seen on a day.  Facts are stored by day.  Taking in new files adds their
facts and recounts the days that these can change: the days of the new lines and, for
retention, one and seven days later.  Equal facts count once, so a file that is taken in twice
changes nothing, and late lines correct the days that they belong to.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logloom.functions.codes import LOGIN, REGISTER
from logloom.operators import kpi
from logloom.plans.game import GAME_EVENTS_SQL, with_game_zone
from logloom.session import scratch_path
from logloom.sinks.kv import KeyedParquetStore
from logloom.sources import layouts
from logloom.sources.tables import stream_table
from logloom.streaming.runner import run_available, skip_empty

LAGS = (1, 7)
FACTS = "game string, zone string, user string, line_id bigint, logged_in boolean, batch_id int, day date"
GROUP = ["level", "game", "zone"]
COUNTS = ["seen", "dnu", "dau", *[f"{part}{lag}" for lag in LAGS for part in ("cohort", "back")]]


def user_facts(log_lines: DataFrame) -> DataFrame:
    """One row for each registration and one for each user and day without, from raw lines."""
    events = kpi.with_day(with_game_zone(layouts.parse_game_log(log_lines).rows))
    registration = F.when(F.col("event_type") == REGISTER, F.col("line_id"))
    return events.groupBy("game", "zone", "day", "user", registration.alias("line_id")).agg(
        F.max(F.col("event_type") == LOGIN).alias("logged_in"))


def day_counts(facts: DataFrame) -> DataFrame:
    """The counts behind each KPI per level, game, zone and day, from the facts of all days involved.

    Every level counts its own distinct users.  A user's day adds to that day and, if the user
    registered, to the cohorts due one and seven days later.
    """
    level = lambda name, *parts: F.struct(F.lit(name).alias("level"), *[
        (F.col(c) if c in parts else F.lit(None).cast("string")).alias(c) for c in ("game", "zone")])
    levels = F.array(level("zone", "game", "zone"), level("game", "game"), level("all"))
    once = facts.groupBy("game", "zone", "day", "user", "line_id").agg(F.max("logged_in").alias("logged_in"))
    users = (once.withColumn("group", F.explode(levels)).groupBy("group", "day", "user")
             .agg(F.count("line_id").alias("regs"), F.max("logged_in").alias("logged_in")))
    ahead = lambda lag: F.coalesce(F.max("logged_in").over(
        Window.partitionBy("group", "user").orderBy(F.unix_date("day")).rangeBetween(lag, lag)), F.lit(False))
    users = users.select("*", *[ahead(lag).alias(f"back{lag}") for lag in LAGS])

    def counted(day, **counts):
        return F.struct(day.alias("date"), *[
            F.coalesce(counts.get(c, F.lit(0)).cast("bigint"), F.lit(0)).alias(c) for c in COUNTS])

    own = counted(F.col("day"), seen=F.lit(1), dnu=F.col("regs"), dau=(F.col("regs") > 0) | F.col("logged_in"))
    due = [counted(F.date_add("day", lag), **{f"cohort{lag}": F.col("regs"), f"back{lag}": F.when(
        F.col(f"back{lag}"), F.col("regs"))}) for lag in LAGS]
    later = F.when(F.col("regs") > 0, F.array(own, *due)).otherwise(F.array(own))
    return (users.select("group", F.inline(later)).groupBy("group", F.col("date").alias("day"))
            .agg(*[F.sum(c).alias(c) for c in COUNTS]).select("group.*", "day", *COUNTS))


class KpiTotals:
    """The facts and day counts stored under ``path``."""

    def __init__(self, path: str):
        self.facts = f"{path.rstrip('/')}/facts"
        self.counts = KeyedParquetStore(f"{path.rstrip('/')}/counts", [*GROUP, "day"], schema=(
            "level string, game string, zone string, day date, " + ", ".join(f"{c} bigint" for c in COUNTS)))

    def facts_of(self, spark: SparkSession, days: set) -> DataFrame:
        """The facts of some days; only their folders are read."""
        return spark.read.schema(FACTS).parquet(self.facts).where(F.col("day").isin(sorted(days)))

    def take_in(self, log_lines: DataFrame, batch_id: int) -> None:
        """Add raw lines ``line_id, path, value``; a repeated ``batch_id`` replaces its rows."""
        spark, part = log_lines.sparkSession, f"{self.facts}/batch_id={batch_id}"
        user_facts(log_lines).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(part)
        new = {r.day for r in spark.read.schema(FACTS).parquet(self.facts).where(
            F.col("batch_id") == batch_id).select("day").distinct().collect()}
        changed = {day + timedelta(days=lag) for day in new for lag in (0, *LAGS)}
        needed = {day - timedelta(days=lag) for day in changed for lag in (0, *LAGS)}
        if changed:
            self.counts.upsert(day_counts(self.facts_of(spark, needed)).where(
                F.col("day").isin(sorted(changed))), batch_id)

    def report(self, spark: SparkSession) -> DataFrame:
        """``level, game, zone, day, dnu, dau, d1rr, d7rr`` for every day between a group's first and last line."""
        group = Window.partitionBy(*GROUP)
        last = F.max(F.when(F.col("seen") > 0, F.col("day"))).over(group)
        rows = (self.counts.read(spark).withColumn("last", last).withColumn("next", F.lead("day").over(
            group.orderBy("day"))).where("day <= last"))
        until = F.least(F.date_sub(F.coalesce("next", F.date_add("last", 1)), 1), "last")
        days = rows.withColumn("date", F.explode(F.sequence("day", until)))
        own = F.col("date") == F.col("day")  # the days after it, up to the next row, have no lines
        rate = lambda lag: F.when(own & (F.col(f"cohort{lag}") > 0), F.col(f"back{lag}") / F.col(f"cohort{lag}"))
        return days.select(*GROUP, F.col("date").alias("day"), *[
            F.when(own, F.col(c)).otherwise(F.lit(0)).alias(c) for c in ("dnu", "dau")],
            *[rate(lag).alias(f"d{lag}rr") for lag in LAGS])


def game_kpi_totals(spark: SparkSession, base_dir: str, path: str | None = None, checkpoint: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Daily KPIs at three levels; run again with the same ``path`` and ``checkpoint``, it reads new files only."""
    totals = KpiTotals(path or scratch_path(spark, "store/game_kpi_totals"))
    stream = stream_table(spark, base_dir, "game_lines", files_per_batch).select("line_id", "path", "value")
    run_available(stream, skip_empty(totals.take_in), checkpoint or scratch_path(spark, "checkpoints/game_kpi_totals"),
                  mode="append")
    return totals.report(spark)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the job's result.

GAME_KPI_TOTALS_SQL = "WITH " + GAME_EVENTS_SQL + """
, levels AS (
  SELECT 'zone' AS level, game, zone, "user", day, event_type FROM ev
  UNION ALL SELECT 'game', game, NULL, "user", day, event_type FROM ev
  UNION ALL SELECT 'all', NULL, NULL, "user", day, event_type FROM ev),
spans AS (
  SELECT level, game, zone, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM levels GROUP BY level, game, zone),
per_day AS (
  SELECT level, game, zone, day, count(*) FILTER (WHERE event_type = '1') AS dnu, count(DISTINCT "user") AS dau
  FROM levels WHERE event_type IN ('1', '2') GROUP BY ALL),
entered AS (SELECT level, game, zone, "user", day FROM levels WHERE event_type = '1'),
came AS (SELECT DISTINCT level, game, zone, "user", day FROM levels WHERE event_type = '2'),
rates AS (
  SELECT r.level, r.game, r.zone, r.day + lag AS day, lag, count(l."user") / count(*) AS rate
  FROM entered r CROSS JOIN (VALUES (1), (7)) lags(lag)
  LEFT JOIN came l ON l.level = r.level AND l.game IS NOT DISTINCT FROM r.game
    AND l.zone IS NOT DISTINCT FROM r.zone AND l."user" = r."user" AND l.day = r.day + lag
  GROUP BY ALL)
SELECT s.level, s.game, s.zone, s.day, coalesce(d.dnu, 0)::BIGINT AS dnu, coalesce(d.dau, 0)::BIGINT AS dau,
       a.rate AS d1rr, b.rate AS d7rr
FROM spans s
LEFT JOIN per_day d ON d.level = s.level AND d.game IS NOT DISTINCT FROM s.game
  AND d.zone IS NOT DISTINCT FROM s.zone AND d.day = s.day
LEFT JOIN rates a ON a.lag = 1 AND a.level = s.level AND a.game IS NOT DISTINCT FROM s.game
  AND a.zone IS NOT DISTINCT FROM s.zone AND a.day = s.day
LEFT JOIN rates b ON b.lag = 7 AND b.level = s.level AND b.game IS NOT DISTINCT FROM s.game
  AND b.zone IS NOT DISTINCT FROM s.zone AND b.day = s.day
"""
