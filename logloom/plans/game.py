"""Game log jobs over ``game_lines`` (daily files ``/logs/game/<game>/<zone>/<day>.log``).

A row's day is the UTC date of its own time, whatever file holds it, so every
job reads the whole log and late lines count on their own day.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.functions.text import composite_key
from logloom.operators import filters, kpi
from logloom.operators.enrich import with_day_bounds, with_event_name
from logloom.operators.intervals import paired_intervals
from logloom.plans.common import LOCAL_DB_URL, lines, materialize, store_parsed, stable
from logloom.session import scratch_path
from logloom.sinks import jdbc
from logloom.sinks.kv import KeyedParquetStore, KeyValueStore
from logloom.sources import layouts
from logloom.sources.tables import stream_table
from logloom.streaming.runner import run_available, skip_empty

DEFAULT_DAY = datetime.date(2026, 3, 2)
DEFAULT_START = datetime.datetime(2026, 3, 2, tzinfo=datetime.timezone.utc)
DEFAULT_END = datetime.datetime(2026, 3, 3, tzinfo=datetime.timezone.utc)
KPI_TABLE = "game_kpi"


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return lines(spark, base_dir, "game_lines", "path")


def game_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid game events with their UTC ``day``."""
    return kpi.with_day(layouts.parse_game_log(_raw(spark, base_dir)).rows)


def parse_game_log(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    parsed = layouts.parse_game_log(_raw(spark, base_dir))
    return store_parsed(spark, parsed, "parse_game_log", output).rows


def game_log_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return layouts.game_log_times(_raw(spark, base_dir))


def game_event_names(spark: SparkSession, base_dir: str) -> DataFrame:
    ev = layouts.parse_game_log(_raw(spark, base_dir)).rows
    return with_event_name(ev).select("line_id", "event_type", "event_name")


def _events(spark, base_dir):
    return layouts.parse_game_log(_raw(spark, base_dir)).rows


def game_events_in_range(spark: SparkSession, base_dir: str, start=DEFAULT_START,
                         end=DEFAULT_END) -> DataFrame:
    return filters.in_time_range(_events(spark, base_dir), start, end) \
        .select("line_id", "event_type", "ts", "user")


def game_events_of_types(spark: SparkSession, base_dir: str,
                         codes: Sequence[str] = ("1", "2")) -> DataFrame:
    return filters.of_event_types(_events(spark, base_dir), codes) \
        .select("line_id", "event_type", "ts", "user")


def game_events_of_type_in_range(spark: SparkSession, base_dir: str, code: str = "1",
                                 start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    return filters.of_type_in_range(_events(spark, base_dir), code, start, end) \
        .select("line_id", "event_type", "ts", "user")


def event_day_bounds(spark: SparkSession, base_dir: str, n: int = -1) -> DataFrame:
    """Reporting day (UTC date shifted by n days) with its [start, end) bounds."""
    ev = _events(spark, base_dir).select("line_id", "ts")
    return with_day_bounds(ev, "ts", n).select("line_id", "ts", "day", "day_start", "day_end")


def with_game_zone(df: DataFrame) -> DataFrame:
    """``game`` and ``zone`` from path segments 3 and 4 of
    ``/logs/game/<game>/<zone>/<yyyyMMdd>.log``."""
    segments = F.split(F.col("path"), "/", -1)
    return df.withColumn("game", F.get(segments, 3)).withColumn("zone", F.get(segments, 4))


def write_by_day(events: DataFrame, path: str) -> None:
    """Write events partitioned by day; rewriting replaces only the days present.

    Rebalancing by day gathers small days into few files and splits a large day over
    several of similar size, without reading the log twice.
    """
    (events.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def game_log_by_day(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """The parsed log as a table with one folder per event day."""
    ev = with_game_zone(game_events(spark, base_dir))
    out = output or scratch_path(spark, "tables/game_log_by_day")
    write_by_day(ev.select("line_id", "day", "event_type", "ts", "user", "game", "zone"), out)
    return (spark.read.schema("line_id bigint, event_type string, ts timestamp, user string, "
                              "game string, zone string, day date").parquet(out)
            .select("line_id", "day", "event_type", "ts", "user", "game", "zone"))


def activity(spark: SparkSession, base_dir: str, by: Sequence[str] = ()) -> DataFrame:
    """The checkpointed rollup (one row per group, day and user) every KPI reads."""
    events = game_events(spark, base_dir)
    if by:
        events = with_game_zone(events)
    return stable(kpi.activity_rollup(events, by))


def daily_new_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.daily_new_users(activity(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.daily_active_users(activity(spark, base_dir))


def approx_daily_active_users(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    return kpi.approx_daily_active_users(game_events(spark, base_dir), rsd)


def retained_users(spark: SparkSession, base_dir: str, day: datetime.date = DEFAULT_DAY) -> DataFrame:
    return kpi.retained_users(game_events(spark, base_dir), day, 1)


def day1_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.day_n_retention(activity(spark, base_dir), 1, "d1rr")


def day7_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi.day_n_retention(activity(spark, base_dir), 7, "d7rr")


def game_day_kpis(spark: SparkSession, base_dir: str, day: datetime.date = DEFAULT_DAY) -> DataFrame:
    """One day's KPIs; the whole log is read, since late lines sit in other days' files."""
    d = F.lit(day).cast("date")
    near = game_events(spark, base_dir).where((F.col("day") >= F.date_sub(d, 1)) & (F.col("day") <= d))
    return kpi.day_kpis(stable(kpi.activity_rollup(near)), day)


def hourly_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users with any valid event per game, zone and UTC hour."""
    ev = with_game_zone(game_events(spark, base_dir))
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600)
    return (ev.groupBy(F.col("game").alias("gamename"), "zone", hour.alias("hour"))
            .agg(F.count_distinct("user").alias("users")))


def game_kpi_report(spark: SparkSession, base_dir: str, url: str = LOCAL_DB_URL,
                    table: str = KPI_TABLE, properties: dict | None = None) -> DataFrame:
    """KPI rows per game, zone and day, stored in a database table.

    The stored rows of each reported game, zone and day are replaced, so a rerun does
    not duplicate them and other games keep theirs.  Returns the rows stored.
    """
    report = kpi.kpi_report(activity(spark, base_dir, ["game", "zone"]), ["game", "zone"]) \
        .withColumnRenamed("game", "gamename")
    props = properties or jdbc.jdbc_properties(jdbc.DERBY_DRIVER)
    stored_rows = materialize(spark, report.select("gamename", "zone", "day", "dnu", "dau", "d1rr", "d7rr"),
                              "game_kpi_report")
    jdbc.replace_rows(stored_rows, url, table, ["gamename", "zone", "day"], properties=props,
                      column_types="gamename VARCHAR(256), zone VARCHAR(256)")
    return stored_rows


def daily_user_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which active users are new, kept or returned per game and day, and how many lapsed."""
    return kpi.user_growth(kpi.activity_rollup(with_game_zone(game_events(spark, base_dir)), ["game"]))


def player_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many registered users go on to level up and then to buy an item."""
    return kpi.player_funnel(with_game_zone(_events(spark, base_dir)))


def game_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Play sessions per game, zone and user: each login, with the logout if that comes next."""
    events = with_game_zone(_events(spark, base_dir)).where(F.col("event_type").isin("1", "2", "3"))
    keys = ["game", "zone", "user"]
    sessions = paired_intervals(events.select(*keys, "ts", (F.col("event_type") != "3").alias("opens")), keys)
    return sessions.select(*keys, F.col("start").alias("login_ts"), F.col("end").alias("logout_ts"),
                           (F.unix_seconds("end") - F.unix_seconds("start")).alias("seconds"))


def last_seen_stream(log_lines: DataFrame) -> DataFrame:
    """Each player's latest event, from a stream of ``line_id, path, value``.

    The state is one row per player, so neither late nor repeated lines replace a newer event.
    """
    events = with_game_zone(layouts.parse_game_log(log_lines).rows)
    latest = F.max(F.struct("ts", "line_id", "event_type", "ip")).alias("latest")
    return events.groupBy("game", "zone", "user").agg(latest).select(
        composite_key(F.col("game"), F.col("zone"), F.col("user")).alias("player_key"),
        F.col("latest.ts").alias("last_ts"), "latest.event_type", "latest.ip")


def player_last_seen(spark: SparkSession, base_dir: str, store: KeyValueStore | None = None,
                     checkpoint: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Every player's latest event in a keyed store for live lookups, kept up from the log stream."""
    store = store or KeyedParquetStore(
        scratch_path(spark, "store/player_last_seen"), ["player_key"],
        schema="player_key string, last_ts timestamp, event_type string, ip string")
    stream = stream_table(spark, base_dir, "game_lines", files_per_batch).select("line_id", "path", "value")
    run_available(last_seen_stream(stream), skip_empty(store.upsert),
                  checkpoint or scratch_path(spark, "checkpoints/player_last_seen"))
    return store.read(spark).select("player_key", "last_ts", "event_type", "ip")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each job's result.

GAME_EVENTS_SQL = r"""
game_fields AS (
  SELECT line_id, path,
         string_split(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, '|') AS f
  FROM game_lines),
game_times AS (
  SELECT line_id, path, f,
         CASE WHEN regexp_matches(f[2], '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,.*,[0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(regexp_replace(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,.*,([0-9]{2}:[0-9]{2}:[0-9]{2})$',
                                               '\1-\2-\3 \4'), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM game_fields WHERE len(f) >= 2),
ev AS (
  SELECT line_id, path, f[1] AS event_type, ts, f[3] AS ip, f[4] AS "user", CAST(ts AS DATE) AS day,
         string_split(path, '/')[4] AS game, string_split(path, '/')[5] AS zone
  FROM game_times WHERE len(f) >= 4 AND ts IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM ev),
regs AS (SELECT "user", day FROM ev WHERE event_type = '1'),
logins AS (SELECT DISTINCT "user", day FROM ev WHERE event_type = '2')
"""

PARSED_GAME_LOG_SQL = "WITH " + GAME_EVENTS_SQL + 'SELECT line_id, path, event_type, ts, ip, "user" FROM ev'
GAME_TIMES_SQL = "WITH " + GAME_EVENTS_SQL + "SELECT line_id, f[2] AS raw, ts FROM game_times"
EVENT_NAMES_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT line_id, event_type,
       CASE event_type WHEN '0' THEN 'admin_login' WHEN '1' THEN 'register' WHEN '2' THEN 'login'
         WHEN '3' THEN 'logout' WHEN '4' THEN 'level_up' WHEN '5' THEN 'reserved'
         WHEN '6' THEN 'recycle_equipment' WHEN '7' THEN 'exchange_gold' WHEN '8' THEN 'player_fight'
         WHEN '9' THEN 'growth_quest' WHEN '10' THEN 'claim_reward' WHEN '11' THEN 'divine_protection'
         WHEN '12' THEN 'purchase' END AS event_name
FROM ev
"""
EVENTS_ON_MARCH_2_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT line_id, event_type, ts, "user" FROM ev
WHERE ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-03-03 00:00:00'
"""
REGISTER_AND_LOGIN_EVENTS_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT line_id, event_type, ts, "user" FROM ev WHERE event_type IN ('1', '2')
"""
REGISTRATIONS_ON_MARCH_2_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT line_id, event_type, ts, "user" FROM ev
WHERE event_type = '1' AND ts >= TIMESTAMP '2026-03-02 00:00:00' AND ts < TIMESTAMP '2026-03-03 00:00:00'
"""
PREVIOUS_DAY_BOUNDS_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT line_id, ts, day - 1 AS day, CAST(day - 1 AS TIMESTAMP) AS day_start, CAST(day AS TIMESTAMP) AS day_end
FROM ev
"""
EVENTS_BY_DAY_SQL = "WITH " + GAME_EVENTS_SQL + 'SELECT line_id, day, event_type, ts, "user", game, zone FROM ev'
DAILY_NEW_USERS_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT d.day, count(r.day)::BIGINT AS dnu FROM days d LEFT JOIN regs r ON r.day = d.day GROUP BY d.day
"""
DAILY_ACTIVE_USERS_SQL = "WITH " + GAME_EVENTS_SQL + """
, active AS (SELECT day, count(DISTINCT "user") AS dau FROM ev WHERE event_type IN ('1', '2') GROUP BY day)
SELECT d.day, coalesce(a.dau, 0)::BIGINT AS dau FROM days d LEFT JOIN active a ON a.day = d.day
"""
RETURNING_REGISTRATIONS_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT DATE '2026-03-02' AS day, r."user" FROM regs r
WHERE r.day = DATE '2026-03-01'
  AND EXISTS (SELECT 1 FROM logins l WHERE l."user" = r."user" AND l.day = DATE '2026-03-02')
"""


def _retention_sql(lag: int, name: str) -> str:
    return "WITH " + GAME_EVENTS_SQL + f"""
, cohorts AS (
  SELECT r.day + {lag} AS day, count(*) AS cohort, count(l."user") AS retained
  FROM regs r LEFT JOIN logins l ON l."user" = r."user" AND l.day = r.day + {lag}
  GROUP BY r.day + {lag})
SELECT d.day, coalesce(c.cohort, 0)::BIGINT AS cohort, coalesce(c.retained, 0)::BIGINT AS retained,
       CASE WHEN c.cohort > 0 THEN c.retained / c.cohort END AS {name}
FROM days d LEFT JOIN cohorts c ON c.day = d.day
"""


DAY_1_RETENTION_SQL = _retention_sql(1, "d1rr")
DAY_7_RETENTION_SQL = _retention_sql(7, "d7rr")
KPIS_OF_MARCH_2_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT DATE '2026-03-02' AS day,
       (SELECT count(*) FROM regs WHERE day = DATE '2026-03-02')::BIGINT AS dnu,
       (SELECT count(DISTINCT "user") FROM ev WHERE event_type IN ('1', '2') AND day = DATE '2026-03-02')::BIGINT AS dau,
       (SELECT CASE WHEN count(*) > 0 THEN count(l."user") / count(*) END
        FROM regs r LEFT JOIN logins l ON l."user" = r."user" AND l.day = DATE '2026-03-02'
        WHERE r.day = DATE '2026-03-01') AS d1rr
"""
KPI_REPORT_SQL = "WITH " + GAME_EVENTS_SQL + """
, spans AS (
  SELECT game, zone, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM ev GROUP BY game, zone),
gregs AS (SELECT game, zone, "user", day FROM ev WHERE event_type = '1'),
glogins AS (SELECT DISTINCT game, zone, "user", day FROM ev WHERE event_type = '2'),
active AS (
  SELECT game, zone, day, count(*) FILTER (WHERE event_type = '1') AS dnu,
         count(DISTINCT "user") AS dau
  FROM ev WHERE event_type IN ('1', '2') GROUP BY game, zone, day),
r1 AS (
  SELECT r.game, r.zone, r.day + 1 AS day, count(l."user") / count(*) AS d1rr
  FROM gregs r LEFT JOIN glogins l
    ON l.game = r.game AND l.zone = r.zone AND l."user" = r."user" AND l.day = r.day + 1
  GROUP BY r.game, r.zone, r.day + 1),
r7 AS (
  SELECT r.game, r.zone, r.day + 7 AS day, count(l."user") / count(*) AS d7rr
  FROM gregs r LEFT JOIN glogins l
    ON l.game = r.game AND l.zone = r.zone AND l."user" = r."user" AND l.day = r.day + 7
  GROUP BY r.game, r.zone, r.day + 7)
SELECT s.game AS gamename, s.zone, s.day, coalesce(a.dnu, 0)::BIGINT AS dnu, coalesce(a.dau, 0)::BIGINT AS dau,
       r1.d1rr, r7.d7rr
FROM spans s
LEFT JOIN active a ON a.game = s.game AND a.zone = s.zone AND a.day = s.day
LEFT JOIN r1 ON r1.game = s.game AND r1.zone = s.zone AND r1.day = s.day
LEFT JOIN r7 ON r7.game = s.game AND r7.zone = s.zone AND r7.day = s.day
"""
HOURLY_ACTIVE_USERS_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT game AS gamename, zone, date_trunc('hour', ts) AS hour, count(DISTINCT "user")::BIGINT AS users
FROM ev GROUP BY ALL
"""
DAILY_USER_GROWTH_SQL = "WITH " + GAME_EVENTS_SQL + """
, active AS (SELECT DISTINCT game, day, "user" FROM ev WHERE event_type IN ('1', '2')),
spans AS (
  SELECT game, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM active GROUP BY game),
firsts AS (SELECT game, "user", min(day) AS first_day FROM active GROUP BY game, "user"),
today AS (
  SELECT a.game, a.day, count(*) AS active, count(*) FILTER (WHERE f.first_day = a.day) AS first_seen,
         count(y."user") AS kept
  FROM active a
  JOIN firsts f ON f.game IS NOT DISTINCT FROM a.game AND f."user" = a."user"
  LEFT JOIN active y ON y.game IS NOT DISTINCT FROM a.game AND y."user" = a."user" AND y.day = a.day - 1
  GROUP BY a.game, a.day)
SELECT s.game, s.day, coalesce(t.active, 0)::BIGINT AS active, coalesce(t.first_seen, 0)::BIGINT AS first_seen,
       coalesce(t.kept, 0)::BIGINT AS kept, coalesce(t.active - t.first_seen - t.kept, 0)::BIGINT AS returned,
       (coalesce(y.active, 0) - coalesce(t.kept, 0))::BIGINT AS lapsed
FROM spans s
LEFT JOIN today t ON t.game IS NOT DISTINCT FROM s.game AND t.day = s.day
LEFT JOIN today y ON y.game IS NOT DISTINCT FROM s.game AND y.day = s.day - 1
"""
PLAYER_FUNNEL_SQL = "WITH " + GAME_EVENTS_SQL + """
, starts AS (SELECT game, zone, "user", min(ts) AS ts FROM ev WHERE event_type = '1' GROUP BY ALL),
levels AS (
  SELECT s.game, s.zone, s."user", min(e.ts) AS ts FROM starts s JOIN ev e
    ON e.game IS NOT DISTINCT FROM s.game AND e.zone IS NOT DISTINCT FROM s.zone AND e."user" = s."user"
   AND e.event_type = '4' AND e.ts >= s.ts GROUP BY ALL),
buyers AS (
  SELECT DISTINCT l.game, l.zone, l."user" FROM levels l JOIN ev e
    ON e.game IS NOT DISTINCT FROM l.game AND e.zone IS NOT DISTINCT FROM l.zone AND e."user" = l."user"
   AND e.event_type = '12' AND e.ts >= l.ts),
steps AS (SELECT game, zone, 1 AS step FROM starts UNION ALL SELECT game, zone, 2 FROM levels
          UNION ALL SELECT game, zone, 3 FROM buyers)
SELECT game, zone, count(*) FILTER (WHERE step = 1)::BIGINT AS registered,
       count(*) FILTER (WHERE step = 2)::BIGINT AS levelled_up, count(*) FILTER (WHERE step = 3)::BIGINT AS purchased
FROM steps GROUP BY game, zone
"""
GAME_SESSIONS_SQL = "WITH " + GAME_EVENTS_SQL + """
, moments AS (
  SELECT DISTINCT string_split(path, '/')[4] AS game, string_split(path, '/')[5] AS zone, "user", ts,
         event_type <> '3' AS opens
  FROM ev WHERE event_type IN ('1', '2', '3')),
paired AS (
  SELECT *, lead(ts) OVER w AS next_ts, lead(opens) OVER w AS next_opens
  FROM moments WINDOW w AS (PARTITION BY game, zone, "user" ORDER BY ts, opens))
SELECT game, zone, "user", ts AS login_ts, CASE WHEN NOT next_opens THEN next_ts END AS logout_ts,
       CASE WHEN NOT next_opens THEN epoch_ms(next_ts) // 1000 - epoch_ms(ts) // 1000 END AS seconds
FROM paired WHERE opens
"""
PLAYER_LAST_SEEN_SQL = "WITH " + GAME_EVENTS_SQL + """
SELECT string_split(path, '/')[4] || '_' || string_split(path, '/')[5] || '_' || "user" AS player_key,
       ts AS last_ts, event_type, ip
FROM ev QUALIFY row_number() OVER (PARTITION BY player_key ORDER BY ts DESC, line_id DESC) = 1
"""
