"""Cell-station jobs over ``station_lines`` (enter/leave log) and
``station_sites`` (station coordinates)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.functions.times import compact_time, utc_date
from logloom.operators import stations as ops
from logloom.operators.intervals import paired_intervals, peak_load
from logloom.operators.overlaps import clashes
from logloom.plans.common import lines, materialize, store_parsed
from logloom.session import scratch_path
from logloom.sinks.text import write_text
from logloom.sources import layouts


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return layouts.parse_station_log(lines(spark, base_dir, "station_lines")).rows


def _sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return layouts.parse_station_info(lines(spark, base_dir, "station_sites")).rows


def parse_station_log(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    parsed = layouts.parse_station_log(lines(spark, base_dir, "station_lines"))
    return store_parsed(spark, parsed, "parse_station_log", output).rows


def parse_station_info(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    parsed = layouts.parse_station_info(lines(spark, base_dir, "station_sites"))
    return store_parsed(spark, parsed, "parse_station_info", output).rows


def signed_station_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.signed_station_times(_log(spark, base_dir))


def station_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.station_dwell(_log(spark, base_dir), ops.RAW)


def station_dwell_parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    log = layouts.parse_station_log(lines(spark, base_dir, "station_lines"), keep_time_text=True).rows
    return ops.station_dwell(log, ops.PARSED)


def station_dwell_with_coords(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.with_station_coords(ops.station_dwell(_log(spark, base_dir)), _sites(spark, base_dir))


def rank_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.rank_stations(ops.station_dwell(_log(spark, base_dir)))


def station_footfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enter events and distinct entering subscribers per station and UTC day.

    Days come from the log time read as ``yyyyMMddHHmmss`` UTC; rows whose time
    is not a real time are left out.
    """
    log = layouts.parse_station_log(lines(spark, base_dir, "station_lines"), keep_time_text=True).rows
    entries = log.where(F.col("flag") == ops.ENTER_FLAG)
    dated = entries.withColumn("day", utc_date(compact_time(F.col("time_text")))) \
        .where(F.col("day").isNotNull())
    return dated.groupBy("station", "day").agg(F.count(F.lit(1)).alias("entries"),
                                               F.count_distinct("mobile").alias("mobiles"))


def top_stations_per_mobile(spark: SparkSession, base_dir: str, k: int = 2,
                            output: str | None = None) -> DataFrame:
    """Each subscriber's k longest stays, also written as text lines."""
    top = materialize(spark, ops.top_stations(ops.station_dwell(_log(spark, base_dir)), k),
                      "top_stations_per_mobile")
    write_text(top.orderBy("mobile", "rank"), output or scratch_path(spark, "text/top_stations_per_mobile"),
               ["mobile", "station", "dwell", "rank"])
    return top


def top_stations_with_coords(spark: SparkSession, base_dir: str, k: int = 2,
                             output: str | None = None) -> DataFrame:
    """Each subscriber's k longest stays at known stations, with coordinates, as text too."""
    dwell = ops.station_dwell(_log(spark, base_dir))
    top = materialize(spark, ops.top_stations_with_coords(dwell, _sites(spark, base_dir), k),
                      "top_stations_with_coords")
    write_text(top.orderBy("mobile", "rank"), output or scratch_path(spark, "text/top_stations_with_coords"),
               ["mobile", "station", "dwell", "longitude", "latitude", "rank"])
    return top


def station_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves of subscribers between stations: the network's origin-destination table."""
    log = layouts.parse_station_log(lines(spark, base_dir, "station_lines"), keep_time_text=True).rows
    entries = log.where(F.col("flag") == ops.ENTER_FLAG).select(
        "mobile", compact_time(F.col("time_text")).alias("ts"), "station")
    return ops.station_flows(entries.where("ts is not null"))


def _stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """``mobile, station, start, end`` from each enter to the leave that comes next; other lines are ignored."""
    log = layouts.parse_station_log(lines(spark, base_dir, "station_lines"), keep_time_text=True).rows
    events = log.select("mobile", "station", compact_time(F.col("time_text")).alias("ts"),
                        (F.col("flag") == ops.ENTER_FLAG).alias("opens")).where("ts is not null")
    return paired_intervals(events, ["mobile", "station"]).where("end is not null")


def station_peak_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The greatest number of subscribers present at once at each station, for capacity planning."""
    return peak_load(_stays(spark, base_dir), "station").withColumnRenamed("intervals", "stays")


def double_presence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subscribers who are at two stations at once, a sign of cloned SIM cards."""
    return clashes(_stays(spark, base_dir), "mobile", "station").withColumnRenamed("pairs", "station_pairs")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each job's result.

STATION_LOG_SQL = r"""
station_fields AS (SELECT line_id, string_split(value, ',') AS f FROM station_lines),
station_log AS (
  SELECT line_id, f[1] AS mobile, try_cast(f[2] AS BIGINT) AS time, f[3] AS station, f[4] AS flag
  FROM station_fields
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^[0-9]+$') AND try_cast(f[2] AS BIGINT) IS NOT NULL),
signed AS (
  SELECT line_id, mobile, station, CASE WHEN flag = '1' THEN -time ELSE time END AS signed_time
  FROM station_log),
dwell AS (SELECT mobile, station, sum(signed_time)::BIGINT AS dwell FROM signed GROUP BY mobile, station),
site_fields AS (SELECT line_id, string_split(value, ',') AS f FROM station_sites),
sites AS (
  SELECT line_id, f[1] AS station, try_cast(f[2] AS DOUBLE) AS longitude, try_cast(f[3] AS DOUBLE) AS latitude
  FROM site_fields
  WHERE len(f) >= 3 AND regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                    AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')),
dwell_sites AS (
  SELECT d.mobile, d.station, d.dwell, s.longitude, s.latitude FROM dwell d JOIN sites s ON d.station = s.station)
"""

PARSED_STATION_LOG_SQL = "WITH " + STATION_LOG_SQL + "SELECT line_id, mobile, time, station, flag FROM station_log"
PARSED_STATION_SITES_SQL = "WITH " + STATION_LOG_SQL + "SELECT line_id, station, longitude, latitude FROM sites"
SIGNED_TIMES_SQL = "WITH " + STATION_LOG_SQL + "SELECT line_id, mobile, station, signed_time FROM signed"
RAW_DWELL_SQL = "WITH " + STATION_LOG_SQL + "SELECT mobile, station, dwell FROM dwell"
CLOCK_DWELL_SQL = "WITH " + STATION_LOG_SQL + """
, clock AS (
  SELECT f[1] AS mobile, f[3] AS station, f[4] AS flag,
         CASE WHEN regexp_matches(f[2], '^[0-9]{14}$')
              THEN epoch_ms(try_strptime(f[2], '%Y%m%d%H%M%S')) // 1000 END AS secs
  FROM station_fields
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^[0-9]+$') AND try_cast(f[2] AS BIGINT) IS NOT NULL)
SELECT mobile, station, sum(CASE WHEN flag = '1' THEN -secs ELSE secs END)::BIGINT AS dwell
FROM clock WHERE secs IS NOT NULL GROUP BY mobile, station
"""
DWELL_WITH_COORDS_SQL = "WITH " + STATION_LOG_SQL + "SELECT mobile, station, dwell, longitude, latitude FROM dwell_sites"
TOP_2_STATIONS_SQL = "WITH " + STATION_LOG_SQL + """
SELECT mobile, station, dwell, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mobile ORDER BY dwell DESC, station) AS INTEGER) AS rank
  FROM dwell) WHERE rank <= 2
"""
TOP_2_KNOWN_STATIONS_SQL = "WITH " + STATION_LOG_SQL + """
SELECT mobile, station, dwell, longitude, latitude, rank FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY mobile ORDER BY dwell DESC, station, longitude, latitude)
                 AS INTEGER) AS rank
  FROM dwell_sites) WHERE rank <= 2
"""
STATION_RANKS_SQL = "WITH " + STATION_LOG_SQL + """
SELECT mobile, station, dwell,
       CAST(row_number() OVER (PARTITION BY mobile ORDER BY dwell DESC, station) AS INTEGER) AS rank
FROM dwell
"""
STATION_FOOTFALL_SQL = "WITH " + STATION_LOG_SQL + """
, entries AS (
  SELECT f[3] AS station, f[1] AS mobile,
         CASE WHEN regexp_matches(f[2], '^[0-9]{14}$')
              THEN CAST(try_strptime(f[2], '%Y%m%d%H%M%S') AS DATE) END AS day
  FROM station_fields
  WHERE len(f) >= 4 AND regexp_matches(f[2], '^[0-9]+$') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    AND f[4] = '1')
SELECT station, day, count(*)::BIGINT AS entries, count(DISTINCT mobile)::BIGINT AS mobiles
FROM entries WHERE day IS NOT NULL GROUP BY station, day
"""
STATION_FLOWS_SQL = """
WITH f AS (SELECT string_split(value, ',') AS f FROM station_lines),
entries AS (
  SELECT f[1] AS mobile, f[3] AS station, try_strptime(f[2], '%Y%m%d%H%M%S') AS ts
  FROM f WHERE len(f) >= 4 AND f[4] = '1' AND regexp_matches(f[2], '^[0-9]{14}$')),
pairs AS (
  SELECT mobile, lag(station) OVER (PARTITION BY mobile ORDER BY ts, station) AS from_station,
         station AS to_station
  FROM entries WHERE ts IS NOT NULL)
SELECT from_station, to_station, count(*)::BIGINT AS moves, count(DISTINCT mobile)::BIGINT AS mobiles
FROM pairs WHERE from_station != to_station GROUP BY from_station, to_station
"""
STATION_PEAK_LOAD_SQL = """
WITH f AS (SELECT string_split(value, ',') AS f FROM station_lines),
log AS (
  SELECT DISTINCT f[1] AS mobile, f[3] AS station, f[4] = '1' AS enters, try_strptime(f[2], '%Y%m%d%H%M%S') AS ts
  FROM f WHERE len(f) >= 4 AND regexp_matches(f[2], '^[0-9]{14}$')),
paired AS (
  SELECT station, ts, enters, lead(ts) OVER w AS next_ts, lead(enters) OVER w AS next_enters
  FROM log WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY mobile, station ORDER BY ts, enters)),
stays AS (SELECT station, ts AS start, next_ts AS stop FROM paired WHERE enters AND NOT next_enters),
changes AS (
  SELECT station, ts, sum(n) AS n FROM (
    SELECT station, start AS ts, 1 AS n FROM stays UNION ALL SELECT station, stop, -1 FROM stays) GROUP BY ALL),
levels AS (SELECT station, ts, sum(n) OVER (PARTITION BY station ORDER BY ts) AS level FROM changes),
tops AS (
  SELECT station, level, ts FROM levels
  QUALIFY row_number() OVER (PARTITION BY station ORDER BY level DESC, ts) = 1)
SELECT station, count(*)::BIGINT AS stays, any_value(level)::BIGINT AS peak, any_value(tops.ts) AS peak_start
FROM stays JOIN tops USING (station) GROUP BY station
"""
DOUBLE_PRESENCE_SQL = """
WITH f AS (SELECT string_split(value, ',') AS f FROM station_lines),
log AS (
  SELECT DISTINCT f[1] AS mobile, f[3] AS station, f[4] = '1' AS enters, try_strptime(f[2], '%Y%m%d%H%M%S') AS ts
  FROM f WHERE len(f) >= 4 AND regexp_matches(f[2], '^[0-9]{14}$')),
paired AS (
  SELECT mobile, station, ts, enters, lead(ts) OVER w AS next_ts, lead(enters) OVER w AS next_enters
  FROM log WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY mobile, station ORDER BY ts, enters)),
stays AS (SELECT mobile, station, ts AS start, next_ts AS stop FROM paired WHERE enters AND NOT next_enters),
pairs AS (
  SELECT a.mobile, a.station AS one, b.station AS other, greatest(a.start, b.start) AS start,
         least(a.stop, b.stop) AS stop
  FROM stays a JOIN stays b ON a.mobile = b.mobile AND a.station < b.station AND a.start < b.stop AND b.start < a.stop)
SELECT mobile, count(*)::BIGINT AS clashes, count(DISTINCT (one, other))::BIGINT AS station_pairs,
       min(start) AS first_clash, max(epoch_ms(stop) // 1000 - epoch_ms(start) // 1000)::BIGINT AS longest_seconds
FROM pairs GROUP BY mobile
"""
