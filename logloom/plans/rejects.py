"""The lines that the parsers reject, from all sources in one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.plans.common import lines
from logloom.plans.items import GAME_TOPIC
from logloom.session import scratch_path
from logloom.sources import layouts
from logloom.sources.tables import read_table

# line table: its parser, field separator and least number of fields
LINE_SOURCES = {
    "gateway_lines": (layouts.parse_gateway_log, layouts.PIPE, 2),
    "web_lines": (layouts.parse_url_log, layouts.TAB, 2),
    "station_lines": (layouts.parse_station_log, layouts.COMMA, 4),
    "station_sites": (layouts.parse_station_info, layouts.COMMA, 3),
    "ip_ranges": (layouts.parse_ip_rules, layouts.PIPE, 7),
    "game_lines": (layouts.parse_game_log, layouts.PIPE, 4),
}
ITEM_FIELDS = 13


def _rejected(rejects: DataFrame, source: str, partition, key: str, line: str, sep: str, least: int) -> DataFrame:
    short = F.size(layouts.fields(F.col(line), sep)) < least
    return rejects.select(F.lit(source).alias("source"), partition.cast("int").alias("partition"),
                          F.col(key).cast("bigint").alias("id"),
                          F.when(short, "fields").otherwise("value").alias("reason"), F.col(line).alias("line"))


def rejected_lines(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """``source, partition, id, reason, line`` of every line that does not parse.

    ``reason`` is ``fields`` for lines with too few fields, else ``value``.  The rows are
    written to the new folder ``output``, one folder per source, and read back.
    """
    records = read_table(spark, base_dir, "topic_records", ["topic", "partition", "offset", "value", "arrival_ts"])
    found = _rejected(layouts.parse_item_log(records.where(F.col("topic") == GAME_TOPIC)).rejects,
                      "topic_records", F.col("partition"), "offset", "line", layouts.TAB, ITEM_FIELDS)
    for table, (parse, sep, least) in LINE_SOURCES.items():
        extra = ["path"] if table == "game_lines" else []
        rejects = parse(lines(spark, base_dir, table, *extra)).rejects
        found = found.union(_rejected(rejects, table, F.lit(None), "line_id", "value", sep, least))
    path = output or scratch_path(spark, "tables/rejected_lines")
    found.write.partitionBy("source").parquet(path)
    return spark.read.schema(found.schema).parquet(path).select(*found.columns)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating the job's result.

REJECTED_LINES_SQL = r"""
WITH split AS (
  SELECT 'gateway_lines' AS source, NULL::INTEGER AS "partition", line_id AS id, value AS line, 2 AS least,
         string_split(value, '|') AS f FROM gateway_lines
  UNION ALL SELECT 'web_lines', NULL, line_id, value, 2, string_split(value, chr(9)) FROM web_lines
  UNION ALL SELECT 'station_lines', NULL, line_id, value, 4, string_split(value, ',') FROM station_lines
  UNION ALL SELECT 'station_sites', NULL, line_id, value, 3, string_split(value, ',') FROM station_sites
  UNION ALL SELECT 'ip_ranges', NULL, line_id, value, 7, string_split(value, '|') FROM ip_ranges
  UNION ALL SELECT 'game_lines', NULL, line_id, value, 4, string_split(value, '|') FROM game_lines
  UNION ALL SELECT 'topic_records', "partition", "offset", decode(value), 13, string_split(decode(value), chr(9))
  FROM topic_records WHERE topic = 'gamelogs'),
judged AS (
  SELECT *, CASE source
    WHEN 'station_lines' THEN regexp_matches(f[2], '^[0-9]+$') AND try_cast(f[2] AS BIGINT) IS NOT NULL
    WHEN 'station_sites' THEN regexp_matches(f[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                          AND regexp_matches(f[3], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    WHEN 'ip_ranges' THEN try_cast(f[3] AS BIGINT) <= try_cast(f[4] AS BIGINT)
    WHEN 'game_lines' THEN regexp_matches(f[2], '^[0-9]{4}年[0-9]{1,2}月[0-9]{1,2}日,.*,[0-9]{2}:[0-9]{2}:[0-9]{2}$')
      AND try_strptime(regexp_replace(f[2], '^([0-9]{4})年([0-9]{1,2})月([0-9]{1,2})日,.*,(.{8})$', '\1-\2-\3 \4'),
                       '%Y-%m-%d %H:%M:%S') IS NOT NULL
    WHEN 'topic_records' THEN regexp_matches(f[13], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
      AND try_strptime(f[13], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    ELSE true END AS good
  FROM split)
SELECT source, "partition", id, CASE WHEN len(f) < least THEN 'fields' ELSE 'value' END AS reason, line
FROM judged WHERE len(f) < least OR good IS NOT TRUE OR line IS NULL
"""
