"""Jobs over whole tables: search-index documents and profile rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.operators import documents
from logloom.operators.ranking import sort_multi_key, sql_over_view
from logloom.sources.search import read_search_index
from logloom.sources.tables import read_table, table_path

ACCESS_TYPE = 1
ACCESS_LO = 1772928000
ACCESS_HI = 1773014399

# the two oldest people aged at least 20, by SQL over the ``person`` view
OLDEST_ADULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id) AS INT) AS pos, id, name, age
FROM (SELECT id, name, age FROM person WHERE age >= 20 ORDER BY age DESC, id LIMIT 2) AS top
"""


def _access_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    # the stored table is an export of the index; a live index reads the same way
    return read_search_index(spark, table_path(base_dir, "access_docs"), fmt="parquet")


def search_access_count(spark: SparkSession, base_dir: str, access_type: int = ACCESS_TYPE,
                        lo: int = ACCESS_LO, hi: int = ACCESS_HI) -> DataFrame:
    return documents.count_matching(_access_docs(spark, base_dir), access_type, lo, hi)


def search_matching_docs(spark: SparkSession, base_dir: str, access_type: int = ACCESS_TYPE,
                         lo: int = ACCESS_LO, hi: int = ACCESS_HI) -> DataFrame:
    return documents.matching_docs(_access_docs(spark, base_dir), access_type, lo, hi)


def oldest_adults_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    profiles = read_table(spark, base_dir, "profiles", ["id", "name", "age"])
    return sql_over_view(spark, profiles, "person", OLDEST_ADULTS_SQL)


def sort_by_score_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """All profiles numbered by score descending, then age ascending (nulls last)."""
    profiles = read_table(spark, base_dir, "profiles", ["id", "name", "score", "age"])
    order = [F.desc_nulls_last("score"), F.asc_nulls_last("age"), F.asc("id")]
    return sort_multi_key(profiles, order, "pos").select("pos", "id", "name", "score", "age")


def access_by_type_in_range(spark: SparkSession, base_dir: str, lo: int | None = ACCESS_LO,
                            hi: int | None = ACCESS_HI) -> DataFrame:
    """Documents, clients and URLs per access type; no bounds take the whole index."""
    return documents.access_by_type(_access_docs(spark, base_dir), lo, hi)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating each job's result.

ACCESS_COUNT_SQL = f"""
SELECT count(*)::BIGINT AS cnt FROM access_docs
WHERE access.type = {ACCESS_TYPE} AND access.time BETWEEN {ACCESS_LO} AND {ACCESS_HI}
"""
MATCHING_ACCESS_DOCS_SQL = f"""
SELECT doc_id, access.type AS type, access.time AS time, url FROM access_docs
WHERE access.type = {ACCESS_TYPE} AND access.time BETWEEN {ACCESS_LO} AND {ACCESS_HI}
"""
OLDEST_TWO_ADULTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY age DESC, id) AS INTEGER) AS pos, id, name, age
FROM (SELECT id, name, age FROM profiles WHERE age >= 20 ORDER BY age DESC, id LIMIT 2) AS top
"""
PROFILES_BY_SCORE_AGE_SQL = """
SELECT row_number() OVER (ORDER BY score DESC NULLS LAST, age ASC NULLS LAST, id)::BIGINT AS pos,
       id, name, score, age
FROM profiles
"""
ACCESS_BY_TYPE_SQL = f"""
SELECT access.type AS type, count(*)::BIGINT AS docs, count(DISTINCT client_ip)::BIGINT AS clients,
       count(DISTINCT url)::BIGINT AS urls
FROM access_docs WHERE access.time BETWEEN {ACCESS_LO} AND {ACCESS_HI} GROUP BY access.type
"""
