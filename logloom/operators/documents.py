"""Access documents of a search index: term and closed-range matches.

Predicates on the nested ``access`` struct reach the scan: parquet pushes
nested-field filters to its row-group statistics, and a search-index
connector turns them into a server-side query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def access_matches(docs: DataFrame, access_type: int, lo: int, hi: int) -> DataFrame:
    """``access.type == access_type`` and ``lo <= access.time <= hi``; nulls never match."""
    t = F.col("access.type")
    tm = F.col("access.time")
    return docs.where((t == access_type) & (tm >= lo) & (tm <= hi))


def matching_docs(docs: DataFrame, access_type: int, lo: int, hi: int) -> DataFrame:
    return access_matches(docs, access_type, lo, hi).select(
        "doc_id", F.col("access.type").alias("type"), F.col("access.time").alias("time"), "url")


def count_matching(docs: DataFrame, access_type: int, lo: int, hi: int) -> DataFrame:
    return access_matches(docs, access_type, lo, hi).agg(F.count(F.lit(1)).alias("cnt"))


def access_by_type(docs: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """``type, docs, clients, urls`` of the documents with ``lo <= access.time <= hi``.

    A bound left out does not apply; without both, documents without a time count too.
    """
    if lo is not None:
        docs = docs.where(F.col("access.time") >= lo)
    if hi is not None:
        docs = docs.where(F.col("access.time") <= hi)
    return docs.groupBy(F.col("access.type").alias("type")).agg(
        F.count(F.lit(1)).alias("docs"), F.count_distinct("client_ip").alias("clients"),
        F.count_distinct("url").alias("urls"))
