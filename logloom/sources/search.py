"""Search-index documents: a live index or an export of it.

With the index connector on the classpath, ``read_search_index`` scans the
index and pushes the job's filters into the server-side query.  An export
(JSON or parquet with the same nested fields) is read with the file reader,
where nested-field filters reach the row-group statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCESS_DOC_SCHEMA = "doc_id string, access struct<type:int, time:bigint>, client_ip string, url string"
INDEX_FORMAT = "org.elasticsearch.spark.sql"


def read_search_index(spark: SparkSession, source: str, fmt: str = INDEX_FORMAT,
                      schema: str = ACCESS_DOC_SCHEMA, options: dict | None = None) -> DataFrame:
    """Documents of index (or export path) ``source``."""
    reader = spark.read.format(fmt)
    if fmt == INDEX_FORMAT:
        reader = reader.option("es.read.field.as.array.exclude", "access")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load(source)
    if fmt != "parquet":
        reader = reader.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load(source)
