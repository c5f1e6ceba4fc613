"""Parquet tables laid out as ``<base_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one table; naming ``columns`` prunes the parquet read to them."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 files_per_batch: int | None = None, bytes_per_batch: int = 16 << 30) -> DataFrame:
    """Stream a table's files as they arrive, whether ``<name>.parquet`` is one
    file or a folder of part files (as Spark writes tables).

    A micro-batch takes ``files_per_batch`` files, or else files of about
    ``bytes_per_batch`` together, so that a replay of a long history runs in steps.

    File streams read folders; a single-file table is streamed from its parent
    folder with a filter on its file name.
    """
    path = table_path(base_dir, name)
    static = spark.read.parquet(path)
    files = static.inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    reader = spark.readStream.schema(static.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)
    return reader.parquet(path)
