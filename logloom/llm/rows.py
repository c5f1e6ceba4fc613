"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from logloom.session import scratch_path


def read_rows(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def texts(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, text`` alone, so that no other column can clash with an operator's own."""
    return documents.select(F.col(id_col).cast("long").alias("id"),
                            F.col(text_col).cast("string").alias("text"))


def beside_text(documents: DataFrame) -> DataFrame:
    """``document, text``: all other columns as one, so that none can clash and no text is held twice.

    ``document`` keeps the order of the columns, with a stand-in for the text.
    """
    return documents.select(F.struct(*[F.lit(True).alias(c) if c == "text" else F.col(f"`{c}`")
                                       for c in documents.columns]).alias("document"), "text")


def stored(df: DataFrame, name: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later steps then start from files that outlive any executor.  A reader holds up to 4,096 rows
    of a file at once, so very large rows need a limit of ``rows_per_file``.
    """
    path = scratch_path(df.sparkSession, name)
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bucket_of(column: Column, modulus: int, remainder: int) -> Column:
    """Whether crc32 of a column's text leaves ``remainder``; false for null."""
    return F.coalesce(F.crc32(column.cast("string")) % modulus == remainder, F.lit(False))
