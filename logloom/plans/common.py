"""Shared plumbing for the jobs: input scans, stored parse results with their
quarantine, materialised results and checkpointed intermediates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.session import scratch_path, stable
from logloom.sources.layouts import REJECT_PREFIX, Parsed
from logloom.sources.tables import read_table

# embedded, in-process database used when no server URL is given
LOCAL_DB_URL = "jdbc:derby:memory:logloom;create=true"


def lines(spark: SparkSession, base_dir: str, table: str, *extra: str) -> DataFrame:
    """``line_id, value`` (plus ``extra`` columns) of a raw line table."""
    return read_table(spark, base_dir, table, ["line_id", *extra, "value"])


def store_parsed(spark: SparkSession, parsed: Parsed, job: str, output: str | None = None) -> Parsed:
    """Write typed rows and quarantined lines in one pass over the input.

    One table partitioned by ``_valid``: ``_valid=true`` holds the typed rows,
    ``_valid=false`` the rejected lines.  Returns both read back; partition
    pruning makes each read touch only its own folder.  ``output`` names the new
    folder to write, where ``rejected_lines`` finds the quarantine later.
    """
    path = output or scratch_path(spark, f"parsed/{job}")
    parsed.flagged.write.mode("errorifexists").partitionBy("_valid").parquet(path)
    stored = spark.read.schema(parsed.flagged.schema).parquet(path)
    row_cols = parsed.rows.columns
    reject_cols = parsed.rejects.columns
    rows = stored.where(F.col("_valid")).select(*row_cols)
    rejects = stored.where(~F.col("_valid")).select(
        *[F.col(f"{REJECT_PREFIX}{c}").alias(c) for c in reject_cols])
    return Parsed(rows, rejects)


def rejected_lines(spark: SparkSession, output: str) -> DataFrame:
    """The lines that a parse job with this ``output`` put in quarantine."""
    stored = spark.read.parquet(output).where(~F.col("_valid"))
    return stored.select(*[F.col(c).alias(c.removeprefix(REJECT_PREFIX))
                           for c in stored.columns if c.startswith(REJECT_PREFIX)])


def materialize(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to the work folder and read it back.

    Jobs with several outputs (a typed result plus text files, say) compute
    their result once this way and cut the lineage for the later writes.
    """
    path = scratch_path(spark, f"results/{job}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
