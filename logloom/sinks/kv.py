"""Keyed stores that streaming jobs upsert into.

:class:`KeyedParquetStore` keeps one folder per micro-batch, written with
overwrite, so a replayed batch replaces its own rows; reading resolves each
key to its row from the latest batch.  It stands in for a key-value server
(or a table format with MERGE) when none is available, and it lives on the
shared work folder, so it survives lost executors.

:class:`KeyValueStore` is the interface the writers use; any client with
``upsert(batch_df, batch_id)`` and ``read(spark)`` fits, for instance one
that pushes ``foreachPartition`` batches to a key-value server.  A row whose
values are all null removes its key.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


class KeyValueStore(Protocol):
    def upsert(self, batch: DataFrame, batch_id: int) -> None: ...

    def read(self, spark: SparkSession) -> DataFrame: ...


def read_written(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """The parquet table at ``path``, or an empty one of ``schema`` before the first write.

    Any other error, such as a damaged file or a refused connection, is raised.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class KeyedParquetStore:
    """Upsert-by-key store on parquet: versioned batch folders, latest wins.

    ``compact`` writes the current rows as a snapshot; later reads start from
    the newest snapshot and skip the batches it covers.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def _versions(self, spark: SparkSession) -> DataFrame:
        versions = read_written(spark, self.path, self.schema and f"{self.schema}, batch_id int")
        snapshots = read_written(spark, f"{self.path}-snapshots", "upto int")
        upto = snapshots.agg(F.max("upto")).first()[0]
        if upto is None:
            return versions
        newest = snapshots.where(F.col("upto") == upto).withColumnRenamed("upto", "batch_id")
        return versions.where(F.col("batch_id") > upto).unionByName(newest)

    def _latest(self, versions: DataFrame) -> DataFrame:
        # the latest version of each key; max_by combines inside map tasks first
        values = [c for c in versions.columns if c not in self.keys and c != "batch_id"]
        latest = versions.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_latest"))
        rows = latest.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in values])
        return rows.where(F.coalesce(*[F.col(c).isNotNull() | F.lit(None) for c in values], F.lit(False)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._latest(self._versions(spark))

    def compact(self, spark: SparkSession) -> None:
        """Write a snapshot up to the newest batch; call it between runs of the job."""
        versions = self._versions(spark)
        upto = versions.agg(F.max("batch_id")).first()[0]
        if upto is not None:
            self._latest(versions).write.mode("overwrite").parquet(f"{self.path}-snapshots/upto={upto}")


class AppendOnceStore:
    """Append-only store keyed by batch: a replayed batch overwrites its own
    folder, so every ``batch_id`` appears once.  Reading returns all batches
    with their ``batch_id``."""

    def __init__(self, path: str, schema: str | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_written(spark, self.path, self.schema)
