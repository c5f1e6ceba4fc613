"""Session helpers: a tuned local session for tests and a shared work folder.

Jobs that write intermediate tables, text outputs or streaming checkpoints put
them under the session's checkpoint folder (``spark.checkpoint.dir``), which a
cluster points at shared storage.  Only a local session without that setting
gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "logloom", extra: dict | None = None) -> SparkSession:
    """A local session with the settings every job here assumes.

    UTC session time zone, adaptive execution with skew-join splitting, Arrow
    transfer for pandas, and no web UI.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getCheckpointDir(),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value.rstrip("/")
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new temporary folder, which is also
    installed as its checkpoint folder; a cluster session without one is an
    error, because a machine-local folder would not survive a lost executor.
    """
    found = _configured_dir(spark)
    if found:
        return found
    try:
        master = spark.sparkContext.master or ""
    except Exception:
        master = spark.conf.get("spark.master", "") or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)")
    folder = tempfile.mkdtemp(prefix="logloom-")
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        return folder
    return _configured_dir(spark) or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder for one run of a job.

    All paths of an application lie in one folder, named by its id, so that it can be removed
    once its results are no longer needed.
    """
    return f"{work_dir(spark)}/logloom/{spark.conf.get('spark.app.id', 'tables')}/{name}-{uuid.uuid4().hex[:12]}"


def stable(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder and cut its lineage.

    Used for a reduced intermediate (a rollup) that several branches of a job
    read, so that the raw input is scanned and parsed once; the files survive
    lost executors.
    """
    folder = work_dir(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
