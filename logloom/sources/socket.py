"""Lines from a TCP socket (for demos; the socket source is not fault tolerant)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """``value, arrival_ts`` per line received."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", True).load()
            .withColumnRenamed("timestamp", "arrival_ts"))
