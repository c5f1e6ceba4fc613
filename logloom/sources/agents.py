"""Collector agents: events with headers and a byte body.

Agents push their events to folders or topics; a job pools the event streams of
all agents with ``unionByName`` and reads each body as one text line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.functions.text import decode_utf8

AGENT_EVENT_SCHEMA = ("event_id bigint, agent string, headers map<string,string>, "
                      "body binary, arrival_ts timestamp")


def agent_streams(spark: SparkSession, locations: Sequence[str], fmt: str = "parquet",
                  schema: str = AGENT_EVENT_SCHEMA, glob: str | None = None) -> DataFrame:
    """Pool the event streams written by several agents into one stream."""
    streams = []
    for loc in locations:
        reader = spark.readStream.schema(schema).format(fmt)
        if glob:
            reader = reader.option("pathGlobFilter", glob)
        streams.append(reader.load(loc))
    pooled = streams[0]
    for s in streams[1:]:
        pooled = pooled.unionByName(s)
    return pooled


def event_lines(events: DataFrame) -> DataFrame:
    """``value, arrival_ts``: each body as text; an empty body is an empty line."""
    return events.select(decode_utf8(F.col("body")).alias("value"), "arrival_ts")
