"""Subscriber dwell time at cell stations.

A station log has one row per enter (flag ``1``) or leave (any other flag).
Giving enters a negative time and leaves a positive one, the sum per
subscriber and station is the time spent there, without pairing rows: a sort-
free aggregate.  Unpaired rows are not corrected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from logloom.functions.times import compact_time, utc_date
from logloom.operators.joins import bounded_broadcast
from logloom.operators.ranking import rank_within_groups, top_k_per_group

ENTER_FLAG = "1"

RAW = "raw"
PARSED = "parsed"


def signed_time(time, flag):
    return F.when(flag == ENTER_FLAG, -time).otherwise(time)


def signed_station_times(log: DataFrame) -> DataFrame:
    """``line_id, mobile, station, signed_time``: minus on enter, plus on leave."""
    return log.select("line_id", "mobile", "station",
                      signed_time(F.col("time"), F.col("flag")).alias("signed_time"))


def station_dwell(log: DataFrame, clock: str = RAW) -> DataFrame:
    """``mobile, station, dwell`` summed over signed times.

    ``clock="raw"`` sums the written numbers, which is right for epoch times;
    ``clock="parsed"`` reads them as ``yyyyMMddHHmmss`` UTC clock times and sums
    epoch seconds, leaving out rows whose time is not a real time.  The parsed
    clock reads ``time_text`` (the field as written) when the log carries it.
    """
    if clock == RAW:
        t = F.col("time")
        rows = log
    elif clock == PARSED:
        text = F.col("time_text") if "time_text" in log.columns else F.col("time").cast("string")
        ts = compact_time(text)
        rows = log.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
        t = F.unix_seconds(F.col("_ts"))
    else:
        raise ValueError(f"clock must be {RAW!r} or {PARSED!r}")
    return (rows.groupBy("mobile", "station")
            .agg(F.sum(signed_time(t, F.col("flag"))).alias("dwell")))


def with_station_coords(dwell: DataFrame, sites: DataFrame) -> DataFrame:
    """Inner join on the exact station id; a station listed twice matches twice."""
    coords = bounded_broadcast(sites.select("station", "longitude", "latitude"))
    return dwell.join(coords, "station", "inner") \
        .select("mobile", "station", "dwell", "longitude", "latitude")


def dwell_order() -> list:
    return [F.desc("dwell"), F.asc("station")]


def top_stations(dwell: DataFrame, k: int = 2) -> DataFrame:
    """``mobile, station, dwell, rank``: each subscriber's k longest stays."""
    return top_k_per_group(dwell, ["mobile"], dwell_order(), k) \
        .select("mobile", "station", "dwell", "rank")


def top_stations_with_coords(dwell: DataFrame, sites: DataFrame, k: int = 2) -> DataFrame:
    """Join before ranking, so unknown stations take no place."""
    joined = with_station_coords(dwell, sites)
    order = dwell_order() + [F.asc("longitude"), F.asc("latitude")]
    return top_k_per_group(joined, ["mobile"], order, k) \
        .select("mobile", "station", "dwell", "longitude", "latitude", "rank")


def rank_stations(dwell: DataFrame) -> DataFrame:
    """Full ranking of every subscriber's stations."""
    return rank_within_groups(dwell, ["mobile"], dwell_order()) \
        .select("mobile", "station", "dwell", "rank")


def station_flows(entries: DataFrame) -> DataFrame:
    """``from_station, to_station, moves, mobiles`` from ``mobile, ts, station`` of enters.

    Neighbouring enters are found within each day of a mobile, and between its days from
    one row per day, so a mobile with very many lines is spread over its days.
    """
    dated = entries.withColumn("day", utc_date(F.col("ts")))
    place = F.struct("ts", "station")
    within = dated.select("mobile", F.lag("station").over(
        Window.partitionBy("mobile", "day").orderBy("ts", "station")).alias("from_station"),
        F.col("station").alias("to_station"))
    ends = dated.groupBy("mobile", "day").agg(F.min(place).getField("station").alias("to_station"),
                                              F.max(place).getField("station").alias("last"))
    between = ends.select("mobile", F.lag("last").over(
        Window.partitionBy("mobile").orderBy("day")).alias("from_station"), "to_station")
    moves = (within.union(between).where("from_station != to_station")
             .groupBy("from_station", "to_station", "mobile").agg(F.count(F.lit(1)).alias("n")))
    return moves.groupBy("from_station", "to_station").agg(
        F.sum("n").alias("moves"), F.count("mobile").alias("mobiles"))
