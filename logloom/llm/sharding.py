"""Shards of equal load by vector bin packing.

Rows are packed in parts.  A part holds many small groups of equal texts, or one large
group; only a group that exceeds a shard's fair share is packed in pieces.  The number of
parts is bounded however many documents there are, so the packing itself runs on the
driver: the largest part first, each to the shard where the dot product of its load
(bytes, tokens, rows) with the shard's free capacity is highest.  A few swaps at the end even
out what the last parts left.

The rows of a large group are numbered piece by piece, also where these share a shard, so
that no task has to order a whole group.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logloom.llm.rows import read_rows, stored, texts

PARTS = 1 << 14
ROW_BYTES = 16
LOADS = ["size", "tokens", "rows"]
UNEVEN = 0.001    # of a shard's fair share
FIRST_LOAD = 20   # weight of the first load where not all can be even
CHOICES = 512     # parts of a shard that a swap chooses from


def assign_parts(loads: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each part; ``loads`` has a row for each part.

    A part goes where it fits best among the shards that have room for all of its loads, or
    else where the least is exceeded.  Of equal places the first is taken.
    """
    share = loads / np.maximum(loads.sum(0), 1) * shards
    free = np.ones((shards, share.shape[1]))
    shard = np.zeros(len(share), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        fits = (free >= share[i]).all(1)
        value = np.where(fits, free @ share[i], -np.inf) if fits.any() else (free - share[i]).min(1)
        shard[i] = np.argmax(value)
        free[shard[i]] -= share[i]
    if len(share):
        _even_out(share, shard, -free)
    return shard


def _even_out(share: np.ndarray, shard: np.ndarray, excess: np.ndarray) -> None:
    """Swap parts between shards until no load is off by more than ``UNEVEN``, or no swap helps.

    The first load counts most.  Each step moves one part, or swaps two, between one of the
    worst shards and one that is off the other way.
    """
    weight = np.where(np.arange(share.shape[1]), 1, FIRST_LOAD)
    off = lambda e: (weight * e ** 2).sum(-1)

    def some(k: int) -> np.ndarray:
        """Parts of a shard, spread over all sizes, and -1 for none."""
        parts = np.flatnonzero(shard == k)
        return np.append(parts[::len(parts) // CHOICES + 1], -1)

    def improve() -> bool:
        for k in np.argsort(-off(excess), kind="stable")[:5]:
            for m in np.argsort((weight * excess * excess[k]).sum(1), kind="stable")[:5]:
                give, take = some(k), some(m)
                moved = (share[give] * (give >= 0)[:, None])[:, None] - (share[take] * (take >= 0)[:, None])[None]
                after = off(excess[k] - moved) + off(excess[m] + moved)
                i, j = np.unravel_index(np.argmin(after), after.shape)
                if k != m and after[i, j] < 0.999 * (off(excess[k]) + off(excess[m])):
                    for part, to in ((give[i], m), (take[j], k)):
                        if part >= 0:
                            shard[part] = to
                    excess[k] -= moved[i, j]
                    excess[m] += moved[i, j]
                    return True
        return False

    for _ in range(50 * len(excess)):
        if np.abs(excess).max() <= UNEVEN or not improve():
            break


def shard_documents(documents: DataFrame, shards: int) -> DataFrame:
    """Place every row in one of ``shards`` shards with near equal bytes, words and rows.

    Returns ``doc_id, size`` (UTF-8 bytes of the text and ``ROW_BYTES`` for the
    rest of the row), ``tokens`` (words), ``text_crc32``, ``shard`` and ``slot``,
    the row's place in its shard from 0.  Equal texts lie in one shard unless they
    exceed its fair share of all bytes, tokens or rows.  A null text has no bytes; repeated rows are placed each; an
    empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(texts(documents).select(
        "id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.regexp_count(text, F.lit(r"[^ \t-\r]+")).cast("long").alias("tokens"),
        F.lit(1).cast("long").alias("rows"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("group"), F.monotonically_increasing_id().alias("row")), "sizes")
    total = rows.agg(*[F.sum(c).alias(c) for c in LOADS]).first()
    # each of these groups has at least 1 / PARTS of a load: no more than 3 * PARTS of them
    share = F.greatest(*[F.sum(c) / max(total[c] or 0, 1) for c in LOADS])
    large = (rows.groupBy("group").agg(F.ceil(share * PARTS).alias("pieces"),
                                       (share * shards > 1).alias("split"))
             .where("pieces > 1"))
    placed = (rows.join(F.broadcast(large), "group", "left")
              .withColumn("part", F.when(F.col("pieces").isNull(), F.pmod("group", F.lit(PARTS)))
                          .otherwise(F.col("group")))
              .withColumn("piece", F.when(F.col("pieces").isNull(), F.lit(-1))
                          .otherwise(F.pmod(F.xxhash64("row"), "pieces")))
              .withColumn("split", F.coalesce("split", F.lit(False)))
              .drop("pieces", "group"))
    parts = (placed.groupBy("part", "piece")
             .agg(*[F.sum(c).alias(c) for c in LOADS], F.first("split").alias("split")).toPandas())
    parts = parts.sort_values(["part", "piece"], ignore_index=True)
    # small groups have the piece -1, and a large one that stays whole counts as its piece 0
    together = parts.groupby(["part", parts["piece"].where(parts["split"], parts["piece"].clip(upper=0))])
    parts["shard"] = assign_parts(together[LOADS].sum().to_numpy(float), shards)[together.ngroup()]
    parts["before"] = parts.groupby("shard")["rows"].cumsum() - parts["rows"]
    where = documents.sparkSession.createDataFrame(
        parts[["part", "piece", "shard", "before"]].astype("int64"),
        "part long, piece long, shard int, before long")
    rank = F.row_number().over(Window.partitionBy("part", "piece").orderBy("id", "row"))
    return (placed.withColumn("rank", rank).join(F.broadcast(where), ["part", "piece"])
            .select(F.col("id").alias("doc_id"), "size", "tokens", "text_crc32", "shard",
                    (F.col("before") + F.col("rank") - 1).alias("slot")))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents in 40 shards of near equal bytes."""
    return shard_documents(read_rows(spark, base_dir, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "tokens")
