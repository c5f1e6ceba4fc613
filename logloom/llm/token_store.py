"""Token ids stored as directly addressable codes.

An id is cut into chunks of ``CHUNK`` bits, the lowest first.  Level k holds the
k-th chunk of every id that has one, and a bitmap that tells which of them go on
to level k + 1.  The rank directory counts the bitmap's ones before each block
of ``RANK_BITS`` bits, so the place of an id's next chunk is one directory entry
plus the ones of one block, and any token is read without decoding its
neighbours.

Ids are stored in segments of a bounded number of tokens, as rows of a Parquet
table: every store that Spark can write holds them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from logloom.llm.rows import read_rows, texts
from logloom.llm.tokens import binary_rows, encoder, vocabulary_path
from logloom.llm.words import slices
from logloom.session import scratch_path

CHUNK = 8
RANK_BITS = 512
SEGMENT = "part int, before long, doc_ids array<long>, lengths array<long>, codes binary"


def encode_codes(ids: np.ndarray) -> bytes:
    """One segment: the number of levels, then each level's size, chunks, bitmap and ranks."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest >> CHUNK > 0
        bits = np.packbits(more, bitorder="little")
        ones = np.concatenate([[0], np.cumsum(more)])[:len(rest) + 1:RANK_BITS]
        levels.append(np.uint32(len(rest)).tobytes() + rest.astype(np.uint8).tobytes()
                      + bits.tobytes() + ones.astype("<u4").tobytes())
        rest = rest[more] >> CHUNK
    return np.uint32(len(levels)).tobytes() + b"".join(levels)


class Codes:
    """Reads a segment made by ``encode_codes``."""

    def __init__(self, data: bytes):
        self.levels, at = [], 4
        for _ in range(int(np.frombuffer(data, "<u4", 1)[0])):
            n = int(np.frombuffer(data, "<u4", 1, at)[0])
            bits, ranks = (n + 7) // 8, n // RANK_BITS + 1
            self.levels.append((np.frombuffer(data, np.uint8, n, at + 4),
                                np.frombuffer(data, np.uint8, bits, at + 4 + n),
                                np.frombuffer(data, "<u4", ranks, at + 4 + n + bits)))
            at += 4 + n + bits + 4 * ranks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The i-th id, from one chunk, bit and rank in each level."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (chunks, bits, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << CHUNK * k
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // RANK_BITS
            before = np.unpackbits(bits[block * RANK_BITS // 8:(i >> 3) + 1], bitorder="little")
            i = int(ranks[block]) + int(before[:i - block * RANK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        value = np.zeros(0, np.uint32)
        for chunks, bits, _ in reversed(self.levels):
            more = np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)
            level = chunks.astype(np.uint32)
            level[more] |= value << np.uint32(CHUNK)
            value = level
        return value


def write_token_store(documents: DataFrame, vocabulary: str, path: str) -> None:
    """Encode whole texts and write their ids to ``path`` in ascending ``doc_id`` order.

    A row holds a segment: its ``part`` of the id range, the ids ``before`` it in
    that part, its documents' ``doc_ids`` and ``lengths``, and their ``codes``.
    Each document ends with the end id; a null or empty text has only that.
    Null ids come first; rows that share an id are kept each.  An empty table
    gives an empty store; other columns are ignored.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, encode, before = TaskContext.get().partitionId(), encoder(vocabulary).encode, 0
        for batch in slices(batches, "text"):
            ids, at = encode(batch.column("text"))
            one = pa.array([0, batch.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([before], pa.int64()),
                pa.ListArray.from_arrays(one, batch.column("id")),
                pa.ListArray.from_arrays(one, pa.array(np.diff(at))),
                pa.array([encode_codes(ids)], pa.binary()),
            ], ["part", "before", "doc_ids", "lengths", "codes"])
            before += len(ids)

    (texts(documents).repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit.
    """
    store = spark.read.schema(SEGMENT).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each part, so as many as the writing job had tasks
    parts = (store.groupBy("part").agg(F.sum(size).alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_start")))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths = batch.column("lengths")[row].values.to_numpy()
                ends = np.cumsum(lengths)
                ids = Codes(batch.column("codes")[row].as_py()).all()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_ids")[row].values,
                    pa.array(ends - lengths + batch.column("first")[row].as_py()),
                    pa.array(lengths), binary_rows(ids, ends),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return (store.join(F.broadcast(parts), "part")
            .select((F.col("part_start") + F.col("before")).alias("first"),
                    "doc_ids", "lengths", "codes")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_store_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the documents' ids, read them back, and list where each document lies."""
    path = scratch_path(spark, "token-store")
    write_token_store(read_rows(spark, base_dir, "documents"), vocabulary_path(), path)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
