"""Sequence packing by power-of-two decomposition.

Each document's ids are cut into pieces whose lengths are powers of two, the
longest first: as many of ``max_tokens`` as fit, then one for each binary digit
of the rest.  Pieces of one length form a bucket, and a batch is drawn from one
bucket.  So every sequence holds one piece, needs no padding, and never crosses
documents.  Nothing is shuffled: a task packs the documents it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.rows import read_rows, texts
from logloom.llm.tokens import binary_rows, encoder, vocabulary_path
from logloom.llm.words import slices

MAX_TOKENS = 4096
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def binary_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, at most ``longest`` (itself one), that sum to ``n``."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in range(rest.bit_length())[::-1]
                                         if rest >> b & 1]


def pack(documents: DataFrame, vocabulary: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Training sequences of at most ``max_tokens`` (a power of two) ids.

    Returns one row per sequence: ``doc_id``, ``start`` (the document's ids
    before it), ``length`` (its bucket), ``doc_tokens`` (ids of the document,
    end id included), ``ids`` (little-endian unsigned 32-bit) and
    ``sequence_id``, unique in the result.  A null or empty text gives one
    sequence of the end id; repeated rows are packed each; an empty table gives
    no rows; other columns are ignored.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary).encode
        for batch in slices(batches, "text"):
            ids, at = encode(batch.column("text"))
            tokens = np.diff(at)
            lengths = [binary_lengths(int(n), max_tokens) for n in tokens]
            count = [len(row) for row in lengths]
            length = np.array([n for row in lengths for n in row], np.int64)
            ends = np.cumsum(length)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(len(count)), count))),
                pa.array(ends - length - np.repeat(at[:-1], count)),
                pa.array(length),
                pa.array(np.repeat(tokens, count)),
                binary_rows(ids, ends),
            ], ["doc_id", "start", "length", "doc_tokens", "ids"])

    return (texts(documents).mapInArrow(pieces, PIECES)
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every id of the documents lies after packing, with checksums of the pieces."""
    packed = pack(read_rows(spark, base_dir, "documents"), vocabulary_path())
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"))
