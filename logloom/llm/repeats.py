"""Removal of long passages that occur more than once in a corpus.

The repeated passages are found on a compacted de Bruijn graph of words, whose
edges are all runs of ``size`` consecutive words:

1. Every edge is assigned to its smallest word ``SEED``-mer.  Neighbouring edges
   with the same seed form a path, and equal edges have equal seeds, so a seed
   that occurs once rules out its whole path.
2. Paths are joined by their seed.  Where all occurrences of a seed read the same
   (no branch), the whole path is repeated, and one row stands for all its edges.
3. Where a seed branches, one occurrence of each different path is read again at
   its source coordinates and compared edge by edge.

Only about one row for every 15 words is shuffled in the first two steps, and a
passage that many documents share costs one comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.rows import read_rows, stored, texts
from logloom.llm.words import hash_ranges, slices, split_words, window_starts, windows

WINDOW = 35
SEED = 8
_PLACE = np.uint64((1 << 28) - 1)


def _seeds(words, size: int) -> tuple[np.ndarray, ...]:
    """Paths of a batch: seed hash, path hash, first edge and number of edges."""
    width = size - SEED + 1
    edges = window_starts(words, size)
    if not len(edges):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none.astype(np.uint64), none, none
    n = len(words.hash) - SEED + 1
    mers = hash_ranges(words.hash, np.arange(n), np.arange(n) + SEED)
    # the position in the low bits makes the leftmost of equal seeds the smallest
    least = (mers & ~_PLACE) | (np.arange(n, dtype=np.uint64) & _PLACE)
    reach = 1
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    seed = (least[edges] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, (np.diff(seed) != 0) | (np.diff(edges) != 1)))
    count = np.diff(np.append(first, len(edges)))
    start = edges[first]
    return mers[seed[first]], hash_ranges(words.hash, start, start + count + size - 1), start, count


def _paths(documents: DataFrame, size: int) -> DataFrame:
    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            seed, path, start, count = _seeds(words, size)
            text = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays([
                pa.array(seed.view(np.int64)), pa.array(path.view(np.int64)),
                batch.column("source").take(pa.array(text)),
                pa.array((start - words.first[text]).astype(np.int32)),
                pa.array(count.astype(np.int32))], ["seed", "path", "source", "first", "edges"])

    return documents.mapInArrow(paths, "seed long, path long, source long, first int, edges int")


def _compare_edges(documents: DataFrame, paths: DataFrame, size: int) -> DataFrame:
    """Edges of ``paths`` (one row for each different path, ``copies`` of it) that
    occur again, of paths that occur once."""
    read = (paths.groupBy("source")
            .agg(F.sort_array(F.collect_list(F.struct("first", "edges", "copies"))).alias("paths")))

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            at, value = windows(words, size)
            rows = batch.column("paths")
            part = rows.flatten()
            text = np.repeat(np.arange(batch.num_rows), rows.value_lengths().to_numpy())
            count = part.field("edges").to_numpy().astype(np.int64)
            first = part.field("first").to_numpy() + words.first[text]
            each = np.repeat(np.arange(len(count)), count)
            index = first[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.RecordBatch.from_arrays([
                pa.array(value[np.searchsorted(at, index)].view(np.int64)),
                batch.column("source").take(pa.array(text[each])),
                pa.array((index - words.first[text[each]]).astype(np.int32)),
                part.field("copies").take(pa.array(each))], ["edge", "source", "first", "copies"])

    compared = stored(documents.join(read, "source").select("source", "text", "paths").mapInArrow(
        edges, "edge long, source long, first int, copies long"), "repeated-edges")
    again = stored(compared.groupBy("edge").agg(F.sum("copies").alias("n")).where("n > 1").select("edge"), "edges-again")
    return (compared.where("copies = 1").join(again, "edge")
            .select("source", "first", F.lit(1).alias("edges")))


def repeated_spans(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Where passages of ``size`` words occur that also start elsewhere.

    ``documents`` has ``source`` and ``text``.  A row ``source, first, edges``
    says that the passages at words ``first`` to ``first + edges - 1`` do.
    """
    paths = stored(_paths(documents, size), "paths")
    # stored first, so that the join can split a seed that very many paths share
    seeds = stored(paths.groupBy("seed")
                   .agg(F.count(F.lit(1)).alias("n"), (F.min("path") != F.max("path")).alias("branches"))
                   .where("n > 1").select("seed", "branches"), "seeds")
    shared = stored(paths.join(seeds, "seed"), "shared-paths")
    branching = shared.where("branches")
    different = stored(branching.groupBy("path").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("source", "first", "edges")).alias("at")), "different-paths")
    whole = branching.join(different.where("copies > 1").select("path"), "path")
    single = _compare_edges(documents, different.select("copies", "at.*"), size)
    columns = ["source", "first", "edges"]
    return shared.where("not branches").select(columns).union(whole.select(columns)).union(single)


def remove_repeats(documents: DataFrame, size: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a passage of ``size`` words found more than once.

    Returns ``doc_id, n_words, n_removed, kept``, the kept words joined by single
    spaces.  All copies are cut, the first one too.  A null text has no words;
    repeated rows are copies of each other; texts under ``size`` words stay; an
    empty table gives no rows; other columns are ignored.  Passages are compared
    by 64-bit hashes of their words.
    """
    rows = texts(documents).withColumn("source", F.xxhash64("id", "text"))
    spans = (repeated_spans(rows.select("source", "text"), size)
             .groupBy("source").agg(F.collect_set(F.struct("first", "edges")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            rows = batch.column("spans").fill_null([])
            text = np.repeat(np.arange(batch.num_rows), rows.value_lengths().to_numpy())
            part = rows.flatten()
            first = part.field("first").to_numpy() + words.first[text]
            change = np.zeros(len(words.hash) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + part.field("edges").to_numpy() + size - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(words.first)),
                pa.array(np.diff(words.first) - np.diff(kept)), _joined(words, keep, kept)],
                ["doc_id", "n_words", "n_removed", "kept"])

    return (rows.join(spans, "source", "left").select("id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def _joined(words, keep: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end = words.start[keep], words.end[keep]
    last = np.zeros(len(start), bool)
    last[kept[1:][np.diff(kept) > 0] - 1] = True
    length = end - start + ~last  # the white space after a word becomes the joining space
    data = words.data.copy()
    data[end[~last]] = 32
    change = np.zeros(len(data) + 1, np.int8)
    change[start] += 1
    np.subtract.at(change, start + length, 1)
    ends = np.concatenate([[0], np.cumsum(length)])[kept]
    out = data[np.cumsum(change[:-1], dtype=np.int8).astype(bool)]
    return pa.Array.from_buffers(pa.string(), len(kept) - 1, [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and a digest of the rest."""
    return (remove_repeats(read_rows(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
