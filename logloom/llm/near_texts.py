"""Near-duplicate documents by consistent weighted sampling.

A document is its weighted set of word shingles.  Each sampling function draws one
weighted shingle of it, and two documents draw the same one with a chance equal to
their weighted Jaccard similarity (improved consistent weighted sampling).  Documents
that agree on all draws of a band are candidates; their similarity is then computed
exactly.

Each document of a band's bucket is first compared with two of its members: the one
that shares most buckets with others, which is the original that edited copies have in
common, and the one with the smallest key.  That links most copies without pairing
them.  Where a bucket still holds several groups, its members are cut into blocks of
bounded size, and documents of different groups are compared block by block, so that no
link between groups is missed.

The weight of a shingle grows with the logarithm of its count in the document and with
its rarity.  The rarity is bounded, so that the text shared by a group of copies keeps
its weight however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.rows import read_rows, stored, texts
from logloom.llm.words import hash_ranges, mix, slices, split_words, utf8
from logloom.operators.components import components

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 12
ROWS = 3
RARITY = 0.5
BUCKET_BITS = 16
BLOCK_BYTES = 1 << 20
_STEP = 1 << 15


def _shingles(documents: DataFrame) -> DataFrame:
    """``row, id, key, grams``: sorted 32-bit shingle hashes of each text.

    ``key`` is equal for texts of equal words, and null for a text without words.  A text of
    fewer than ``SHINGLE`` words has one shingle of all its words.
    """
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), fold=True)
            first, last = words.first[:-1], words.first[1:]
            size = last - first
            count = np.where(size, np.maximum(size - SHINGLE + 1, 1), 0)
            ends = np.cumsum(count)
            text = np.repeat(np.arange(len(size)), count)
            start = first[text] + np.arange(len(text)) - (ends - count)[text]
            end = np.minimum(start + SHINGLE, last[text])
            gram = hash_ranges(words.hash, start, end) >> np.uint64(32)
            gram = np.sort(gram | (text.astype(np.uint64) << np.uint64(32))).astype("<u4")
            yield pa.RecordBatch.from_arrays([
                batch.column("row"), batch.column("id"),
                pa.array(hash_ranges(words.hash, first, last).view(np.int64), mask=size == 0),
                pa.Array.from_buffers(pa.binary(), len(size), [
                    None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(gram)]),
            ], ["row", "id", "key", "grams"])

    return documents.select("row", "id", "text").mapInArrow(
        shingles, "row long, id long, key long, grams binary")


def _sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of a batch of sets: set index, shingle, times."""
    data, at = utf8(column)
    gram = data.view("<u4")
    index = np.repeat(np.arange(len(column)), np.diff(at) // 4)
    new = np.flatnonzero(np.append(True, (np.diff(gram) != 0) | (np.diff(index) != 0))[:len(gram)])
    return index[new], gram[new], np.diff(np.append(new, len(gram)))


def shingle_rarity(sets: DataFrame, documents: int) -> np.ndarray:
    """1 to 1 + ``RARITY`` for each of 2**16 shingle buckets, from the share of documents
    that hold one of its shingles.

    A bucket gathers other shingles too, which adds the same small share at every size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            _, gram, _ = _sets(batch.column("grams"))
            total += np.bincount(gram >> np.uint32(32 - BUCKET_BITS), minlength=len(total))
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), pa.array(total[bucket])],
                                         ["bucket", "n"])

    rows = (sets.select("grams").mapInArrow(count, "bucket int, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    share = np.zeros(1 << BUCKET_BITS)
    share[rows["bucket"]] = rows["n"] / max(documents, 1)
    return 1 + RARITY * (1 - np.minimum(share, 1))


def _weights(gram: np.ndarray, times: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return (1 + np.log(times)) * rarity[gram >> np.uint32(32 - BUCKET_BITS)]


def _draws() -> tuple[np.ndarray, np.ndarray]:
    """65,536 quantiles of Gamma(2, 1) draws and of their logarithms."""
    random = np.random.default_rng(7)
    draws = lambda: random.gamma(2, size=1 << 16).astype(np.float32)
    return draws(), np.log(draws())


def sample_bands(index: np.ndarray, gram: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` hashes for each set; ``index`` numbers the sets from 0."""
    rate, cost = _draws()
    first = np.flatnonzero(np.append(True, np.diff(index) != 0))
    log_weight = np.log(weight).astype(np.float32)
    least = np.full((BANDS * ROWS, len(first)), np.iinfo(np.uint64).max, np.uint64)
    place = np.arange(_STEP, dtype=np.uint64)
    # steps of bounded size; a long set is sampled over several
    for low in range(0, len(gram), _STEP):
        part = slice(low, low + _STEP)
        seed = mix(gram[part].astype(np.uint64) + np.uint64(1))
        own = index[part]
        cuts = np.flatnonzero(np.append(True, np.diff(own) != 0))
        for k in range(BANDS * ROWS):
            bits = (seed ^ np.uint64(k * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) * np.uint64(0xD1342543DE82EF95)
            bits ^= bits >> np.uint64(32)
            bits *= np.uint64(0xAF251AF3B0F025B5)
            r = rate[(bits >> np.uint64(48)).astype(np.int64)]
            c = cost[(bits >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)]
            shift = (bits >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.float32) / np.float32(65536)
            level = np.floor(log_weight[part] / r + shift)
            value = c - r * (level - shift + 1)
            # floats in an order that unsigned integers keep, before the place that drew them
            key = value.view(np.int32)
            key = (key ^ (key >> np.int32(31) | np.int32(-1 << 31))).view(np.uint32).astype(np.uint64)
            best = np.minimum.reduceat(key << np.uint64(32) | place[:len(key)], cuts)
            at = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
            drawn = (bits[at] ^ mix(level[at].astype(np.int64).view(np.uint64))) & np.uint64(0xFFFFFFFF)
            best = best >> np.uint64(32) << np.uint64(32) | drawn
            least[k, own[cuts]] = np.minimum(least[k, own[cuts]], best)
    drawn = mix(least & np.uint64(0xFFFFFFFF)).reshape(BANDS, ROWS, -1)
    return mix(drawn[:, 0] * np.uint64(3) + drawn[:, 1] * np.uint64(5) + drawn[:, 2] * np.uint64(7)).T


def _bands(sets: DataFrame, rarity: np.ndarray) -> DataFrame:
    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index, gram, times = _sets(batch.column("grams"))
            hashes = sample_bands(index, gram, _weights(gram, times, rarity))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").take(pa.array(np.repeat(np.arange(len(hashes)), BANDS))),
                pa.array(np.tile(np.arange(BANDS, dtype=np.int32), len(hashes))),
                pa.array(hashes.ravel().view(np.int64))], ["key", "band", "bucket"])

    return sets.mapInArrow(bands, "key long, band int, bucket long")


def _similar(pairs: DataFrame, rarity: np.ndarray, similarity: float) -> DataFrame:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                sides = [_sets(batch.column(c).slice(i, 1))[1:] for c in ("a_grams", "b_grams")]
                (a, a_times), (b, b_times) = sides
                _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                both = _weights(a[at], np.minimum(a_times[at], b_times[to]), rarity).sum()
                all_ = _weights(a, a_times, rarity).sum() + _weights(b, b_times, rarity).sum() - both
                keep[i] = both >= similarity * all_
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    return pairs.mapInArrow(compare, "a long, b long")


def link_groups(members: pa.Table, rarity: np.ndarray, similarity: float) -> pa.Table:
    """Links between documents of different groups, enough to join all that are similar.

    ``members`` has ``key, component, part, low, high, grams``; those of part ``low`` are
    compared with those of part ``high``.
    """
    members = members.sort_by("part").combine_chunks()
    key, label, part = (members.column(c).to_numpy().copy() for c in ("key", "component", "part"))
    low, high = members.column("low")[0].as_py(), members.column("high")[0].as_py()
    index, gram, times = _sets(members.column("grams").combine_chunks())
    weight = _weights(gram, times, rarity)
    at = np.searchsorted(index, np.arange(len(key) + 1))
    total = np.add.reduceat(weight, at[:-1])
    values, code = np.unique(gram, return_inverse=True)
    own = np.zeros(len(values))
    links = []
    for i in range(int((part == low).sum())):
        j = i + 1 if low == high else int(np.searchsorted(part, high))
        if (label[j:] == label[i]).all():
            continue
        mine = slice(at[i], at[i + 1])
        own[code[mine]] = weight[mine]
        both = np.add.reduceat(np.minimum(own[code[at[j]:]], weight[at[j]:]), at[j:-1] - at[j])
        own[code[mine]] = 0
        near = both >= similarity * (total[i] + total[j:] - both)
        for k in np.flatnonzero(near & (label[j:] != label[i])) + j:
            if label[k] != label[i]:
                links.append((key[i], key[k]))
                label[label == label[k]] = label[i]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _links_between_groups(met: DataFrame, member: DataFrame, grams: DataFrame,
                          rarity: np.ndarray, similarity: float) -> DataFrame:
    """Links that the comparison with two members of each bucket missed.

    The largest group of a bucket is not compared with itself, and a bucket larger than
    a block is shared out to tasks as pairs of blocks.
    """
    known = (grams.select("key", F.octet_length("grams").cast("long").alias("size"))
             .join(member.withColumnRenamed("node", "key"), "key", "left")
             .select("key", "size", F.coalesce("component", "key").alias("component")))
    placed = stored(met.select("key", "band", "bucket").join(known, "key"), "grouped-members")
    groups = (placed.groupBy("band", "bucket", "component")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size")))
    most = F.max(F.struct("size", "component"))
    mixed = (groups.groupBy("band", "bucket")
             .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("groups"), F.sum("size").alias("all"),
                  most.getField("size").alias("most"), most.getField("component").alias("main"))
             .where("n > 2 and groups > 1"))
    # parts 0 to mains - 1 hold the largest group, the next ones the rest
    large = F.col("all") > BLOCK_BYTES
    blocks = lambda size: F.floor(size / BLOCK_BYTES).cast("int") + 1
    mixed = stored(mixed.select(
        "band", "bucket", "main", F.when(large, blocks(F.col("most"))).otherwise(0).alias("mains"),
        F.when(large, blocks(F.col("all") - F.col("most"))).otherwise(1).alias("others")), "mixed-buckets")
    spread = F.xxhash64("key")
    parts = placed.join(mixed, ["band", "bucket"]).withColumn(
        "part", F.when((F.col("component") == F.col("main")) & (F.col("mains") > 0),
                       F.pmod(spread, F.greatest("mains", F.lit(1))))
        .otherwise(F.col("mains") + F.pmod(spread, "others")).cast("int"))
    first = F.when(F.col("part") < F.col("mains"), F.col("mains")).otherwise(0)
    work = parts.withColumn("against", F.explode(F.sequence(first, F.col("mains") + F.col("others") - 1))) \
        .select("key", "component", "band", "bucket", "part",
                F.least("part", "against").alias("low"), F.greatest("part", "against").alias("high"))
    return (work.join(grams, "key").groupBy("band", "bucket", "low", "high")
            .applyInArrow(lambda members: link_groups(members, rarity, similarity), "a long, b long"))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Groups of documents with a weighted Jaccard similarity of at least ``similarity``.

    Returns ``doc_id, group_id`` (the smallest ``doc_id`` of the group), ``copies`` (rows
    of equal words, itself included) and ``kept``: one row of each group is.  Case and
    white space are ignored.  Null texts and texts without words are never duplicates;
    repeated rows are, and one of them is kept; an empty table gives no rows; other
    columns are ignored.
    """
    return grouped_rows(texts(documents).withColumn(
        "row", F.monotonically_increasing_id()), similarity).select(
            "doc_id", "group_id", "copies", "kept")


def grouped_rows(rows: DataFrame, similarity: float) -> DataFrame:
    """``near_duplicates`` of ``id, text, row``, where ``row`` is unique; returned too."""
    # one scan gives every row its number; a second one might split the files elsewhere
    read = stored(_shingles(rows), "shingles")
    sets, ids = read.where("key is not null").drop("id"), read.select("row", "id")
    rarity = shingle_rarity(sets, ids.count())
    classes = sets.groupBy("key").agg(F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"))
    bands = stored(_bands(sets, rarity).distinct(), "bands")

    # written first, so that the joins with them can split a bucket that many rows share
    buckets = stored(bands.groupBy("band", "bucket").agg(F.count(F.lit(1)).alias("n"))
                     .where("n > 1"), "buckets")
    met = bands.join(buckets, ["band", "bucket"])
    popular = met.groupBy("key").agg(F.sum("n").alias("met"))
    met = stored(met.select("key", "band", "bucket").join(popular, "key"), "bucket-members")
    leaders = stored(met.groupBy("band", "bucket").agg(
        F.max(F.struct("met", "key")).getField("key").alias("first"),
        F.min("key").alias("second")), "leaders")
    led = met.join(leaders, ["band", "bucket"]).select(
        "key", F.explode(F.array_distinct(F.array("first", "second"))).alias("leader"))
    pairs = led.where("key != leader").select(
        F.greatest("key", "leader").alias("a"), F.least("key", "leader").alias("b")).distinct()
    pairs = stored(pairs, "candidates")

    needed = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    grams = stored(sets.join(needed.join(classes, "key").select("row"), "row")
                   .select("key", "grams"), "candidate-shingles")
    sides = pairs.join(grams.toDF("a", "a_grams"), "a").join(grams.toDF("b", "b_grams"), "b")
    member = components(_similar(sides, rarity, similarity))
    more = _links_between_groups(met, member, grams, rarity, similarity)
    member = components(member.toDF("a", "b").union(more))

    group = (sets.select("row", "key").join(classes.select("key", "copies"), "key")
             .join(member.withColumnRenamed("node", "key"), "key", "left")
             .select("row", "copies", F.coalesce("component", "key").alias("component")))
    placed = ids.join(group, "row", "left")
    least = stored(placed.where("component is not null").groupBy("component")
                   .agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least")), "least-members")
    return placed.join(least, "component", "left").select(
        "row", F.col("id").alias("doc_id"), F.coalesce("least.id", "id").alias("group_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
        F.coalesce(F.col("least.row") == F.col("row"), F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_rows(spark, base_dir, "documents"))
