"""Exact search for the vectors with the highest inner products.

Vectors are processed by descending length.  They are rotated so that the first few
coordinates carry most of their length, by the singular vectors of a sample.  A product is
then bounded by its partial sum over these coordinates and, by Cauchy and Schwarz, the
lengths of what remains.  Whatever can't reach a query's current k-th score is skipped, and
whole blocks are skipped by their greatest length.  All other products are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from logloom.llm.rows import read_rows, stored
from logloom.operators.joins import bounded_broadcast

SAMPLE = 4096
LEADING = 16
BLOCK_BYTES = 2 << 20
SALTS = 16
_STEP = 512
_EXACT = float(1 << 53)
_LOWEST = np.iinfo(np.int64).min


def singular_vectors(vectors: np.ndarray) -> np.ndarray:
    """The right singular vectors of some rows, strongest first, as columns."""
    return np.linalg.eigh(vectors.T @ vectors)[1][:, ::-1]


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors; floats are exact while no sum can pass 2**53."""
    longest = [np.sqrt((side.astype(float) ** 2).sum(1).max(initial=0)) for side in (queries, vectors)]
    if longest[0] * longest[1] < _EXACT / 2:
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    return queries @ vectors.T


class Best:
    """The ``k`` best candidates of each query so far, and the score that others must reach."""

    def __init__(self, floor: np.ndarray, k: int):
        self.k, self.floor = k, floor
        self.query, self.place, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, place: np.ndarray, score: np.ndarray, keys: np.ndarray) -> None:
        """Merge candidates; ``keys`` breaks ties between places."""
        query, place = np.append(self.query, query), np.append(self.place, place)
        score = np.append(self.score, score)
        order = np.lexsort((place, keys[place], -score, query))
        query, place, score = query[order], place[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.floor[query[last]] = np.maximum(self.floor[query[last]], score[last])
        self.query, self.place, self.score = (x[rank < self.k] for x in (query, place, score))


def search_block(queries: np.ndarray, query_rows: np.ndarray, floor: np.ndarray, vectors: np.ndarray,
                 rows: np.ndarray, keys: np.ndarray, axes: np.ndarray, k: int) -> tuple[Best, int]:
    """The best of ``vectors`` (longest first) for each query, and how many products it took.

    Only scores of at least ``floor`` are looked for.  A row is no candidate of its own.
    """
    best, computed = Best(floor.copy(), k), 0
    turned = [side.astype(float) @ axes for side in (queries, vectors)]
    length = [np.sqrt((side.astype(float) ** 2).sum(1)) for side in (queries, vectors)]
    rest = [np.sqrt(np.maximum(n ** 2 - (t ** 2).sum(1), 0)) for n, t in zip(length, turned)]
    for low in range(0, len(vectors), _STEP):
        part = slice(low, low + _STEP)
        # rounding is far below one part in a million of the greatest possible product
        slack = 1e-6 * length[0] * length[1][low] + 1e-6
        going = np.flatnonzero(length[0] * length[1][low] + slack >= best.floor)
        if not len(going):
            break
        bound = turned[0][going] @ turned[1][part].T + np.outer(rest[0][going], rest[1][part])
        near = bound + slack[going, None] >= best.floor[going, None]
        near &= query_rows[going, None] != rows[None, part]
        some, columns = going[near.any(1)], np.flatnonzero(near.any(0))
        near = near[near.any(1)][:, columns]
        if not len(some):
            continue
        score = _products(queries[some], vectors[part][columns])
        computed += score.size
        if near.shape[1] > k:  # the k-th score of this part already rules out most of it
            ranked = np.where(near, score, _LOWEST)
            ranked.partition(near.shape[1] - k, axis=1)
            near &= score >= np.maximum(ranked[:, near.shape[1] - k], best.floor[some])[:, None]
        else:
            near &= score >= best.floor[some, None]
        i, j = np.nonzero(near)
        best.add(some[i], low + columns[j], score[i, j], keys)
    return best, computed


def _level(length: float) -> int:
    """The class of a vector's length; the next class begins 9 % higher."""
    return int(np.floor(np.log2(length) * 8)) if length > 0 else -1


_BLOCK = "block long, size long, level long, longest double, rows binary, keys binary, vectors binary"
_BLOCK_OF_QUERIES = ", ".join(f"q_{c}" for c in _BLOCK.split(", "))


def _blocks(rows: DataFrame) -> DataFrame:
    """Vectors of one size in blocks, longest first; a block's level is that of its first."""
    def block(parts: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        part = pa.Table.from_batches(parts).combine_chunks()
        get = lambda c: part.column(c).to_numpy()
        vectors = part.column("vector").combine_chunks().flatten().to_numpy()
        values = [number, int(get("size")[0]), _level(get("length")[0]), get("length")[0],
                  get("row").tobytes(), get("vec_id").tobytes(), vectors.tobytes()]
        return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], [c.split()[0] for c in _BLOCK.split(", ")])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, count, size = TaskContext.get().partitionId() << 32, [], 0, None
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                while low < high:
                    room = min(max(BLOCK_BYTES // (8 * max(int(sizes[low]), 1)), 1), 4096)
                    if held and (count >= room or size != sizes[low]):
                        yield block(held, number)
                        number, held, count = number + 1, [], 0
                    n, size = min(high - low, room - count), sizes[low]
                    held.append(batch.slice(low, n))
                    low, count = low + n, count + n
        if held:
            yield block(held, number)

    order = ["size", F.desc("length"), "row"]
    return (rows.select("vec_id", "row", "size", "length", "vector").repartitionByRange(*order)
            .sortWithinPartitions(*order).mapInArrow(pack, _BLOCK))


def _sample_axes(rows: DataFrame) -> dict[int, np.ndarray]:
    """Leading singular vectors for each vector size among ``SAMPLE`` rows.

    They decide what can be skipped, never what is found.
    """
    taken = rows.where("size > 0").orderBy(F.xxhash64("vec_id"), "row").limit(SAMPLE).select("vector").toArrow()
    by_size: dict[int, list] = {}
    for vector in taken.column(0):
        by_size.setdefault(len(vector), []).append(vector.values.to_numpy())
    return {size: singular_vectors(np.array(v, float))[:, :LEADING] for size, v in by_size.items()}


def top_inner_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``is_query`` selects.

    ``vectors`` has ``vec_id`` and integers in ``vector``.  Returns ``query_id, rank`` (from 1),
    ``vec_id, score``; equal scores go to the smaller ``vec_id``.  Every other row of the same
    size is a candidate, also one that repeats the query; if there are fewer than ``k``, all are
    returned.  Vectors that are null or hold a null take no part.  An empty table gives no rows;
    other columns are ignored.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    rows = stored(vectors.where(F.forall("vector", lambda x: x.isNotNull())).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector"),
        F.size("vector").cast("long").alias("size"), length.alias("length"), is_query.alias("asks"),
        F.monotonically_increasing_id().alias("row")), "integer-vectors")
    axes = _sample_axes(rows)
    asking = [c.split()[0] for c in _BLOCK_OF_QUERIES.split(", ")]
    blocks = stored(_blocks(rows), "vector-blocks")
    queries = _blocks(rows.where("asks")).toDF(*asking)

    def sides(batch: pa.RecordBatch, i: int):
        """Vectors, rows and keys of the queries and candidates of row ``i``."""
        get = lambda c: batch.column(c)[i].as_py()
        for side in ("q_", ""):
            keys = np.frombuffer(get(f"{side}keys"), np.int64)
            yield (np.frombuffer(get(f"{side}vectors"), np.int64).reshape(len(keys), get("q_size")),
                   np.frombuffer(get(f"{side}rows"), np.int64), keys)

    def search(batch: pa.RecordBatch, i: int, floor: np.ndarray):
        (asked, own, _), (given, other, keys) = sides(batch, i)
        turn = axes.get(asked.shape[1], np.eye(asked.shape[1], LEADING))
        return search_block(asked, own, floor, given, other, keys, turn, k)[0]

    # the longest vectors of each size set a first bar for all queries
    longest = blocks.groupBy("size").agg(F.max_by("block", F.struct("longest", "block")).alias("block"))
    longest = bounded_broadcast(blocks.join(longest.select("block"), "block", "left_semi"), 16)

    def set_bars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asked = next(sides(batch, i))[0]
                floor = search(batch, i, np.full(len(asked), _LOWEST)).floor
                # a vector shorter than this can't reach the bar of any query here
                needed = (floor / np.maximum(np.sqrt((asked.astype(float) ** 2).sum(1)), 1e-9)).min()
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(i, 1) for c in (*asking, "level")],
                     pa.array([_level(needed) - 1]), pa.array([floor.tobytes()])],
                    [*asking, "highest", "lowest", "floor"])

    queries = stored(queries.join(longest, F.col("q_size") == F.col("size")).mapInArrow(
        set_bars, _BLOCK_OF_QUERIES + ", highest long, lowest long, floor binary"), "query-blocks")
    asked = (queries.select("q_block", F.col("q_size").alias("size"),
                            F.explode(F.sequence("lowest", "highest")).alias("level"))
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    given = blocks.select("block", "size", "level", F.pmod(F.xxhash64("block"), F.lit(SALTS)).alias("salt"))
    work = (asked.join(given, ["size", "level", "salt"]).select("q_block", "block")
            .join(queries, "q_block").join(blocks, "block").repartition("q_block", "block"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                (_, own, ids), (_, other, keys) = sides(batch, i)
                best = search(batch, i, np.frombuffer(batch.column("floor")[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (ids[best.query], own[best.query], keys[best.place],
                                           other[best.place], best.score)],
                    ["query_id", "query_row", "vec_id", "row", "score"])

    found = work.mapInArrow(find, "query_id long, query_row long, vec_id long, row long, score long")
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the highest product in steps of 1/64."""
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.when(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(x * 64)))
    vectors = read_rows(spark, base_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    return top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20)
