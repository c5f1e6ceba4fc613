"""Vectors with near neighbours, by an epsilon grid order join.

Vectors of unit length have a cosine of at least ``c`` when they lie within
epsilon = sqrt(2 - 2c) of each other.  They are sorted by the cells of a grid of that
width over their leading principal directions and cut into sequences.  Two sequences
are joined by halves, and halves whose boxes lie further apart than epsilon are
skipped; the vectors of what remains are compared in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from logloom.llm.rows import read_rows, stored
from logloom.operators.components import components
from logloom.session import stable

COSINE = 0.9
SAMPLE = 5000
DIRECTIONS = 8
SEQUENCE = 4096
_LEAF = 512


def principal_directions(classes: DataFrame, count: int = DIRECTIONS,
                         sample: int = SAMPLE) -> np.ndarray:
    """Leading principal directions of ``sample`` vectors, those with the smallest keys.

    They decide what can be skipped, never what is found.
    """
    rows = classes.orderBy("key").limit(sample).select("vector").toArrow().column(0)
    length = max((len(v) for v in rows), default=0)
    if not length:
        return np.zeros((0, count))
    unit = np.array([v.values.to_numpy() for v in rows if len(v) == length])
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    axes = np.linalg.eigh(np.cov(unit.T).reshape(length, length) if len(unit) > 1
                          else np.eye(length))[1][:, ::-1]
    return axes[:, :count]


def _unit(vectors: pa.ListArray, length: int) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    rows = vectors.flatten().to_numpy().reshape(-1, length)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    """Whether the boxes around two sets of projections lie further apart than ``reach``."""
    gap = np.maximum(np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)), 0)
    return float((gap ** 2).sum()) > reach ** 2


def join_sequences(a, b, axes: np.ndarray, cosine: float):
    """Yield ``(i, j, linked)`` for the parts of two sequences of unit vectors that may
    hold neighbours; ``linked`` is their matrix.  Pass ``b`` as ``a`` to join one with itself."""
    reach = np.sqrt(max(2 - 2 * cosine, 0)) + 1e-9
    pa_, pb_ = a @ axes, b @ axes
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, k, j, m = todo.pop()
        if a is b and j + m < i + k or _far(pa_[i:k], pb_[j:m], reach):
            continue
        if max(k - i, m - j) <= _LEAF:
            linked = a[i:k] @ b[j:m].T >= cosine
            if a is b and i == j:
                np.fill_diagonal(linked, False)
            if linked.any():
                yield i, j, linked
            continue
        rows = [(i, k)] if k - i <= _LEAF else [(i, (i + k) // 2), ((i + k) // 2, k)]
        columns = [(j, m)] if m - j <= _LEAF else [(j, (j + m) // 2), ((j + m) // 2, m)]
        todo += [(*r, *c) for r in rows for c in columns]


def _labels(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest key that each row and column reaches through ``linked``."""
    top = np.iinfo(np.int64).max
    while True:
        more_a = np.minimum(a, np.where(linked, b, top).min(1))
        more_b = np.minimum(b, np.where(linked, more_a[:, None], top).min(0))
        if (more_a == a).all() and (more_b == b).all():
            return a, b
        a, b = more_a, more_b


def _sequences(classes: DataFrame, axes: np.ndarray, cosine: float) -> DataFrame:
    """Blocks of vectors in grid order, with the box of each block."""
    width = float(np.sqrt(max(2 - 2 * cosine, 1e-12)))
    dimensions = axes.shape[1]
    place = [f"c{k}" for k in range(dimensions)]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.zeros((batch.num_rows, dimensions), np.int32)
            usual = batch.column("vector").value_lengths().to_numpy() == len(axes)
            vectors = _unit(batch.column("vector").filter(pa.array(usual)), len(axes))
            grid[usual] = np.floor(vectors @ axes / width)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *[pa.array(g) for g in grid.T]], [*batch.schema.names, *place])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            part = pa.Table.from_batches(rows).combine_chunks()
            column = part.column("vector").combine_chunks()
            vectors = _unit(column, len(column[0]))
            places = vectors @ axes if vectors.shape[1] == len(axes) else np.zeros((1, dimensions))
            key, least, most = part.column("key").to_numpy(), places.min(0), places.max(0)
            return pa.RecordBatch.from_arrays([pa.array([value]) for value in (
                int(key[0]), int(np.floor(least[0] / width)), int(np.floor(most[0] / width)),
                least.tolist(), most.tolist(), vectors.shape[1], key.tobytes(),
                part.column("copies").to_numpy().tobytes(), vectors.tobytes())],
                ["block", "low", "high", "least", "most", "length", "keys", "copies", "vectors"])

        held, size, length = [], 0, None
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1), batch.num_rows]
            for low, high in zip(cuts, cuts[1:]):
                while low < high:
                    if held and (size == SEQUENCE or length != sizes[low]):
                        yield block(held)
                        held, size = [], 0
                    n, length = min(high - low, SEQUENCE - size), sizes[low]
                    held.append(batch.slice(low, n))
                    low, size = low + n, size + n
        if held:
            yield block(held)

    placed = classes.mapInArrow(cells, "key long, copies long, vector array<double>, "
                                + ", ".join(f"{c} int" for c in place))
    order = [F.size("vector"), *map(F.col, place), F.col("key")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        blocks, "block long, low long, high long, least array<double>, most array<double>, length long, "
                "keys binary, copies binary, vectors binary")


def near_blocks(blocks: DataFrame, cosine: float) -> DataFrame:
    """``block, other``: each pair of blocks whose boxes lie close enough to hold neighbours.

    Only boxes are compared.  Each block comes first in about half of its pairs.
    """
    boxes = blocks.select("block", "length", "least", "most", F.explode(F.sequence("low", F.col("high") + 1)).alias("cell"))
    others = boxes.toDF("other", "length", "other_least", "other_most", "cell")
    apart = lambda least, most: F.zip_with(least, most, lambda a, b: a - b)
    gaps = F.zip_with(apart("least", "other_most"), apart("other_least", "most"), lambda a, b: F.greatest(a, b, F.lit(0.0)))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    pairs = (boxes.join(others, ["length", "cell"]).where((F.col("block") <= F.col("other"))
                                                          & (distance <= max(2 - 2 * cosine, 0) + 1e-9))
             .select("block", "other").distinct())
    turned = F.xxhash64("block", "other") % 2 == 0
    return pairs.select(F.when(turned, F.col("other")).otherwise(F.col("block")).alias("block"),
                        F.when(turned, F.col("block")).otherwise(F.col("other")).alias("other"))


def near_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links of every vector with all vectors of at least this ``cosine``.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable by links) and ``kept``, whether that is its own.
    Equal vectors are compared once and counted each.  A vector that is null, zero, or
    holds null or non-finite components links with nothing, nor do vectors of different
    length.  Rows that share an id are counted each; an empty table gives no rows; other
    columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) \
        & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("key", F.when(usable, F.xxhash64("vector")))
    classes = stored(rows.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.any_value("vector").alias("vector")), "vectors")
    axes = principal_directions(classes)
    blocks = stored(_sequences(classes, axes, cosine), "vector-sequences")

    side = lambda name, prefix: blocks.select(F.col("block").alias(name), *[
        F.col(c).alias(prefix + c) for c in ("length", "keys", "copies", "vectors")]).hint("merge")
    # a merge join leaves the pairs spread over tasks by ``other``
    work = near_blocks(blocks, cosine).join(side("block", "a_"), "block").join(side("other", "b_"), "other")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch.column(c)[row].as_py()
                length = get("a_length")
                a_key, b_key, a_n, b_n = (np.frombuffer(get(c), np.int64) for c in (
                    "a_keys", "b_keys", "a_copies", "b_copies"))
                a = np.frombuffer(get("a_vectors")).reshape(-1, length)
                same = get("block") == get("other")
                b = a if same else np.frombuffer(get("b_vectors")).reshape(-1, length)
                axis = axes if length == len(axes) else np.zeros((length, 1))
                count_a, count_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                links = []
                for i, j, linked in join_sequences(a, b, axis, cosine):
                    k, m = i + linked.shape[0], j + linked.shape[1]
                    count_a[i:k] += linked @ b_n[j:m]
                    if not (same and i == j):
                        count_b[j:m] += a_n[i:k] @ linked
                    root_a, root_b = _labels(linked, a_key[i:k], b_key[j:m])
                    links.append(np.stack([np.append(a_key[i:k], b_key[j:m]),
                                           np.append(root_a, root_b)]))
                if not links:
                    continue
                pair = np.unique(np.concatenate(links, 1), axis=1)
                pair = pair[:, pair[0] != pair[1]]
                key, n = np.append(a_key, b_key), np.append(count_a, count_b)
                key, n = key[n > 0], n[n > 0]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([key, pair[0]])),
                    pa.array(np.concatenate([n, np.zeros(pair.shape[1], np.int64)])),
                    pa.array(np.concatenate([key, pair[1]]))], ["a", "n", "b"])

    found = stable(work.mapInArrow(compare, "a long, n long, b long"))
    counts = found.groupBy(F.col("a").alias("key")).agg(F.sum("n").alias("n"))
    member = components(found.where("a != b").select("a", "b"))
    keys = (classes.select("key", "copies").join(counts, "key", "left")
            .join(member.withColumnRenamed("node", "key"), "key", "left")
            .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "key").alias("component")))
    linked = rows.select("vec_id", "key").join(keys, "key", "left")
    least = stored(linked.where("component is not null").groupBy("component")
                   .agg(F.min("vec_id").alias("least")), "least-vectors")
    own_id = F.coalesce("least", "vec_id")
    return linked.join(least, "component", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        own_id.alias("component_id"), F.coalesce(F.col("vec_id") == own_id, F.lit(True)).alias("kept"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings, whatever their labels."""
    return near_vectors(read_rows(spark, base_dir, "embeddings"))
