"""Top-k search by inner product against multiplying all pairs."""

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.llm import inner_products
from logloom.llm.inner_products import embedding_products, search_block, singular_vectors, top_inner_products


def all_pairs(rows, asks, k):
    """``query_id, rank, vec_id, score`` from every product."""
    usable = [(i, v) for i, v in rows if v is not None and None not in v]
    out = []
    for at, (i, v) in enumerate(usable):
        if i is not None and asks(i):
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j) for other, (j, w) in enumerate(usable)
                            if other != at and len(w) == len(v))
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(scores[:k], 1)]
    return sorted(out)


# vectors made up for this test: nulls, zeros, equal rows, other sizes, and products beyond 2**53
ODD = [(1000, None), (1002, [1, None, 3]), (1004, [0, 0, 0]), (1006, [5, 5, 5]), (1006, [5, 5, 5]), (1008, []),
       (1010, [1, 2]), (1012, [3, 4]), (1014, [-7]), (1015, []), (1016, [1 << 30, 3, 1]), (1017, [1 << 30, 2, 1])]


@pytest.mark.parametrize("block_bytes", [200, 1 << 20])
def test_the_best_products_equal_multiplying_all(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(inner_products, "BLOCK_BYTES", block_bytes)
    pick = np.random.default_rng(3)
    rows = ODD + [(i, (pick.normal(size=3) * pick.choice([2, 9, 40])).astype(int).tolist()) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3).selectExpr(
        "*", "1 AS row", "2 AS size", "'x' AS score")
    got = top_inner_products(table, F.col("vec_id") % 2 == 0, 5).collect()
    assert sorted(map(tuple, got)) == all_pairs(rows, lambda i: i % 2 == 0, 5)
    assert top_inner_products(table.limit(0), F.lit(True), 5).collect() == []


def test_bounds_skip_most_products():
    pick = np.random.default_rng(4)
    vectors = (pick.normal(size=(6000, 32)) * np.exp(-np.arange(32) / 4) * 300).astype(np.int64)
    vectors = vectors[np.argsort(-(vectors ** 2).sum(1))]
    rows, queries = np.arange(6000), vectors[::100]
    axes = singular_vectors(vectors[:500].astype(float))[:, :8]
    best, computed = search_block(queries, rows[::100], np.full(60, -2 ** 62), vectors, rows, rows, axes, 10)
    assert computed < 0.3 * len(queries) * len(vectors)
    score = queries @ vectors.T
    score[np.arange(60), rows[::100]] = -2 ** 62
    for i in range(60):
        assert best.score[best.query == i].tolist() == sorted(score[i], reverse=True)[:10]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_products_of_stored_embeddings(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    rows = [(r["vec_id"], r["embedding"] and [
        None if x is None or not math.isfinite(x) else math.floor(64 * x) for x in r["embedding"]])
        for r in pq.read_table(os.path.join(base, "embeddings.parquet")).to_pylist()]
    assert sorted(map(tuple, embedding_products(spark, base).collect())) == all_pairs(rows, lambda i: i % 20 == 0, 20)
