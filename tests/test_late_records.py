"""Streams whose records arrive in any order count every record and keep their stores true."""

import os

import pytest
from compare import diff
from logloom.plans.common import rejected_lines
from logloom.sinks.kv import KeyedParquetStore
from logloom.sources.tables import read_table


@pytest.fixture
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_key_without_values_is_removed_and_compaction_changes_nothing(spark, scratch):
    store = KeyedParquetStore(f"{scratch}/kv", ["k"], "k string, v long")
    assert store.read(spark).count() == 0
    rows = lambda *r: spark.createDataFrame(r, "k string, v long")
    store.upsert(rows(("a", 1), ("b", 2)), 0)
    store.upsert(rows(("a", None)), 1)
    store.compact(spark)
    assert [tuple(r) for r in store.read(spark).collect()] == [("b", 2)]
    store.upsert(rows(("a", 3)), 2)
    assert sorted(tuple(r) for r in store.read(spark).collect()) == [("a", 3), ("b", 2)]


def test_a_damaged_store_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/kv/batch_id=0")
    with open(f"{scratch}/kv/batch_id=0/part-0.parquet", "w") as file:
        file.write("not parquet")  # made up for this test
    with pytest.raises(Exception):
        KeyedParquetStore(f"{scratch}/kv", ["k"], "k string, v long").read(spark).collect()
