"""Source adapters: text folders, pooled agent streams, index exports, sockets."""

import contextlib
import io
import os

import pytest

from compare import diff
from logloom.operators import documents
from logloom.sources.search import read_search_index
from logloom.sources.socket import socket_stream
from logloom.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_index_export_in_json_pushes_nested_filters(spark, base, scratch):
    docs = read_table(spark, base, "access_docs")
    docs.write.json(f"{scratch}/export")
    exported = read_search_index(spark, f"{scratch}/export", fmt="json")
    lo, hi = 1772928000, 1773014399
    assert documents.count_matching(exported, 1, lo, hi).first().cnt == \
        documents.count_matching(docs, 1, lo, hi).first().cnt
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        documents.matching_docs(docs, 1, lo, hi).explain()
    assert "access.type" in out.getvalue().split("PushedFilters")[1]


def test_socket_reader_shape(spark):
    stream = socket_stream(spark, "localhost", 9)  # nothing connects until a query starts
    assert stream.isStreaming and stream.columns == ["value", "arrival_ts"]
