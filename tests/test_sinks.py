"""Sink round trips: text, one folder per key, JDBC append and replace, range reads."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql.utils import AnalysisException
from logloom.sinks.text import write_by_key, write_text


def _db():
    return f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true"


def test_text_keeps_order_fills_nulls_and_refuses_existing_folder(spark, scratch):
    df = spark.createDataFrame([("a", 3), ("b", None), ("c", 1)], "w string, n long")
    out = f"{scratch}/text"
    write_text(df.orderBy("w"), out, ["w", "n"])
    assert [r.value for r in spark.read.text(out).collect()] == ["a,3", "b,", "c,1"]
    with pytest.raises(AnalysisException):
        write_text(df, out, ["w", "n"])


def test_each_key_in_its_own_folder(spark, scratch):
    df = spark.createDataFrame([("h1", 1), ("H1", 2), ("h2", 3), ("h1", 4)], "host string, v long")
    out = f"{scratch}/by_host"
    write_by_key(df, "host", out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("host="))
    assert folders == ["host=H1", "host=h1", "host=h2"]
    h1 = spark.read.parquet(f"{out}/host=h1")
    assert sorted(r.v for r in h1.collect()) == [1, 4]


class _FileWriter:
    """Appends rows to one file per partition, standing in for a store client."""

    def __init__(self, folder):
        self.path = os.path.join(folder, uuid.uuid4().hex)
        self.handle = open(self.path, "w")

    def write(self, row):
        self.handle.write(f"{row.k}={row.v}\n")

    def close(self):
        self.handle.close()


def test_write_partitions_opens_one_writer_per_partition(spark, scratch):
    from logloom.sinks.partitions import write_partitions

    df = spark.range(0, 100, numPartitions=4).selectExpr("cast(id as string) as k", "id * 2 as v")
    write_partitions(df, lambda: _FileWriter(scratch))
    files = os.listdir(scratch)
    lines = [line.strip() for f in files for line in open(os.path.join(scratch, f))]
    assert len(files) == 4
    assert sorted(lines) == sorted(f"{i}={2 * i}" for i in range(100))


def test_preview_prints_the_head(spark, capsys):
    from logloom.sinks.console import preview

    preview(spark.range(0, 1000).withColumnRenamed("id", "n"), 3)
    out = capsys.readouterr().out
    assert "only showing top 3 rows" in out or out.count("|") >= 3 * 2


def test_rewriting_a_day_replaces_only_that_day(spark, scratch):
    from logloom.plans.game import write_by_day

    out = f"{scratch}/by_day"
    first = spark.createDataFrame([(1, dt.date(2026, 3, 1), "a"), (2, dt.date(2026, 3, 2), "b")],
                                  "line_id long, day date, user string")
    write_by_day(first, out)
    write_by_day(spark.createDataFrame([(3, dt.date(2026, 3, 2), "c")], "line_id long, day date, user string"), out)
    rows = sorted((r.line_id, str(r.day)) for r in spark.read.parquet(out).collect())
    assert rows == [(1, "2026-03-01"), (3, "2026-03-02")]


def test_word_count_text_in_position_order(spark, data_root, scratch):
    from logloom.plans import words

    out = f"{scratch}/counts"
    ranked = words.word_count_to_files(spark, os.path.join(data_root, "sf0.001"), output=out)
    expected = [f"{r.word},{r.cnt}" for r in sorted(ranked.collect(), key=lambda r: r.pos)]
    written = [line for part in sorted(os.listdir(out)) if part.startswith("part-")
               for line in open(os.path.join(out, part), encoding="utf-8").read().split("\n")[:-1]]
    assert written == expected


def test_parse_results_and_quarantine_stored_in_one_pass(spark, data_root):
    from logloom.plans.common import lines, store_parsed
    from logloom.sources import layouts

    base = os.path.join(data_root, "odd")
    raw = lines(spark, base, "station_lines")
    parsed = layouts.parse_station_log(raw)
    stored = store_parsed(spark, parsed, "station_test")
    assert sorted(map(tuple, stored.rows.collect())) == sorted(map(tuple, parsed.rows.collect()))
    assert sorted(map(tuple, stored.rejects.collect())) == sorted(map(tuple, parsed.rejects.collect()))
    assert stored.rows.count() + stored.rejects.count() == raw.count()


def test_rows_with_map_columns_write_by_key(spark, data_root, scratch):
    from logloom.sources.tables import read_table

    events = read_table(spark, os.path.join(data_root, "sf0.001"), "agent_events")
    write_by_key(events, "agent", f"{scratch}/by_agent")
    back = spark.read.parquet(f"{scratch}/by_agent")
    assert back.count() == events.count()
    assert len([d for d in os.listdir(f"{scratch}/by_agent") if d.startswith("agent=")]) == 5
