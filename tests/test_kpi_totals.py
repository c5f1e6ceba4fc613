"""KPI totals kept up in steps equal a full recount."""

import os
import re

import pytest
from compare import diff, duckdb_result, rows_of_spark
from pyspark.sql import functions as F

from logloom.plans.kpi_totals import GAME_KPI_TOTALS_SQL, KpiTotals, game_kpi_totals
from logloom.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_totals_equal_their_sql(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = game_kpi_totals(spark, base)
    columns, expected = duckdb_result(base, GAME_KPI_TOTALS_SQL)
    assert got.columns == columns
    problem = diff(rows_of_spark(got), expected)
    assert not problem, problem


def test_new_files_in_any_order_and_twice_equal_a_full_recount(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, base, "game_lines")
    week = F.pmod(F.xxhash64(F.regexp_extract("path", "([0-9]{8})", 1)), F.lit(4))  # whole days, out of order
    totals = KpiTotals(f"{scratch}/totals")
    for batch_id, part in enumerate([0, 1, 2, 3, 1]):
        totals.take_in(lines.where(week == part), batch_id)
    problem = diff(rows_of_spark(totals.report(spark)), duckdb_result(base, GAME_KPI_TOTALS_SQL)[1])
    assert not problem, problem


def test_a_run_reads_new_files_and_the_days_they_change(spark, data_root, scratch, monkeypatch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "game_lines")
    late = F.col("path").endswith("20260328.log")
    totals, read = KpiTotals(f"{scratch}/totals"), []
    totals.take_in(lines.where(~late), 0)
    facts_of = totals.facts_of
    monkeypatch.setattr(totals, "facts_of", lambda *a: read.append(facts_of(*a)) or read[-1])
    totals.take_in(lines.where(late & F.col("value").contains("年3月28日")), 1)
    plan = read[0]._jdf.queryExecution().executedPlan().toString()
    folders = re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", plan)[1]
    # the 28th's own lines change it, the 29th and April 4th, which also need the days a week before
    assert set(re.findall(r"2026-\d\d-\d\d", folders)) == {
        "2026-03-21", "2026-03-22", "2026-03-27", "2026-03-28", "2026-03-29", "2026-04-03", "2026-04-04"}
