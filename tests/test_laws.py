"""Jobs without exact SQL, checked by their laws or against plain Python."""

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import duckdb_result
from logloom.plans import game

FOLDERS = ["sf0.01", "odd"]


def java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_dau_within_bound(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    approx = {r.day: r.dau_approx for r in game.approx_daily_active_users(spark, base).collect()}
    _, exact_rows = duckdb_result(base, game.DAILY_ACTIVE_USERS_SQL)
    exact = {dt.date.fromisoformat(d): n for d, n in exact_rows}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= max(2, 0.05 * n)
        assert (approx[day] == 0) == (n == 0)


def test_kpi_report_rerun_replaces_its_days(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    url = "jdbc:derby:memory:kpicheck;create=true"
    first = sorted(map(tuple, game.game_kpi_report(spark, base, url=url).collect()))
    again = sorted(map(tuple, game.game_kpi_report(spark, base, url=url).collect()))
    assert first == again
    assert len(again) == len({(r[0], r[1], r[2]) for r in again})
