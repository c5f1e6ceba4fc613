"""Edge inputs: empty tables written by Spark as folders of part files."""

import os

import pytest

from logloom.__main__ import jobs, resolve

TABLES = ["gateway_lines", "web_lines", "station_lines", "ip_ranges", "station_sites", "game_lines",
          "topic_records", "word_lines", "agent_events", "access_docs", "profiles"]
ONE_ROW_ON_EMPTY = {"game.game_day_kpis", "tables.search_access_count"}


@pytest.fixture(scope="module")
def empty_tables(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")).limit(0) \
            .write.parquet(os.path.join(folder, f"{t}.parquet"))
    return folder


@pytest.mark.parametrize("job", jobs())
def test_every_job_runs_on_empty_folder_tables(spark, empty_tables, job):
    rows = resolve(job)(spark, empty_tables).count()
    assert rows == (1 if job in ONE_ROW_ON_EMPTY else 0)
