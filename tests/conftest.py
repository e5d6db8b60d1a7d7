"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os

import duckdb
import pytest

from tiderow.session import build_session

TABLES = ["source_records", "destination_records", "producer_lines", "metric_archive",
          "key_state_log", "offset_commits", "wide_source_records", "wide_destination_records"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(name: str) -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app_name="tiderow-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
