"""Event reports and approximate reports against exact Python/DuckDB answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from conftest import duck, tables_dir
from tiderow.plans import archive as A
from tiderow.plans import lines as L
from tiderow.plans import offsets as O
from tiderow.plans import lines_sql as LS


def _records(folder):
    path = f"{tables_dir(folder)}/destination_records.parquet"
    return duckdb.sql(f"SELECT DISTINCT ON (partition, \"offset\") partition, \"offset\", \"timestamp\", value, key "
                      f"FROM read_parquet('{path}')").fetchall()


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return {str: "string", dict: "object", list: "array"}[type(v)]


def _rank_ok(values, got, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    exact = max(1, math.ceil(q * n))
    positions = [i + 1 for i, x in enumerate(values) if x == got]
    return positions and min(abs(p - exact) for p in positions) <= tol * n


def test_metric_percentiles(spark):
    con = duck(tables_dir("odd"))
    rows = con.execute("""SELECT day, CAST(json_extract(doc, '$.buffer_ms') AS DOUBLE) FROM metric_archive
                          WHERE json_type(doc, '$.buffer_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')""").fetchall()
    by_day = {}
    for d, v in rows:
        by_day.setdefault(d, []).append(v)
    got = A.metric_percentiles_approx(spark, tables_dir("odd")).collect()
    assert {r.day for r in got} == set(by_day)
    for r in got:
        assert r.n == len(by_day[r.day])
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(by_day[r.day], x, q), (r.day, q)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_heavy_keys_bounds(spark, folder):
    con = duck(tables_dir(folder))
    exact = dict(con.execute(LS._classified() + " SELECT key, count(*) FROM acc GROUP BY key").fetchall())
    n = sum(exact.values())
    got = {r.key: r.est_records for r in O.heavy_keys_approx(spark, tables_dir(folder)).collect()}
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.009 * n
        assert exact[key] - 0.001 * n <= est <= exact[key] + 0.001 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_keys_within_five_percent(spark, folder):
    con = duck(tables_dir(folder))
    exact = dict(con.execute(LS._classified() + " SELECT day, count(DISTINCT key) FROM acc GROUP BY day").fetchall())
    got = {r.day: r.distinct_keys_est for r in L.distinct_keys_daily_approx(spark, tables_dir(folder)).collect()}
    assert set(got) == set(exact)
    for day, est in got.items():
        assert abs(est - exact[day]) <= 0.05 * exact[day], day
