"""The segmented scan against a direct computation, on random rows."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiderow.operators import scan
from tiderow.operators.scan import segmented_scan


def brute(rows, exclusive):
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for g, items in groups.items():
        items.sort(key=lambda r: r[1])
        for i, (_, pos, v, w) in enumerate(items):
            seen = items[:i] if exclusive else items[: i + 1]
            vs = [x[2] for x in seen]
            ws = [x[3] for x in seen if x[3] is not None]
            out[(g, pos)] = (sum(vs), max(vs) if vs else None, ws[-1] if ws else None,
                             items[0][3], items[i + 1][3] if i + 1 < len(items) else None)
    return out


@settings(max_examples=12, deadline=None, derandomize=True, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000), st.sampled_from([None, 1, 3, 9, 40]), st.booleans(), st.booleans())
def test_scan_matches_brute_force(spark, seed, ranges, exclusive, copies):
    rnd = random.Random(seed)
    rows = {}
    for _ in range(rnd.randint(1, 80)):
        g, pos = rnd.choice(["hot", "hot", "hot", None, "b"]), rnd.randint(0, 200)
        rows[g, pos] = (g, pos, rnd.randint(-5, 5), rnd.choice([None, rnd.randint(0, 9)]))
    rows = list(rows.values())
    df = spark.createDataFrame(rows * 2 if copies else rows, "g string, pos long, v long, w long")
    got = segmented_scan(df, by=["g"], order=["pos"], sums={"s": F.col("v")}, maxes={"m": F.col("v")},
                         lasts={"l": F.col("w")}, firsts={"f": F.col("w")}, nexts={"n": F.col("w")},
                         exclusive=exclusive, dedupe=copies, ranges=ranges).collect()
    assert len(got) == len(rows)
    assert {(r.g, r.pos): (r.s, r.m, r.l, r.f, r.n) for r in got} == brute(rows, exclusive)


def test_only_groups_that_cross_a_range_are_carried(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("g"), "id")
    plan = segmented_scan(rows, by=["g"], order=["id"], sums={"n": F.lit(1)}, ranges=10)
    assert plan.where("n = 3").count() == 1000
    assert plan._jdf.queryExecution().executedPlan().toString().count("BroadcastHashJoin") >= 1


def test_a_task_gets_about_as_many_rows_from_any_table(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS", 500, raising=False)
    rows = spark.range(20_000).select(F.lit("hot").alias("g"), "id")
    scanned = segmented_scan(rows, by=["g"], order=["id"], sums={"n": F.lit(1)})
    assert scanned.where("n = id + 1").count() == 20_000
    assert scanned.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] <= 1000
