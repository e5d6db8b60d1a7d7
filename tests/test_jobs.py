"""Maintenance and restart jobs, checked against brute-force expectations."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import tables_dir
from tiderow import session
from tiderow.plans import archive as A
from tiderow.sources.topics import kafka_rows
from util import norm

COLUMNS = "partition, seq, pos, event_ts, doc, message, type, tags, index_name, day"


def _stored(folder):
    path = f"{tables_dir(folder)}/metric_archive.parquet"
    rows = duckdb.sql(f"SELECT {COLUMNS} FROM read_parquet('{path}')").fetchall()
    by_id = defaultdict(list)
    for r in rows:
        by_id[r[:3]].append(tuple(norm(x) for x in r))
    return rows, by_id


def _got(df):
    return [tuple(norm(x) for x in r) for r in df.select(*COLUMNS.split(", ")).collect()]


@pytest.mark.parametrize("folder", ["odd"])
def test_archive_compact_keeps_one_whole_copy(spark, scratch, folder):
    _, by_id = _stored(folder)
    got = _got(A.archive_compact(spark, tables_dir(folder), out_dir=scratch))
    assert len(got) == len(by_id)
    seen = set()
    for r in got:
        assert r[:3] not in seen
        seen.add(r[:3])
        assert r in by_id[r[:3]]


def test_archive_compact_sorts_a_bounded_part_per_task(spark, tmp_path, monkeypatch):
    """Made-up events of one day, some stored twice; without broadcasts, as in a large archive."""
    monkeypatch.setattr(session, "TASK_ROWS", 1000, raising=False)
    monkeypatch.setattr(session, "TASK_BYTES", "1m", raising=False)
    text = F.concat(*(F.sha2(F.concat("id", F.lit(f"-{i}")), 512) for i in range(4)))
    rows = spark.range(40_000).select(
        F.lit(0).alias("partition"), (F.col("id") % 39_000).alias("seq"), F.lit(0).alias("pos"), F.lit(datetime(2026, 3, 1)).alias("event_ts"),
        text.alias("doc"), F.lit(None).cast("string").alias("message"), F.lit("t").alias("type"), F.array(F.lit("a")).alias("tags"),
        F.lit("video-metrics-2026.03.01").alias("index_name"), F.to_date(F.lit("2026-03-01")).alias("day"))
    rows.write.parquet(f"{tmp_path}/metric_archive.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert A.archive_compact(spark, str(tmp_path), out_dir=f"{tmp_path}/out").count() == 39_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(list((tmp_path / "out/days/day=2026-03-01").glob("*.parquet"))) > 8


def test_other_columns_become_headers(spark):
    rows = spark.createDataFrame([("missing", b"k", None, 7, "no_pipe")], "topic string, key binary, value binary, origin_offset bigint, reason string")
    [row] = kafka_rows(rows).collect()
    assert (row.topic, bytes(row.key), row.value) == ("missing", b"k", None)
    assert [(h.key, bytes(h.value)) for h in row.headers] == [("origin_offset", b"7"), ("reason", b"no_pipe")]
