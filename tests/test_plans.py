"""Physical-plan properties: pruning, pushdown, shuffles and Python-free paths."""

from __future__ import annotations

from datetime import datetime, timezone

from conftest import tables_dir
from tiderow.operators import archive as A
from tiderow.operators import lines as L
from tiderow.operators.captures import capture_differences
from tiderow.operators.visits import session_events
from tiderow.sources.topics import read_capture


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_scan_prunes_day_partitions(spark, scratch):
    archive = spark.read.parquet(f"{tables_dir('sf0.001')}/metric_archive.parquet")
    archive.write.partitionBy("day").parquet(f"{scratch}/archive")
    table = spark.read.parquet(f"{scratch}/archive")
    start = datetime(2026, 3, 3, tzinfo=timezone.utc)
    end = datetime(2026, 3, 5, 12, tzinfo=timezone.utc)
    scan = A.in_range(table, start, end)
    text = plan_text(scan)
    filters = text.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert ">= 2026-03-03" in filters and "<= 2026-03-05" in filters, filters
    days = {r.day.isoformat() for r in scan.select("day").distinct().collect()}
    assert days <= {"2026-03-03", "2026-03-04", "2026-03-05"}


def test_flat_range_scan_pushes_day_filter(spark):
    archive = spark.read.parquet(f"{tables_dir('sf0.001')}/metric_archive.parquet")
    scan = A.in_range(archive, datetime(2026, 3, 3, tzinfo=timezone.utc), datetime(2026, 3, 5, tzinfo=timezone.utc))
    text = plan_text(scan)
    assert "PushedFilters: [IsNotNull(day), IsNotNull(event_ts), GreaterThanOrEqual(day" in text


def test_main_output_has_one_exchange_and_no_python(spark):
    df = L.main_output(read_capture(spark, f"{tables_dir('sf0.001')}/source_records.parquet"))
    text = plan_text(df)
    assert text.count("Exchange") == 1  # dropping captured copies
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_counters_shuffle_only_ids_and_outcome(spark):
    df = L.line_counters(read_capture(spark, f"{tables_dir('sf0.001')}/source_records.parquet"))
    exchanges = [line for line in plan_text(df).splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1
    assert "value" not in plan_text(df).split("Exchange hashpartitioning")[0].split("\n")[-1]


def test_captures_are_read_once_to_compare_them(spark):
    records = read_capture(spark, f"{tables_dir('sf0.001')}/source_records.parquet")
    text = plan_text(capture_differences(records, records.where("offset % 7 > 0")))
    assert text.count("FileScan") == 2 and text.count("Exchange") == 1
    # Places and digests alone are exchanged.
    assert "value" not in text.split("Exchange")[0]
