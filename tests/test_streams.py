"""Streaming jobs: stream equals batch, also across a stop and restart."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from conftest import duck, tables_dir
from tiderow.operators import lines as L
from tiderow.plans import lines_sql as LS
from tiderow.plans import streams as S
from tiderow.sources.topics import read_capture, read_capture_stream
from tiderow.streaming import lines as SL
from tiderow.streaming import timeouts as ST
from util import assert_same_rows


def split_capture(src: str, folder: str, parts: int) -> list[str]:
    """Write the capture as ``parts`` files, in offset order, into ``folder``."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_line_job_equals_batch(spark, scratch):
    got = S.line_job(spark, tables_dir("sf0.001"), out_dir=scratch).collect()
    want = duck(tables_dir("sf0.001")).execute(LS.MAIN_OUTPUT_SQL).fetchall()
    assert_same_rows(got, want)
    counters = SL.line_job_counters(spark, f"{scratch}/output").collect()[0]
    totals = duck(tables_dir("sf0.001")).execute(LS.LINE_COUNTERS_SQL).fetchall()[0]
    assert (counters.rejected, counters.pairs, counters.fallbacks) == tuple(totals[1:])
    assert os.listdir(f"{scratch}/output/printed")


def test_line_job_reports_counters_in_progress(spark, tmp_path):
    stream = read_capture_stream(spark, tables_dir("sf0.001") + "/source_records.parque[t]")
    query = SL.start_line_job(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    observed = [p["observedMetrics"][SL.COUNTERS] for p in query.recentProgress
                if SL.COUNTERS in p.get("observedMetrics", {})]
    totals = duck(tables_dir("sf0.001")).execute(LS.LINE_COUNTERS_SQL).fetchall()[0]
    assert sum(o["pairs"] for o in observed) == totals[2]
    assert sum(o["rejected"] for o in observed) == totals[1]


def test_line_jobs_survive_restart(spark, tmp_path):
    """Half the files, stop, the rest (with copies of earlier records), restart."""
    src = f"{tables_dir('odd')}/source_records.parquet"
    staging, live = tmp_path / "staging", tmp_path / "live"
    staging.mkdir(), live.mkdir()
    files = split_capture(src, str(staging), 6)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sout, sck = str(tmp_path / "sout"), str(tmp_path / "sck")
    for batch in (files[:3], files[3:]):
        for f in batch:
            os.rename(f, live / os.path.basename(f))
        stream = read_capture_stream(spark, str(live))
        SL.start_line_job(spark, stream, out, ck)
        SL.start_line_state_job(spark, read_capture_stream(spark, str(live)), sout, sck)
    batch_df = L.main_output(read_capture(spark, src))
    assert_same_rows(SL.line_job_output(spark, out).collect(), batch_df.collect())
    want_state = duck(tables_dir("odd")).execute(LS.LINE_STATE_SQL).fetchall()
    assert_same_rows(SL.line_state_table(spark, sout).collect(), want_state)


def test_line_state_remembers_accepted_records_only(spark, tmp_path):
    stream = read_capture_stream(spark, tables_dir("odd") + "/source_records.parque[t]")
    query = SL.start_line_state_job(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    kept = max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "dedupe")
    _, _, pairs, fallbacks = duck(tables_dir("odd")).execute(LS.LINE_COUNTERS_SQL).fetchall()[0]
    assert kept == pairs + fallbacks


def test_key_timeouts_stream_reports_current_deadlines(spark, tmp_path):
    """With data in one batch and a far-future record after it, every key's
    current deadline fires once with its final count (the drained result)."""
    import pandas as pd
    from datetime import datetime, timezone
    live = tmp_path / "live"
    live.mkdir()
    # Made-up records around the 60-second deadline, then a far-future one.
    rows = [("a", "x", 0), ("b|", "", 10_000), ("a", "y", 20_000), ("b|", "", 70_000),
            ("a", "z", 100_000), ("b|", "", 130_001)]
    base = datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp() * 1000
    frame = pd.DataFrame({
        "key": [None] * len(rows), "value": [f"{k}|{p}".encode() if p else f"{k}".encode() for k, p, _ in rows],
        "topic": "source", "partition": 0, "offset": range(len(rows)),
        "timestamp": [pd.Timestamp(base + ms, unit="ms", tz="UTC") for _, _, ms in rows], "timestampType": 0})
    # "b|" lines: "b|" alone is a fallback with key "b|"; "a|x" is a pair.
    frame.loc[frame.index[[1, 3, 5]], "value"] = [b"b|"] * 3
    frame = frame.astype({"partition": "int32", "timestampType": "int32", "offset": "int64"})
    frame.to_parquet(live / "part-000.parquet", coerce_timestamps="us")
    out, ck = str(tmp_path / "fired"), str(tmp_path / "ck")
    ST.start_key_timeouts(spark, read_capture_stream(spark, str(live)), out, ck, watermark_delay="0 seconds")
    late = frame.iloc[[0]].copy()
    late["value"], late["offset"] = [b"zz|end"], [100]
    late["timestamp"] = [pd.Timestamp(base + 10_000_000, unit="ms", tz="UTC")]
    late.to_parquet(live / "part-001.parquet", coerce_timestamps="us")
    ST.start_key_timeouts(spark, read_capture_stream(spark, str(live)), out, ck, watermark_delay="0 seconds")
    ST.start_key_timeouts(spark, read_capture_stream(spark, str(live)), out, ck, watermark_delay="0 seconds")
    fired = {(r.key, r["count"], r.deadline_ms - int(base)) for r in spark.read.parquet(out).collect()}
    assert ("a", 2, 60_000) in fired and ("b|", 5, 190_001) in fired
    assert {r[0] for r in fired} <= {"a", "b|", "zz"}
