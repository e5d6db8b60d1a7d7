"""Tables built from JSON events: their schema, viewing visits and the run-up to errors."""

from __future__ import annotations

import json

import duckdb
import pytest
from pyspark.sql import functions as F
from tiderow.operators import visits
from tiderow.operators.erasure import devices_named


def test_a_pause_of_the_whole_gap_begins_a_visit(spark):
    times = ["10:00:00", "10:29:59.999", "10:59:59.999", "11:00:00"]
    rows = [("destination", 0, i, None, f'{{"session": "s", "@timestamp": "2026-03-01T{t}Z"}}'.encode()) for i, t in enumerate(times)]
    records = spark.createDataFrame(rows, "topic string, partition int, offset bigint, key binary, value binary").selectExpr(
        "*", "timestamp '2026-03-02' as timestamp", "0 as timestampType")
    assert sorted(r.events for r in visits.visits(records).collect()) == [2, 2]


def test_only_whole_ids_name_a_device(spark):
    texts = ["tv-1", "x TV-1|", "tv-12", "atv-1", "tv-1_", "{tv-1}", None, "ТV-1", "tv-1é"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    named = rows.where(F.size(devices_named([F.col("text")], ["tv-1", "a.b"])) > 0)
    assert {r.text for r in named.collect()} == {"tv-1", "x TV-1|", "{tv-1}", "tv-1é"}
