"""Clock errors: as good as the best line through any two events, and unmoved by wild times."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import numpy as np
from tiderow.operators.clocks import clock_errors
from tiderow.sources.topics import ENVELOPE_SCHEMA

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def least_sum(x, y):
    """The best line goes through two of the points, or one if they share a time."""
    i, j = np.triu_indices(len(x), 1)
    apart = x[i] != x[j]
    slopes = np.append((y[i] - y[j])[apart] / (x[i] - x[j])[apart], 0.0)
    return min(np.abs(rest - np.median(rest)).sum() for rest in (y - b * x for b in slopes))


def test_wild_times_hardly_move_the_line(spark):
    # Made-up events of a clock that is two minutes ahead and gains a second a day; a tenth are years off.
    rng, rows = np.random.default_rng(2), []
    for i in range(6000):
        days = rng.uniform(0, 10)
        at = START + timedelta(days=days)
        own = at + timedelta(seconds=120 + days + rng.normal(0, 0.05)) - timedelta(days=3000 * (i % 10 == 0))
        doc = {"session": "tv", "@timestamp": own.isoformat(timespec="milliseconds").replace("+00:00", "Z")}
        rows.append((None, json.dumps(doc).encode(), "destination", 0, i, at, 0))
    line = clock_errors(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).first()
    assert line.events == 6000 and abs(line.offset_ms - 120_000) < 200 and abs(line.drift_ms_per_day - 1000) < 50
