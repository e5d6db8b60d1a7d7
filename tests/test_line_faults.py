"""Malformed lines, mistyped keys, changes of rate and captures that differ."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tiderow.operators import captures, line_faults, rates
from tiderow.sources.topics import ENVELOPE_SCHEMA

START = datetime(2026, 3, 1, tzinfo=timezone.utc)


def capture(spark, values, times=None, partition=0):
    """Made-up records, each captured twice."""
    rows = [(None, None if v is None else v.encode(), "source", partition, i, times[i] if times else START, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows * 2, ENVELOPE_SCHEMA)


def test_templates_keep_common_words(spark):
    values = [f"error  at {i} x|y|{i}" for i in range(300)] + ["ping", "", "|"] + ["a|good", None, " lone\n"]
    got = {r.template: (r.lines, r.example) for r in line_faults.malformed_templates(capture(spark, values)).collect()}
    assert got.pop("error  at * x|y|*")[0] == 300
    assert got == {"*": (1, "ping"), "": (1, ""), "|": (1, "|"), " *\n": (1, " lone\n")}
    assert not line_faults.malformed_templates(capture(spark, ["a|b"])).count()


def test_keys_one_error_apart_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    keys = ["".join(rng.choice(list("aAbé𝒳"), rng.integers(0, 5))) for _ in range(150)] + ["k" * 3000, "k" * 2999, "aaaa", "aaa"]
    counts = Counter(keys)

    def near(a: str, b: str) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    want = [(a, b, counts[a], counts[b]) for a, b in combinations(sorted(counts), 2) if near(a, b)]
    got = line_faults.mistyped_keys(capture(spark, [f"{k}|x" for k in keys])).collect()
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("seed", range(12))
def test_cuts_are_the_best_of_all(seed):
    rng = np.random.default_rng(seed)
    end = 9
    counts = rng.poisson(rng.choice([0, 3, 30], end))
    total = np.concatenate([[0], np.cumsum(counts)])

    def cost(cuts):
        edges = [0, *cuts, end]
        runs = [(total[b] - total[a], b - a) for a, b in zip(edges, edges[1:])]
        return 4 * len(cuts) - sum(n * np.log(n / h) for n, h in runs if n)

    every = [c for k in range(end) for c in combinations(range(1, end), k)]
    least = min(map(cost, every))
    want = min((c for c in every if cost(c) <= least + 1e-9), key=lambda c: (len(c), c))
    hours = np.flatnonzero(counts)
    assert rates.best_cuts(hours, counts[hours], end, 4.0) == list(want)


def test_a_device_that_falls_silent_is_found(spark):
    # Made-up devices: one sends ten lines an hour and stops after a day, one goes on.
    times = [START + timedelta(hours=h, minutes=m) for h in range(72) for m in range(10)]
    values = ["tv|x" if t < START + timedelta(hours=24) else "pc|x" for t in times] + ["rare|x"]
    found = rates.rate_changes(capture(spark, values, [*times, START])).select("key", F.unix_timestamp("changed_at"), "rate_before", "rate_after")
    at = int(START.timestamp()) + 24 * 3600
    assert sorted(map(tuple, found.collect())) == [("pc", at, 0.0, 10.0), ("tv", at, 10.0, 0.0)]


def test_captures_differ_where_they_were_changed(spark):
    original = capture(spark, [f"line {i}" for i in range(2000)] + [None, ""]).repartition(3)
    assert not captures.capture_differences(original, original.distinct()).count()
    fault = F.col("offset")
    mirror = (original.where("offset <> 7").withColumn("value", F.when(fault == 2000, F.lit(b"")).when(fault == 900, F.lit(None)).otherwise(F.col("value")))
              .withColumn("offset", F.when(fault == 1500, F.lit(1 << 40)).otherwise(fault)))
    got = {(r.offset, r.difference) for r in captures.capture_differences(original, mirror).collect()}
    assert got == {(7, "missing"), (900, "changed"), (1500, "missing"), (2000, "changed"), (1 << 40, "added")}
    back = {(r.offset, r.difference) for r in captures.capture_differences(mirror, original).collect()}
    assert back == {(o, {"missing": "added", "added": "missing"}.get(d, d)) for o, d in got}


def test_nulls_and_copies_in_compared_captures(spark):
    original = capture(spark, ["a", "b", None, "d"])
    # A record without a place can't be found in the other capture, and copies count once.
    odd = original.limit(1).withColumn("offset", F.lit(None).cast("bigint"))
    mirror = original.union(original).union(odd).withColumn("key", F.when(F.col("offset") == 1, F.lit(b"")).otherwise(F.col("key")))
    assert [tuple(r) for r in captures.capture_differences(original, mirror).collect()] == [(0, 1, "changed")]
    empty = original.limit(0)
    assert not captures.capture_differences(empty, empty).count()
    assert {r.difference for r in captures.capture_differences(empty, mirror).collect()} == {"added"}
