"""What streams remember: seen offsets as ranges, summaries of keys, and upserted tables."""

from __future__ import annotations

import random
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tiderow.streaming.copies import add_offsets
from tiderow.streaming.timeouts import KeyTimeoutProcessor, summarise
from tiderow.streaming.upserts import current_rows, write_changes


@pytest.mark.parametrize("seed", range(5))
def test_ranges_remember_every_offset(seed):
    rng = np.random.default_rng(seed)
    first = last = np.zeros(0, np.int64)
    seen: set[int] = set()
    for _ in range(30):
        offsets = rng.integers(0, 200, rng.integers(1, 20))
        fresh, first, last = add_offsets(first, last, offsets)
        assert sorted(offsets[fresh].tolist()) == sorted(set(offsets.tolist()) - seen)
        seen |= set(offsets.tolist())
        assert {o for a, b in zip(first, last) for o in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()


def test_offsets_without_gaps_are_one_range():
    first = last = np.zeros(0, np.int64)
    for start in range(0, 60_000, 5000):
        _, first, last = add_offsets(first, last, np.arange(start, start + 5000))
    assert (first.tolist(), last.tolist()) == ([0], [59_999])


def test_a_key_is_one_summary_per_batch():
    random.seed(1)
    rows = [{"key": random.choice("ab"), "partition": random.randrange(2), "offset": i, "is_empty": random.random() < 0.2, "event_ms": random.randrange(999)}
            for i in random.sample(range(1000), 300)]
    schema = pa.schema([("key", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()), ("is_empty", pa.bool_()), ("event_ms", pa.int64())])
    got = pa.Table.from_batches(summarise(iter([pa.RecordBatch.from_pylist(rows, schema)]))).to_pylist()
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["partition"], r["offset"])):
        by_key[r["key"]].append(r)
    assert len(got) == 2
    for g in got:
        own = by_key[g["key"]]
        empty = [r for r in own if r["is_empty"]][-1]
        assert tuple(g.values())[1:] == (len(own) + sum(r["is_empty"] for r in own), *(own[0][c] for c in ("partition", "offset", "event_ms")),
                                         *(empty[c] for c in ("partition", "offset", "event_ms")))


def test_many_keys_cost_one_state_call():
    """1000 made-up keys, one record each, a millisecond apart; half of them are due at the first timer."""
    stored, calls, timers = [None], [], set()
    state = SimpleNamespace(get=lambda: stored[-1], update=lambda value: (calls.append("update"), stored.append(value)))
    processor = KeyTimeoutProcessor(100)
    processor.init(SimpleNamespace(getValueState=lambda *_: state, registerTimer=timers.add, deleteTimer=timers.remove))
    rows = [Row(key=f"k{i}", added=1, first_partition=0, first_offset=i, first_ms=i, empty_partition=None, empty_offset=None, empty_ms=None)
            for i in range(1000)]
    assert list(processor.handleInputRows((0,), iter(rows), None)) == []
    assert (len(calls), timers) == (1, {100})
    at = lambda ms: (SimpleNamespace(getCurrentWatermarkInMs=lambda: ms), SimpleNamespace(getExpiryTimeInMs=lambda: min(timers)))
    fired = list(processor.handleExpiredTimer((0,), *at(599)))
    assert [(r.key, r["count"], r.deadline_ms) for r in fired] == [(f"k{i}", 0, 100 + i) for i in range(500)]
    assert (len(calls), timers) == (2, {100, 600})


def test_upserts_read_the_last_whole_table_and_what_follows(spark, scratch):
    want = {}
    for batch in range(8):
        changed = {k: batch * 10 + k for k in range(batch % 3, 6, 2)}
        want |= changed
        write_changes(spark.createDataFrame(list(changed.items()), "key long, n long"), batch, scratch, ["key"], every=3)
        assert {r.key: r.n for r in current_rows(spark, scratch, ["key"]).collect()} == want
