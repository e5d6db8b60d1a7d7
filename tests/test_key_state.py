"""Key state, trace and timers on hand-made rows, and against a row-by-row model."""

from __future__ import annotations

import random
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st

from tiderow.operators import key_state as K

SCHEMA = "key string, topic string, partition int, offset long, timestamp timestamp, payload string"


def rows_df(spark, rows):
    """rows: (seq, key, payload, event_ms); seq doubles as the offset."""
    data = [(k, "source", 0, s, datetime.fromtimestamp(ms / 1000, tz=timezone.utc), p)
            for s, k, p, ms in rows]
    return spark.createDataFrame(data, SCHEMA)


# Made-up records: (seq, key, payload, event ms), with out-of-order times.
STATE_ROWS = [
    (0, "m", "x", 5000), (1, "m", "y", 9000), (2, "m", "", 8000), (3, "m", "", 2000),
    (4, "e", "", 1000), (5, "p", "x", 7000), (6, "p", "y", 3000),
]
STATE_AFTER = {0: (0, 5000), 1: (1, 5000), 2: (3, 8000), 3: (5, 2000), 4: (1, 1000),
               5: (0, 7000), 6: (1, 7000)}

TIMER_ROWS = [
    (0, "a", "x", 0), (1, "b|", "", 10000), (2, "a", "y", 20000),
    (3, "b|", "", 70000), (4, "a", "z", 100000), (5, "b|", "", 130001),
]


def test_trace_golden(spark):
    got = {r.offset: (r["count"], r.last_modified_ms)
           for r in K.key_state_trace(rows_df(spark, STATE_ROWS)).collect()}
    assert got == STATE_AFTER


def test_final_state_golden(spark):
    got = {r.key: (r["count"], r.last_modified_ms) for r in K.key_state(rows_df(spark, STATE_ROWS)).collect()}
    assert got == {"m": (5, 2000), "e": (1, 1000), "p": (1, 7000)}


def test_timeouts_drain_and_replay(spark):
    df = rows_df(spark, TIMER_ROWS)
    drain = {(r.key, r["count"], r.deadline_ms) for r in K.key_timeouts_drain(K.key_state(df)).collect()}
    assert drain == {("a", 2, 60000), ("b|", 5, 190001)}
    replay = sorted((r.key, r["count"], r.deadline_ms) for r in K.key_timeouts_replay(df).collect())
    assert replay == [("a", 1, 60000), ("a", 2, 60000), ("b|", 3, 130000), ("b|", 5, 190001)]


def model(rows, timeout=60000):
    state, trace, fires = {}, {}, []
    by_key = {}
    for seq, key, payload, ms in sorted(rows):
        cur = state.get(key)
        if cur is None:
            cur = [0, ms]
        else:
            cur[0] += 1
        if payload == "":
            cur[0] += 1
            cur[1] = ms
        state[key] = cur
        trace[seq] = (cur[0], cur[1])
        by_key.setdefault(key, []).append((seq, ms, cur[0], cur[1] + timeout))
    for key, recs in by_key.items():
        for i, (seq, ms, count, deadline) in enumerate(recs):
            nxt = recs[i + 1][1] if i + 1 < len(recs) else None
            if nxt is None or (nxt > deadline and nxt > ms):
                fires.append((key, seq, count, deadline))
    return state, trace, sorted(fires)


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.integers(min_value=0, max_value=10_000))
def test_against_model(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(1, 60)
    rows, ms = [], 0
    for seq in range(n):
        ms += rnd.choice([0, 1000, 30000, 59999, 60000, 60001, 200000])
        rows.append((seq * 3, rnd.choice(["k", "hot", "hot", "x|"]), rnd.choice(["", "v", "w"]), ms))
    state, trace, fires = model(rows)
    df = rows_df(spark, rows)
    got_trace = {r.offset: (r["count"], r.last_modified_ms) for r in K.key_state_trace(df).collect()}
    assert got_trace == trace
    got_state = {r.key: [r["count"], r.last_modified_ms] for r in K.key_state(df).collect()}
    assert got_state == state
    got_fires = sorted((r.key, r.offset, r["count"], r.deadline_ms)
                       for r in K.key_timeouts_replay(df).collect())
    assert got_fires == fires
