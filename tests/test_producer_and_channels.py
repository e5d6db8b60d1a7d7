"""Producer-line loading and the drained main/side channels on hand-made rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from tiderow.operators import key_state as K
from tiderow.operators import lines as L
from tiderow.operators import producer as P
from tiderow.sources.topics import ENVELOPE_SCHEMA

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)


def test_split_at_first_colon(spark):
    # Made-up console input lines.
    texts = ["1:a|b", "1:a|b:c", "1:", "x", "", ":a|b", " 7 : a|b ", "k:straße|x"]
    lines = spark.createDataFrame([(i, T0, t) for i, t in enumerate(texts)], "seq long, event_ts timestamp, text string")
    records, rejects = P.split_producer_lines(lines)
    got = {r.seq: (r.key, r.value, r.topic) for r in records.collect()}
    assert got == {0: ("1", "a|b", "source"), 1: ("1", "a|b:c", "source"), 2: ("1", "", "source"),
                   5: ("", "a|b", "source"), 6: (" 7 ", " a|b ", "source"), 7: ("k", "straße|x", "source")}
    assert sorted(r.seq for r in rejects.collect()) == [3, 4]
    main = {r.seq: r.value for r in P.producer_main_output(lines).collect()}
    assert main == {0: "B", 1: "B:C", 5: "B", 6: "B ", 7: "X"}
    envelope = P.as_topic_records(records).collect()
    assert {bytes(r.value) for r in envelope} >= {b"a|b", b"a|b:c"}


def test_drained_channels(spark):
    # Made-up records with hand-picked times around the 60-second deadline.
    rows = [(0, "a|x", 0), (1, "b|", 10_000), (2, "a|y", 20_000), (3, "b|", 70_000),
            (4, "a|z", 100_000), (5, "b|", 130_001)]
    data = [(None, line.encode(), "source", 0, seq, T0 + timedelta(milliseconds=ms), 0) for seq, line, ms in rows]
    records = spark.createDataFrame(data, ENVELOPE_SCHEMA)
    main = sorted(r.value for r in L.main_output(records).collect())
    assert main == ["X", "Y", "Z"]
    side = K.key_timeouts_drain(K.key_state(L.accepted(records)))
    t0 = int(T0.timestamp() * 1000)
    got = sorted((f"{r.key}:{r['count']}", r.deadline_ms - t0) for r in side.collect())
    assert got == [("a:2", 60_000), ("b|:5", 190_001)]


def test_counts_law_on_capture(spark):
    import os
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd", "source_records.parquet")
    from tiderow.sources.topics import read_capture
    records = read_capture(spark, path)
    c = L.line_counters(records).collect()[0]
    assert c.records == c.rejected + c.pairs + c.fallbacks
    assert L.main_output(records).count() == c.pairs
    assert c.records == records.select("topic", "partition", "offset").distinct().count()
