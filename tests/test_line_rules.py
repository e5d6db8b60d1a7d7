"""The line rules on hand-made rows: filter, pair split, trim, upper case."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.operators import lines as ops
from tiderow.sources.topics import ENVELOPE_SCHEMA

# Made-up lines for the test: [line, outcome, key, payload, printed value]
GOLDEN = [
    [None, "rejected", None, None, None],
    ["", "rejected", None, None, None],
    ["plain", "rejected", None, None, None],
    ["a|hello", "pair", "a", "hello", "HELLO"],
    ["A|x", "pair", "A", "x", "X"],
    ["\t a | x ", "pair", "a", " x ", " X "],
    ["\u00a0a|x", "pair", "\u00a0a", "x", "X"],
    ["a|b||", "pair", "a", "b", "B"],
    ["|b", "pair", "", "b", "B"],
    ["a| ", "pair", "a", " ", " "],
    ["a|straße", "pair", "a", "straße", "STRASSE"],
    ["a|ﬁlm", "pair", "a", "ﬁlm", "FILM"],
    ["a|", "fallback", "a|", "", None],
    [" a|", "fallback", "a|", "", None],
    ["|", "fallback", "|", "", None],
    ["a||b", "fallback", "a||b", "", None],
    ["a|b|c", "fallback", "a|b|c", "", None],
    ["a|b|\n", "fallback", "a|b|", "", None],
    ["a|b\n", "pair", "a", "b\n", "B\n"],
    ["\x00k\x1f|v", "pair", "k", "v", "V"],
]

PAIR_RE = re.compile(r"\A([^|]*)\|([^|]+)\|*\Z")


def envelope(spark, values):
    ts = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [(None, None if v is None else v.encode("utf-8"), "source", 0, i, ts, 0)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_golden_outcomes(spark):
    df = envelope(spark, [g[0] for g in GOLDEN])
    got = {r.offset: r for r in ops.line_outcomes(df).collect()}
    for i, (line, outcome, key, payload, _) in enumerate(GOLDEN):
        r = got[i]
        assert (r.outcome, r.key, r.payload) == (outcome, key, payload), line


def test_golden_printed(spark):
    df = envelope(spark, [g[0] for g in GOLDEN])
    got = {r.offset: r.value for r in ops.main_output(df).collect()}
    want = {i: g[4] for i, g in enumerate(GOLDEN) if g[4] is not None}
    assert got == want
    printed = ops.main_output(df).where("offset = 3").collect()[0].printed
    assert printed == "Print Sink> HELLO"


def test_counters_law_and_copies(spark):
    values = [g[0] for g in GOLDEN]
    df = envelope(spark, values)
    doubled = df.unionByName(df)  # every record captured twice
    row = ops.line_counters(doubled).collect()[0]
    assert row.records == len(values)
    assert row.records == row.rejected + row.pairs + row.fallbacks
    assert (row.rejected, row.pairs, row.fallbacks) == (3, 11, 6)


def test_invalid_utf8_decodes_with_replacement(spark):
    # A made-up value with a deliberately invalid byte.
    rows = [(None, b"k|a\xffb", "source", 0, 0, datetime(2026, 3, 1), 0)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    r = ops.line_outcomes(df).collect()[0]
    assert r.payload == "a�b"


def _model(line):
    if line is None or "|" not in line:
        return ("rejected", None, None)
    m = PAIR_RE.match(line)
    if m:
        return ("pair", m.group(1), m.group(2))
    return ("fallback", line, "")


alphabet = st.sampled_from(["a", "B", "|", " ", "\n", "\t", "ß", "\x00"])


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=alphabet, max_size=6), min_size=1, max_size=40))
def test_pair_rule_matches_pattern(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    out = L.split_lines(df).select("line", "outcome", "raw_key", "payload").collect()
    for r in out:
        assert (r.outcome, r.raw_key, r.payload) == _model(r.line), repr(r.line)


@settings(max_examples=20, deadline=None, derandomize=True)
@given(st.lists(st.text(alphabet=alphabet, max_size=6), min_size=1, max_size=30))
def test_upper_casing_keeps_outcome(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    a = [r.o for r in df.select(L.outcome(F.col("line")).alias("o")).collect()]
    b = [r.o for r in df.select(L.outcome(F.upper("line")).alias("o")).collect()]
    assert a == b
