"""Validating and splitting delimited text lines, as Column expressions.

A line is accepted when it is non-null and contains the delimiter ``|``.  An
accepted line is a *pair* when it has the form ``key|payload`` followed by any
number of trailing pipes, with neither part containing a pipe and the payload
non-empty -- the pattern ``\\A([^|]*)\\|([^|]+)\\|*\\z``.  Any other accepted line
is a *fallback*: its whole text becomes the key and its payload is empty.

Keys are trimmed of the characters U+0000 to U+0020 at both ends (the same
set a JVM ``String.trim`` removes); payloads are never trimmed.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  The pair test avoids a regular expression per row: after
stripping trailing pipes, a pair is a line with exactly one pipe and a
non-empty text after it (the key before it may be empty).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIM = "|"

# The pair rule as a regular expression (Java and DuckDB syntax).  Spark code
# below implements the same rule with plain string functions; tests check
# the two agree.
PAIR_PATTERN = r"\A([^|]*)\|([^|]+)\|*\z"

# Characters removed from both ends of a key: U+0000 through U+0020.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

REJECTED = "rejected"
PAIR = "pair"
FALLBACK = "fallback"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal ill-formed UTF-8 subpart becomes U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_accepted(line: Column) -> Column:
    """Non-null and containing the delimiter (never null itself)."""
    return F.coalesce(line.contains(DELIM), F.lit(False))


def _without_trailing_pipes(line: Column) -> Column:
    return F.rtrim(line, F.lit(DELIM))


def is_pair(line: Column) -> Column:
    """True when the whole line is ``key|payload`` plus optional trailing pipes."""
    core = _without_trailing_pipes(line)
    first = F.substring_index(core, DELIM, 1)
    last = F.substring_index(core, DELIM, -1)
    # Exactly one pipe in ``core`` <=> the text before the first pipe, the pipe
    # and the text after the last pipe make up all of it.
    one_pipe = (F.octet_length(first) + F.lit(1) + F.octet_length(last)) == F.octet_length(core)
    return F.coalesce(core.contains(DELIM) & one_pipe & (F.octet_length(last) > 0), F.lit(False))


def outcome(line: Column) -> Column:
    """``rejected``, ``pair`` or ``fallback``."""
    return (F.when(~is_accepted(line), F.lit(REJECTED))
            .when(is_pair(line), F.lit(PAIR))
            .otherwise(F.lit(FALLBACK)))


def raw_key(line: Column, kind: Column) -> Column:
    """The untrimmed key: the text before the pipe of a pair, or the whole fallback line."""
    return (F.when(kind == PAIR, F.substring_index(line, DELIM, 1))
            .when(kind == FALLBACK, line))


def payload(line: Column, kind: Column) -> Column:
    """The pair's payload, ``''`` for a fallback, null when rejected."""
    return (F.when(kind == PAIR, F.substring_index(_without_trailing_pipes(line), DELIM, -1))
            .when(kind == FALLBACK, F.lit("")))


def trim_key(key: Column) -> Column:
    """Remove U+0000..U+0020 at both ends; inner characters and case are kept."""
    return F.btrim(key, F.lit(TRIM_CHARS))


def upper_full(text: Column) -> Column:
    """Upper case with full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(text)


def is_empty(text: Column) -> Column:
    """An empty payload: null or ``''``."""
    return F.coalesce(text == "", F.lit(True))


def arrival_order(partition: Column, offset: Column) -> Column:
    """Arrival order ``(partition, offset)`` as one exact number.

    Offsets are below 2**63 < 10**19, so ``partition * 10**19 + offset`` orders
    like the pair.  A single decimal keeps ``min_by``/``max_by`` buffers
    mutable, which lets Spark use hash rather than sort aggregation.
    """
    scaled = partition.cast("decimal(38,0)") * F.expr("10000000000000000000BD")
    return (scaled + offset).cast("decimal(38,0)")


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating microseconds."""
    return F.unix_millis(ts)


def split_lines(df, line_col: str = "line"):
    """Add ``outcome``, ``raw_key``, ``key`` and ``payload`` columns for ``line_col``."""
    line = F.col(line_col)
    return (df.withColumn("outcome", outcome(line))
              .withColumn("raw_key", raw_key(line, F.col("outcome")))
              .withColumn("payload", payload(line, F.col("outcome")))
              .withColumn("key", trim_key(F.col("raw_key"))))
