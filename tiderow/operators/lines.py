"""Line validation, splitting and the reports built on it.

Input to every function here is a topic capture (envelope columns).  Each
function drops captured copies itself, after projecting to the few columns it
needs, so the de-duplication shuffle stays narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.sources.topics import RECORD_ID, distinct_records

PRINT_LABEL = "Print Sink"

OUTCOME_COLUMNS = ["partition", "offset", "outcome", "line", "raw_key", "key", "payload"]


def classify(records: DataFrame, *, keep: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records with ``line``, ``outcome``, ``raw_key``, ``key``, ``payload``.

    Only the record id, ``timestamp`` and the columns in ``keep`` survive, so the
    shuffle that drops copies carries the decoded line and little else.
    """
    decoded = records.select(*RECORD_ID, "timestamp", *keep,
                             L.decode_utf8(F.col("value")).alias("line"))
    return L.split_lines(distinct_records(decoded))


def line_outcomes(records: DataFrame) -> DataFrame:
    """One row per record: its outcome, raw key, trimmed key and payload."""
    return classify(records).select(*OUTCOME_COLUMNS)


def _outcome_code(records: DataFrame) -> DataFrame:
    """Distinct records reduced to id, timestamp and outcome (nothing else shuffles)."""
    line = L.decode_utf8(F.col("value"))
    slim = records.select(*RECORD_ID, "timestamp", L.outcome(line).alias("outcome"))
    return distinct_records(slim)


def _tallies():
    return [F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("outcome") == L.REJECTED).alias("rejected"),
            F.count_if(F.col("outcome") == L.PAIR).alias("pairs"),
            F.count_if(F.col("outcome") == L.FALLBACK).alias("fallbacks")]


def line_counters(records: DataFrame) -> DataFrame:
    """One row: distinct records, rejected, pairs and fallbacks."""
    return _outcome_code(records).agg(*_tallies())


def line_outcomes_daily(records: DataFrame) -> DataFrame:
    """Per UTC day of the record timestamp: records, rejected, pairs, fallbacks."""
    return (_outcome_code(records)
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(*_tallies()))


ACCEPTED_COLUMNS = ["topic", "partition", "offset", "timestamp", "outcome", "key", "payload"]


def accepted(records: DataFrame) -> DataFrame:
    """Distinct pair and fallback records with key, payload, order and time columns."""
    return classify(records).where(F.col("outcome") != L.REJECTED).select(*ACCEPTED_COLUMNS)


def accepted_with_copies(records: DataFrame) -> DataFrame:
    """Pair and fallback records as captured, copies included.

    For operators that drop copies on their way (see
    :func:`tiderow.operators.scan.segmented_scan`), saving a separate one.
    """
    decoded = records.select(*RECORD_ID, "timestamp", L.decode_utf8(F.col("value")).alias("line"))
    return (L.split_lines(decoded).where(F.col("outcome") != L.REJECTED)
            .select(*ACCEPTED_COLUMNS))


def main_output(records: DataFrame, label: str = PRINT_LABEL) -> DataFrame:
    """The job's printed output: one row per pair with the upper-cased payload."""
    pairs = classify(records).where(F.col("outcome") == L.PAIR)
    value = L.upper_full(F.col("payload"))
    return pairs.select("partition", "offset", value.alias("value"),
                        F.concat(F.lit(label + "> "), value).alias("printed"))


def main_output_counts(records: DataFrame) -> DataFrame:
    """How often each upper-cased payload was emitted."""
    return (main_output(records).groupBy("value")
            .agg(F.count(F.lit(1)).alias("emitted")))


def key_activity_daily(records: DataFrame) -> DataFrame:
    """Per key and UTC day: records and empty-payload records."""
    return (accepted(records)
            .groupBy("key", F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("payload") == "").alias("empty")))


def key_case_variants(records: DataFrame) -> DataFrame:
    """Keys that differ only in letter case: per lower-cased fold, variants and records."""
    per_key = accepted(records).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    return (per_key.groupBy(F.lower("key").alias("fold"))
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("records").alias("records"))
            .where(F.col("variants") >= 2))


def key_volume_top(records: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` keys by accepted records, with their share of all accepted records."""
    per_key = accepted(records).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    total = per_key.agg(F.sum("records")).scalar()
    ranked = per_key.orderBy(F.col("records").desc(), F.col("key").asc()).limit(top)
    # ``limit`` after ``orderBy`` plans as a distributed top-k; the rank is
    # assigned over those ``top`` rows only.
    return ranked.select(
        F.row_number().over(Window.orderBy(F.col("records").desc(), F.col("key").asc())).alias("rank"),
        "key", "records", (F.col("records") / total).alias("share"))


def distinct_keys_daily_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per UTC day (HyperLogLog++, relative error ``rsd``).

    Copies of a record carry the same key and day, so they cannot change a
    distinct count: the sketch reads the capture as it is, with no shuffle
    to drop them, and merges partial sketches per day.
    """
    return (accepted_with_copies(records)
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys_est")))


def key_state_growth_daily(records: DataFrame) -> DataFrame:
    """Per UTC day: keys whose first record (in arrival order) falls on it, the
    fallback keys among them, and all keys so far.

    Every key stays in the job's state for good, so this is the daily growth
    of state.  One partially aggregated pass per key, then one row per day;
    the running total is a window over days, which the calendar bounds.
    """
    order = L.arrival_order(F.col("partition"), F.col("offset"))
    firsts = (accepted(records).groupBy("key")
              .agg(F.min_by(F.to_date("timestamp"), order).alias("day"),
                   F.max(F.col("outcome") == L.FALLBACK).alias("fallback")))
    per_day = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("new_keys"),
                                        F.count_if("fallback").alias("new_fallback_keys"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_keys", "new_fallback_keys",
                          F.sum("new_keys").over(so_far).alias("total_keys"))
