"""Reports over the source topic capture: outcomes, counters, keys and state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.operators import key_state as K
from tiderow.operators import lines as L
from tiderow.operators import line_faults, rates
from tiderow.plans.common import table_path, utc_ms
from tiderow.session import apply_conf, run_folder
from tiderow.sources.topics import read_capture

SOURCE = "source_records"

# Event-time watermark at which idle keys are reported by ``key_timeouts_as_of``.
AS_OF_WATERMARK = "2026-03-10 00:00:00"


def _source(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_conf(spark)
    return read_capture(spark, table_path(tables_dir, SOURCE))


def line_outcomes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Classify every record; the rejected ones land in a quarantine folder.

    The outcome table is written once, partitioned by outcome, so
    ``<out>/outcomes/outcome=rejected`` is the quarantine folder and the returned
    DataFrame reads the written table (no recomputation, lineage cut).
    """
    out = out_dir or run_folder(spark, "line_outcomes")
    outcomes = L.line_outcomes(_source(spark, tables_dir))
    outcomes.write.partitionBy("outcome").parquet(f"{out}/outcomes")
    return spark.read.parquet(f"{out}/outcomes").select(*L.OUTCOME_COLUMNS)


def line_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records, rejected lines, pairs and fallbacks over the whole capture."""
    return L.line_counters(_source(spark, tables_dir))


def line_outcomes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, rejected, pairs and fallbacks per UTC day of record time."""
    return L.line_outcomes_daily(_source(spark, tables_dir))


def main_output_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each upper-cased payload was printed."""
    return L.main_output_counts(_source(spark, tables_dir))


def key_activity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and empty-payload records per key and UTC day."""
    return L.key_activity_daily(_source(spark, tables_dir))


def key_case_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that differ only in letter case, per lower-cased fold."""
    return L.key_case_variants(_source(spark, tables_dir))


def key_volume_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 keys with the most accepted records, with their share."""
    return L.key_volume_top(_source(spark, tables_dir))


def distinct_keys_daily_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct keys per UTC day."""
    return L.distinct_keys_daily_approx(_source(spark, tables_dir))


def key_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final per-key state: key, records, empty, count, last_modified_ms."""
    return K.key_state(L.accepted(_source(spark, tables_dir)))


def key_timeouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, what its timer reports once all input is applied (drain)."""
    return K.key_timeouts_drain(key_state(spark, tables_dir))


def key_timeouts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose current deadline has passed by the watermark."""
    return K.key_timeouts_as_of(key_state(spark, tables_dir), utc_ms(AS_OF_WATERMARK))


def fallback_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every fallback key (fallback keys contain '|', pair keys never do)."""
    fallbacks = L.accepted(_source(spark, tables_dir)).where(F.col("outcome") == "fallback")
    return K.key_state(fallbacks).select("key", "records", "count", "last_modified_ms")


def key_state_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key state after every accepted record."""
    return K.key_state_trace(L.accepted_with_copies(_source(spark, tables_dir)), dedupe=True)


def key_timeouts_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every timer report if time followed the input record by record."""
    return K.key_timeouts_replay(L.accepted_with_copies(_source(spark, tables_dir)), dedupe=True)


def main_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line job's printed output in batch: partition, offset, value, printed."""
    return L.main_output(_source(spark, tables_dir))


def key_state_growth_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys first seen per UTC day and the running total of state keys."""
    return L.key_state_growth_daily(_source(spark, tables_dir))


def malformed_line_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines grouped by the words they share, to see the few mistakes behind them."""
    return line_faults.malformed_templates(_source(spark, tables_dir))


def mistyped_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of line keys one typing error apart, each of which splits a device's state."""
    return line_faults.mistyped_keys(_source(spark, tables_dir))


def device_rate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When a device began to send clearly more or fewer lines."""
    return rates.rate_changes(_source(spark, tables_dir))
