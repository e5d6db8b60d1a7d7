"""Reports over consumer commits, topic captures and the key-state log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiderow.operators import lines as L
from tiderow.operators import offsets as O
from tiderow.operators.sketches import heavy_hitters
from tiderow.plans.common import read_table, table_path
from tiderow.session import apply_conf, run_folder
from tiderow.sources.topics import read_capture

CAPTURES = ["source_records", "destination_records"]

# Keys holding at least this share of accepted records are heavy.
HEAVY_SHARE = 0.01


def _captures(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    apply_conf(spark)
    return [read_capture(spark, table_path(tables_dir, t)) for t in CAPTURES]


def restart_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each consumer group resumes per topic partition."""
    return O.restart_offsets(read_table(spark, tables_dir, "offset_commits"))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at or after each group's restart offset, and the end offset."""
    return O.consumer_lag(read_table(spark, tables_dir, "offset_commits"),
                          _captures(spark, tables_dir))


def offset_reset_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that moved a group backwards."""
    return O.offset_resets(read_table(spark, tables_dir, "offset_commits"))


def capture_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records captured more than once."""
    return O.capture_copies(_captures(spark, tables_dir))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing offsets inside each captured partition."""
    return O.offset_gaps(_captures(spark, tables_dir))


def invalid_utf8_records(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Write ill-formed records to a quarantine folder and return what was written."""
    out = out_dir or run_folder(spark, "invalid_utf8_quarantine")
    O.invalid_utf8(_captures(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stamped earlier than an earlier record of their partition."""
    apply_conf(spark)
    return O.late_records(read_capture(spark, table_path(tables_dir, "source_records")))


def latest_key_state(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the state log and write the compacted table in place of the log's history."""
    out = out_dir or run_folder(spark, "key_state_compacted")
    O.latest_key_state(read_table(spark, tables_dir, "key_state_log")) \
        .write.parquet(f"{out}/state")
    return spark.read.parquet(f"{out}/state")


def heavy_keys_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least 1% of accepted records, from a bounded-memory sketch."""
    apply_conf(spark)
    accepted = L.accepted(read_capture(spark, table_path(tables_dir, "source_records")))
    return heavy_hitters(accepted, "key", HEAVY_SHARE)
