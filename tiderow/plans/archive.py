"""Reports and maintenance jobs over the event archive (the daily indices)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.operators import archive as A
from tiderow.plans.common import read_table, utc
from tiderow.session import run_folder, small_tasks

ARCHIVE = "metric_archive"

RANGE_SCAN = ("2026-03-03 00:00:00", "2026-03-05 12:00:00")
DASHBOARD_RANGE = ("2026-03-02 00:00:00", "2026-03-08 23:59:59.999999")
ROLLUP_FIELD = "buffer_ms"
EXTRACT_FIELD = "bitrate_kbps"
KEEP_DAYS = 7


def _archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ARCHIVE)


def archive_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events stored more than once, whether their copies agree, and on how many days."""
    return A.duplicates(_archive(spark, tables_dir))


def archive_compact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each event once, rewriting only the days that hold copies.

    The rewritten days are written, partitioned by day, to ``<out_dir>/days``;
    the returned table is the untouched days of the archive plus the rewritten
    ones.
    """
    out = out_dir or run_folder(spark, "archive_compact")
    archive = _archive(spark, tables_dir)
    with small_tasks(spark, archive.count()):
        A.days_with_copies(archive).write.parquet(f"{out}/touched")
        touched = F.broadcast(spark.read.schema("day date").parquet(f"{out}/touched"))  # the calendar bounds it
        rewritten = A.one_copy_per_event(archive.join(touched, "day", "left_semi"))
        rewritten.write.partitionBy("day").parquet(f"{out}/days")
    kept = archive.join(touched, "day", "left_anti").select(*A.ARCHIVE_COLUMNS)
    # Without copies nothing was written, so the schema can't come from the files.
    return kept.unionByName(spark.read.schema(kept.schema).parquet(f"{out}/days").select(*A.ARCHIVE_COLUMNS))


def archive_retention(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decide which days the seven-day retention keeps, and list the partitions to drop.

    ``<out>/to_drop`` names the folders of the days that are not kept, for the table's
    owner to delete; the library never deletes data that it did not write.  Kept days
    are neither read nor copied.
    """
    out = out_dir or run_folder(spark, "archive_retention")
    archive = _archive(spark, tables_dir)
    report = A.retention(archive, KEEP_DAYS)
    report.write.parquet(f"{out}/report")
    report = spark.read.schema(report.schema).parquet(f"{out}/report")
    report.where("not kept").select(F.format_string("day=%s", F.col("day").cast("string")).alias("folder")).write.parquet(f"{out}/to_drop")
    return report


def archive_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rows failing an index rule to a quarantine folder and return them."""
    out = out_dir or run_folder(spark, "archive_quarantine")
    A.validation(_archive(spark, tables_dir)).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def index_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per daily index and type, as stored (the basic dashboard reading)."""
    return A.daily_counts(_archive(spark, tables_dir))


def daily_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived rows in an inclusive time range, reading only the days it covers."""
    start, end = (utc(t) for t in RANGE_SCAN)
    return A.in_range(_archive(spark, tables_dir), start, end)


def event_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per UTC hour and type in the dashboard range."""
    start, end = (utc(t) for t in DASHBOARD_RANGE)
    return A.hourly_histogram(_archive(spark, tables_dir), start, end)


def parse_failure_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: events, JSON failures, timestamp failures and untagged rows."""
    return A.parse_failures_daily(_archive(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and tag, the events carrying it."""
    return A.tag_counts(_archive(spark, tables_dir))


def doc_field_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``bitrate_kbps`` field of every stored row as a 64-bit integer, or null."""
    return A.field_as_long(_archive(spark, tables_dir), EXTRACT_FIELD)


def metric_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly count, average, minimum and maximum of ``buffer_ms`` per type in the range."""
    start, end = (utc(t) for t in DASHBOARD_RANGE)
    return A.hourly_rollup(_archive(spark, tables_dir), ROLLUP_FIELD, start, end)


def metric_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approximate median, 95th and 99th percentile of ``buffer_ms``."""
    return A.daily_percentiles(_archive(spark, tables_dir), ROLLUP_FIELD)
