"""Reports and maintenance over the day-partitioned event archive.

The archive has one row per stored event: ``partition, seq, pos`` identify the
event (topic partition, offset, index in a top-level array), ``day`` is the
UTC day of ``event_ts`` and the daily index the event was written to.  The
index merges nothing, so re-delivered events are stored again.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.functions.events import (DECORATION_TAGS, JSON_FAILURE_TAG, TIMESTAMP_FAILURE_TAG,
                                      as_double, as_integral_long, field, one_object)

INDEX_PREFIX = "video-metrics-"
DAY_FORMAT = "yyyy.MM.dd"

EVENT_ID = ["partition", "seq", "pos"]
ARCHIVE_COLUMNS = ["partition", "seq", "pos", "event_ts", "doc", "message", "type", "tags",
                   "index_name", "day"]


def index_name(day: Column, prefix: str = INDEX_PREFIX) -> Column:
    """The daily index name for a day, e.g. ``video-metrics-2026.03.01``."""
    return F.concat(F.lit(prefix), F.date_format(day, DAY_FORMAT))


def repeated_ids(archive: DataFrame) -> DataFrame:
    """Ids of the events stored more than once.  Only ids are read and shuffled."""
    return archive.groupBy(*EVENT_ID).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*EVENT_ID)


def duplicates(archive: DataFrame) -> DataFrame:
    """Events stored more than once: copies, whether all copies agree, and their days.

    Whole rows are compared only for repeated ids, in three partially aggregated
    steps (distinct contents, per day, per event) instead of collecting copies:
    a hot event never lands whole in one task.
    """
    content = F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS if c not in EVENT_ID])
    copies = archive.join(repeated_ids(archive), EVENT_ID, "left_semi")
    variants = copies.groupBy(*EVENT_ID, "day", content.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_day = variants.groupBy(*EVENT_ID, "day").agg(F.sum("_n").alias("_n"),
                                                     F.count(F.lit(1)).alias("_variants"))
    per_event = per_day.groupBy(*EVENT_ID).agg(F.sum("_n").alias("copies"),
                                               F.sum("_variants").alias("_variants"),
                                               F.count(F.lit(1)).alias("days"))
    return (per_event
            .select(*EVENT_ID, "copies", (F.col("_variants") == 1).alias("identical"), "days"))


def days_with_copies(archive: DataFrame) -> DataFrame:
    """Days holding at least one stored copy of an event stored more than once."""
    return archive.join(repeated_ids(archive), EVENT_ID, "left_semi").select("day").distinct()


def one_copy_per_event(rows: DataFrame) -> DataFrame:
    """Keep one whole stored row per event (all columns from the same copy).

    Rows without copies pass through; only the others are grouped.
    """
    content = F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS if c not in EVENT_ID])
    repeated = repeated_ids(rows)
    chosen = (rows.join(repeated, EVENT_ID, "left_semi").groupBy(*EVENT_ID).agg(F.min(content).alias("_row"))
              .select(*EVENT_ID, "_row.*").select(*ARCHIVE_COLUMNS))
    return rows.join(repeated, EVENT_ID, "left_anti").select(*ARCHIVE_COLUMNS).unionByName(chosen)


def retention(archive: DataFrame, keep_days: int = 7) -> DataFrame:
    """Per stored day: events and whether the day is among the newest ``keep_days`` days."""
    per_day = archive.groupBy("day").agg(F.count(F.lit(1)).alias("events"))
    latest = per_day.agg(F.max("day")).scalar()
    return per_day.select("day", "events", (F.col("day") > F.date_sub(latest, keep_days)).alias("kept"))


def validation(archive: DataFrame) -> DataFrame:
    """Stored rows failing a rule: day vs event time, index name vs day, tags, body."""
    size = F.size("tags")
    checks = archive.select(
        *EVENT_ID, "day",
        F.coalesce(F.col("day") == F.to_date("event_ts"), F.lit(False)).alias("day_ok"),
        F.coalesce(F.col("index_name") == index_name(F.col("day")), F.lit(False)).alias("name_ok"),
        F.coalesce(F.col("tags").isNotNull() & (size >= 2)
                   & (F.element_at("tags", -2) == DECORATION_TAGS[0])
                   & (F.element_at("tags", -1) == DECORATION_TAGS[1]), F.lit(False)).alias("tags_ok"),
        (F.col("doc").isNull() != F.col("message").isNull()).alias("body_ok"))
    return checks.where(~(F.col("day_ok") & F.col("name_ok") & F.col("tags_ok") & F.col("body_ok")))


def daily_counts(archive: DataFrame) -> DataFrame:
    """Events per day, index name and type, as stored."""
    return archive.groupBy("day", "index_name", "type").agg(F.count(F.lit(1)).alias("events"))


def in_range(archive: DataFrame, start, end) -> DataFrame:
    """Rows whose day lies between the UTC dates of ``start`` and ``end`` and whose
    event time lies in ``[start, end]``.

    The ``day`` predicate prunes day partitions of a partitioned table (and row
    groups of a flat one); the time predicate alone would prune nothing.
    """
    start_day, end_day = _utc_date(start), _utc_date(end)
    return archive.where(F.col("day").between(F.lit(start_day), F.lit(end_day))
                         & F.col("event_ts").between(F.lit(start), F.lit(end)))


def _utc_date(ts: datetime) -> date:
    return ts.date() if ts.tzinfo is None else ts.astimezone(timezone.utc).date()


def hourly_histogram(archive: DataFrame, start, end) -> DataFrame:
    """Events per UTC hour and type within the range."""
    return (in_range(archive, start, end)
            .groupBy(F.date_trunc("hour", "event_ts").alias("bucket"), "type")
            .agg(F.count(F.lit(1)).alias("events")))


def parse_failures_daily(archive: DataFrame) -> DataFrame:
    """Per day: events, JSON failures, timestamp failures and rows without tags."""
    return archive.groupBy("day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.array_contains("tags", JSON_FAILURE_TAG)).alias("json_failures"),
        F.count_if(F.array_contains("tags", TIMESTAMP_FAILURE_TAG)).alias("timestamp_failures"),
        F.count_if(F.col("tags").isNull()).alias("untagged"))


def tag_counts(archive: DataFrame) -> DataFrame:
    """Per day and tag, the events carrying the tag (a repeated tag counts once)."""
    tags = archive.select("day", F.explode(F.array_distinct("tags")).alias("tag"))
    return (tags.where(F.col("tag").isNotNull())
            .groupBy("day", "tag").agg(F.count(F.lit(1)).alias("events")))


def _with_field(archive: DataFrame, name: str) -> DataFrame:
    """Add ``_field``, a top-level field of ``doc`` as a variant (null unless doc is
    one JSON object).  Expanding a list of one keeps the planner from copying the
    parse into every expression that uses the field."""
    return (archive.withColumn("_body", F.explode(F.array(one_object(F.col("doc")))))
            .withColumn("_field", field(F.col("_body"), name)).drop("_body"))


def field_as_long(archive: DataFrame, name: str) -> DataFrame:
    """Every stored row with ``value``: the field as a 64-bit integer when it is an
    integral JSON number in range, else null."""
    return _with_field(archive, name).select(*EVENT_ID, "day", as_integral_long(F.col("_field")).alias("value"))


def field_values(archive: DataFrame, name: str) -> DataFrame:
    """Stored rows whose doc has the field as a JSON number, with ``value`` as a double."""
    return (_with_field(archive, name).withColumn("value", as_double(F.col("_field"))).drop("_field")
            .where(F.col("value").isNotNull()))


def hourly_rollup(archive: DataFrame, name: str, start, end) -> DataFrame:
    """Per UTC hour and type in the range: n, average, minimum and maximum of the field."""
    values = field_values(in_range(archive, start, end), name)
    return (values.groupBy(F.date_trunc("hour", "event_ts").alias("bucket"), "type")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("avg_value"),
                 F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def daily_percentiles(archive: DataFrame, name: str, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact count and approximate p50, p95, p99 of the field.

    ``percentile_approx`` returns values from the data with rank error at most
    ``n / accuracy``; its sketch merges partially, so a hot day is not one task.
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (field_values(archive, name).groupBy("day")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))
