"""The indexing job as a stream, and daily event counts finalised by watermark.

``index_job``: topic -> drop copies -> parse JSON -> decorate -> append to a
Parquet table partitioned by UTC day.  The file sink commits each micro-batch
in its metadata log, so readers of the table see every event exactly once
across restarts.

``event_type_counts``: events counted per UTC day and type; a day's counts are
emitted once, when the watermark on event time passes the end of the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.operators import events as V
from tiderow.streaming.common import prepare, run
from tiderow.streaming.copies import without_copies


def start_index_job(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                    trigger: str | None = None, dedupe: bool = True):
    """Index a stream of destination records into a day-partitioned table.

    ``dedupe`` drops captured copies and remembers the ranges of offsets seen; a
    live topic gives each record once, so turn it off there."""
    prepare(spark)
    events = V.index_events(without_copies(records) if dedupe else records, dedupe=False)
    return run(events.writeStream.format("parquet").outputMode("append")
               .partitionBy("day").option("path", table), checkpoint, trigger)


def event_type_counts(records: DataFrame, lateness: str = "1 day") -> DataFrame:
    """Streaming per-day, per-type counts, final once the watermark passes the day."""
    events = V.decorate(V.explode_events(records, dedupe=False))
    timed = (events.withWatermark("event_ts", lateness)
             .dropDuplicatesWithinWatermark(["topic", "partition", "offset", "pos"]))
    counts = timed.groupBy(F.window("event_ts", "1 day"), "type").agg(F.count(F.lit(1)).alias("events"))
    return counts.select(F.to_date(F.col("window.start")).alias("day"), "type", "events")


def start_event_type_counts(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                            lateness: str = "1 day", trigger: str | None = None):
    """Append each finalised day's per-type counts to a Parquet folder."""
    prepare(spark)
    return run(event_type_counts(records, lateness).writeStream.format("parquet")
               .outputMode("append").option("path", out), checkpoint, trigger)
