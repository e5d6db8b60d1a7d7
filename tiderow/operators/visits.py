"""Viewing visits and what leads to errors, from player events."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import events as J
from tiderow.operators.events import explode_events
from tiderow.operators.scan import ranges_for, segmented_scan
from tiderow.session import run_folder

#: Events of a run-up that one step puts together.
STEP = 1000


def session_events(records: DataFrame) -> DataFrame:
    """Events with a string ``session``, their time, and the fields that reports use."""
    events = explode_events(records).where(~F.col("json_failed"))
    body = F.col("body")
    event_ts, _ = J.event_time(body, F.col("timestamp"))
    return events.select(
        "partition", "offset", "pos", J.string_field(body, "session").alias("session"), event_ts.alias("event_ts"),
        J.own_type(body).alias("type"), J.string_field(body, "error_code").isNotNull().alias("is_error"),
        J.as_double(J.field(body, "buffer_ms")).alias("buffer_ms"),
        J.as_double(J.field(body, "bitrate_kbps")).alias("bitrate_kbps")).where("session is not null")


def visits(records: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """One row per visit: a session's events without a pause of ``gap`` or more."""
    # Tasks merge the events of a visit before these are exchanged, so a busy session stays small.
    records.sparkSession.conf.set("spark.sql.sessionWindow.merge.sessions.in.local.partition", "true")
    # Spark's window goes on after a pause of just its gap, so that is the least step shorter.
    visit = F.session_window("event_ts", f"{gap} -1 microseconds").alias("visit")
    return (session_events(records).groupBy("session", visit)
            .agg(F.max("event_ts").alias("end_ts"), F.count("*").alias("events"), F.count_if("is_error").alias("errors"),
                 F.sum("buffer_ms").alias("buffer_ms"), F.avg("bitrate_kbps").alias("bitrate_kbps"))
            .select("session", F.col("visit.start").alias("start_ts"), "end_ts", "events", "errors", "buffer_ms", "bitrate_kbps"))


def patterns_held(parts: Iterable[list[list[str]]], longest: int) -> set[tuple[str, ...]]:
    """Patterns that a sequence holds, from those that its consecutive parts hold."""
    held: list[set[tuple[str, ...]]] = [{()}, *(set() for _ in range(longest))]
    for part in parts:
        own: dict[int, list[tuple[str, ...]]] = {}
        for pattern in part:
            own.setdefault(len(pattern), []).append(tuple(pattern))
        for length in range(longest, 0, -1):  # so that shorter ones are still those of the parts before
            for n, endings in own.items():
                if n <= length:
                    held[length].update(p + q for p in held[length - n] for q in endings)
    return set().union(*held[1:])


def error_run_ups(records: DataFrame, least_percent: float = 5.0, longest: int = 4) -> DataFrame:
    """``pattern, run_ups``: sequences of event types that often come before an error.

    A run-up is the events of a session before an error and after the previous one.
    It holds a pattern of up to ``longest`` types if these occur in it in that order,
    with or without others between.  Patterns held by at least ``least_percent`` of all
    run-ups, empty ones included, are returned.

    Types that are too rare by themselves leave first.  What a run-up holds follows from
    what its parts hold, so a long one is put together step by step, over many tasks.
    """
    spark = records.sparkSession
    events = session_events(records).select("session", "event_ts", "partition", "offset", "pos", "type", "is_error")
    numbered = segmented_scan(events, by=["session"], order=["event_ts", "partition", "offset", "pos"],
                              sums={"place": F.lit(1), "run_up": F.col("is_error").cast("long")}, exclusive=True,
                              ranges=ranges_for(records))
    folder = run_folder(spark, "error_run_ups")
    numbered.select("session", "run_up", "place", "type", "is_error").write.parquet(folder)
    numbered = spark.read.schema("session string, run_up bigint, place bigint, type string, is_error boolean").parquet(folder)
    # Each error ends the run-up of its number; events after the last one are in none.
    ends = numbered.where("is_error").groupBy("session").agg(F.count("*").alias("errors"))
    total = ends.agg(F.sum("errors")).first()[0] or 0
    before = numbered.where("not is_error").join(ends, "session").where("run_up < errors")
    often = (before.select("session", "run_up", "type").distinct().groupBy("type").agg(F.count("*").alias("n"))
             .where(F.col("n") * 100 >= least_percent * total).select("type"))
    parts = before.join(often, "type").select("session", "run_up", "place", F.array(F.array("type")).alias("held"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(patterns_held(parts, longest)) for parts in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(held, pa.list_(pa.list_(pa.string())))],
                                             names=["session", "run_up", "place", "held"])

    # A given number of partitions isn't reduced for being small: the work is in Python, not in the rows.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    longest_session = numbered.agg(F.max("place")).first()[0] or 0
    while True:
        ordered = F.array_sort(F.collect_list(F.struct("place", "held")))
        parts = (parts.repartition(tasks, "session", "run_up").groupBy("session", "run_up", F.floor(F.col("place") / STEP).alias("place")).agg(F.transform(ordered, lambda p: p["held"]).alias("parts"))
                 .mapInArrow(put_together, "session string, run_up bigint, place bigint, held array<array<string>>"))
        longest_session //= STEP
        if not longest_session:
            break
    return (parts.select(F.explode("held").alias("pattern")).groupBy("pattern").agg(F.count("*").alias("run_ups"))
            .where(F.col("run_ups") * 100 >= least_percent * total))
