"""The line job's 60-second key timeout as a live stream with event-time timers.

Per key the processor keeps ``count`` and ``last_modified_ms`` (the line job's
state), registers a timer at ``last_modified + timeout`` after every record,
deletes the timer it supersedes, and when a timer fires emits ``key:count`` if
the timer still equals the current deadline.  Time is the watermark, so rows
later than the watermark delay are dropped before they reach the processor;
that is the price of live timers (the batch replay keeps every row).

Arrival order is ``(partition, offset)``.  Each task folds its records of a key
into one summary before these are exchanged, so a key with most of the records
sends the processor a few rows.  Captured copies of a record are dropped before,
within the watermark delay, so no record is taken for a copy because of its
offset.  A key reports again when records arrive after a report.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import (ExpiredTimerInfo, StatefulProcessor,
                                                      StatefulProcessorHandle, TimerValues)

from tiderow.functions import lines as L
from tiderow.operators.key_state import TIMEOUT_MS
from tiderow.streaming.common import prepare, run

# Ship this module's code to Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Buckets that keys are dealt to.  A stream's checkpoint holds only for the number it began with.
BUCKETS = 1 << 13

OUTPUT_SCHEMA = "key string, count long, deadline_ms long, fired_at_watermark_ms long, value string"


SUMMARY_SCHEMA = ("key string, added long, first_partition int, first_offset long, first_ms long, "
                  "empty_partition int, empty_offset long, empty_ms long")


def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and batch: what its records add to the count, the first of them,
    and the last one with an empty payload (null if there is none)."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by([("partition", "ascending"), ("offset", "ascending")])
        empty = table["is_empty"]
        for name, column in (("p", "partition"), ("o", "offset"), ("ms", "event_ms")):
            table = table.append_column(name, pc.if_else(empty, table[column], pa.scalar(None, table[column].type)))
        table = table.append_column("added", pc.add(pc.cast(empty, pa.int64()), 1))
        found = table.group_by("key", use_threads=False).aggregate(
            [("added", "sum"), *((c, "first") for c in ("partition", "offset", "event_ms")), *((c, "last") for c in ("p", "o", "ms"))])
        columns = ["key", "added_sum", "partition_first", "offset_first", "event_ms_first", "p_last", "o_last", "ms_last"]
        names = [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]
        yield from found.select(columns).rename_columns(names).combine_chunks().to_batches()


class KeyTimeoutProcessor(StatefulProcessor):
    """Count records per key and report ``key:count`` when the key's deadline passes.

    Keys are handled in buckets.  A bucket has one value state with the count,
    last-modified time and deadline of each of its keys, and one timer at their
    earliest deadline, so calls to the state store don't grow with the keys.
    """

    STATE_SCHEMA = "keys array<string>, counts array<bigint>, modified array<bigint>, deadlines array<bigint>"

    def __init__(self, timeout_ms: int = TIMEOUT_MS):
        self.timeout_ms = timeout_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", self.STATE_SCHEMA)

    def known(self) -> dict[str, tuple]:
        """``(count, last_modified_ms, deadline_ms)`` by key; a key that has reported has no deadline."""
        return {key: values for key, *values in zip(*(self.state.get() or ()))}

    def remember(self, keys: dict[str, tuple]) -> None:
        self.state.update((list(keys), *(list(column) for column in zip(*keys.values()))))

    @staticmethod
    def earliest(keys: dict[str, tuple]) -> int | None:
        return min((deadline for _, _, deadline in keys.values() if deadline is not None), default=None)

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[Row]:
        # One pass in any order: only a key's first record and last empty payload matter.
        new: dict[str, tuple] = {}
        for r in rows:
            at, empty = (r.first_partition, r.first_offset, r.first_ms), (r.empty_partition, r.empty_offset, r.empty_ms)
            added, first, last_empty = new.get(r.key, (0, at, None))
            if r.empty_ms is not None and (last_empty is None or empty > last_empty):
                last_empty = empty
            new[r.key] = (added + r.added, min(first, at), last_empty)
        if not new:
            return iter([])
        keys = self.known()
        before = self.earliest(keys)
        for name, (added, first, last_empty) in new.items():
            # The very first record of a key starts the count at zero.
            count, last_ms, _ = keys.get(name, (-1, first[2], None))
            if last_empty is not None:
                last_ms = last_empty[2]
            keys[name] = (count + added, last_ms, last_ms + self.timeout_ms)
        after = self.earliest(keys)
        if after != before:
            if before is not None:
                self.handle.deleteTimer(before)
            self.handle.registerTimer(after)
        self.remember(keys)
        return iter([])

    def handleExpiredTimer(self, key, timerValues: TimerValues,
                           expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        passed, keys, fired = max(watermark, expiredTimerInfo.getExpiryTimeInMs()), self.known(), []
        for name, (count, last_ms, deadline) in keys.items():
            if deadline is not None and deadline <= passed:
                fired.append(Row(key=name, count=count, deadline_ms=deadline, fired_at_watermark_ms=watermark, value=f"{name}:{count}"))
                # Without a deadline, the key's next record sets one anew.
                keys[name] = (count, last_ms, None)
        if fired:
            self.remember(keys)
            if (following := self.earliest(keys)) is not None:
                self.handle.registerTimer(following)
        return iter(fired)

    def close(self) -> None:
        pass


def key_timeout_stream(records: DataFrame, watermark_delay: str = "10 minutes",
                       timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Streaming DataFrame of fired timeouts for a stream of topic records."""
    once = (records.withWatermark("timestamp", watermark_delay)
            .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    decoded = once.select("partition", "offset", "timestamp", L.decode_utf8(F.col("value")).alias("line"))
    accepted = L.split_lines(decoded).where(F.col("outcome") != L.REJECTED)
    keyed = accepted.select("key", "partition", "offset", (F.col("payload") == "").alias("is_empty"),
                            L.epoch_ms(F.col("timestamp")).alias("event_ms"))
    bucket = F.pmod(F.xxhash64("key"), F.lit(BUCKETS)).alias("bucket")
    return keyed.mapInArrow(summarise, SUMMARY_SCHEMA).select("*", bucket).groupBy("bucket").transformWithState(
        statefulProcessor=KeyTimeoutProcessor(timeout_ms), outputStructType=OUTPUT_SCHEMA,
        outputMode="Append", timeMode="EventTime")


def start_key_timeouts(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                       watermark_delay: str = "10 minutes", timeout_ms: int = TIMEOUT_MS,
                       trigger: str | None = None):
    """Append fired timeouts to a Parquet folder (exactly-once file sink)."""
    prepare(spark)
    fired = key_timeout_stream(records, watermark_delay, timeout_ms)
    return run(fired.writeStream.format("parquet").outputMode("append").option("path", out),
               checkpoint, trigger)
