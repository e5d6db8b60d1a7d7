"""Per-key state of the line job, its trace and its event-time timeouts.

State of a key after its records in arrival order:

* the first record sets ``count = 0`` and ``last_modified`` to its own time;
* every later record adds 1;
* an empty payload (first or not) adds 1 more and sets ``last_modified``.

In closed form over a key's records::

    count            = records - 1 + empty
    last_modified_ms = time of the last empty record, else of the first record

Every record registers a timer at ``last_modified + timeout``; a timer reports
``key:count`` only if it still equals the current deadline when it fires.

The closed form is an ordinary aggregation (partial aggregation absorbs hot
keys).  The per-record trace and the replay of timers need running values in
arrival order; they use :func:`tiderow.operators.scan.segmented_scan`, which
spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions.lines import arrival_order, epoch_ms
from tiderow.operators.scan import segmented_scan

TIMEOUT_MS = 60_000

ARRIVAL = ["partition", "offset"]


def _order():
    return arrival_order(F.col("partition"), F.col("offset"))


def key_state(accepted: DataFrame) -> DataFrame:
    """Final state per key: records, empty, count, last_modified_ms.

    ``accepted`` holds one row per distinct accepted record with ``key``,
    ``payload``, ``partition``, ``offset`` and ``timestamp``.
    """
    empty = F.col("payload") == ""
    ms = epoch_ms(F.col("timestamp"))
    state = accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(empty).alias("empty"),
        F.min_by(ms, _order()).alias("_first_ms"),
        F.max_by(ms, F.when(empty, _order())).alias("_last_empty_ms"))
    return state.select(
        "key", "records", "empty",
        (F.col("records") - 1 + F.col("empty")).alias("count"),
        F.coalesce("_last_empty_ms", "_first_ms").alias("last_modified_ms"))


def key_timeouts_drain(state: DataFrame, timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """What each key's timer reports when all input is applied and time then ends."""
    return state.select("key", "count", (F.col("last_modified_ms") + timeout_ms).alias("deadline_ms"))


def key_timeouts_as_of(state: DataFrame, watermark_ms: int,
                       timeout_ms: int = TIMEOUT_MS) -> DataFrame:
    """Keys whose current deadline is at or before ``watermark_ms``."""
    return key_timeouts_drain(state, timeout_ms).where(F.col("deadline_ms") <= watermark_ms)


def key_state_trace(accepted: DataFrame, dedupe: bool = False) -> DataFrame:
    """The key's state just after each record: partition, offset, key, count, last_modified_ms.

    With ``dedupe`` the input may still hold captured copies; they are dropped
    on the way.
    """
    return _running_state(accepted, dedupe).select(
        "partition", "offset", "key", "count", "last_modified_ms")


def _running_state(accepted: DataFrame, dedupe: bool, with_next: bool = False) -> DataFrame:
    # Of the payload only its emptiness matters, so no text is shuffled or stored.
    empty = F.col("_empty")
    ms = epoch_ms(F.col("timestamp"))
    scanned = segmented_scan(
        accepted.select("key", "topic", "partition", "offset", "timestamp", (F.col("payload") == "").alias("_empty")),
        by=["key"], order=ARRIVAL,
        sums={"_n": F.lit(1), "_e": empty.cast("long")},
        lasts={"_last_empty_ms": F.when(empty, ms)},
        firsts={"_first_ms": ms},
        nexts={"_next_ms": ms} if with_next else None,
        dedupe=dedupe)
    return (scanned
            .withColumn("count", F.col("_n") - 1 + F.col("_e"))
            .withColumn("last_modified_ms", F.coalesce("_last_empty_ms", "_first_ms"))
            .withColumn("event_ms", ms))


def key_timeouts_replay(accepted: DataFrame, timeout_ms: int = TIMEOUT_MS, dedupe: bool = False) -> DataFrame:
    """Every report of the key timer if time followed the input record by record.

    After record r, the key's deadline is ``last_modified + timeout``.  The
    timer fires before the key's next record when that record's time exceeds
    both the deadline and r's own time, or at the end when there is none.
    """
    running = _running_state(accepted, dedupe, with_next=True)
    deadline = F.col("last_modified_ms") + timeout_ms
    fires = (F.col("_next_ms").isNull()
             | ((F.col("_next_ms") > deadline) & (F.col("_next_ms") > F.col("event_ms"))))
    return running.where(fires).select("key", "partition", "offset", "count",
                                       deadline.alias("deadline_ms"))
