"""What a device had sent last when something happened to it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.operators.lines import accepted_with_copies
from tiderow.operators.scan import segmented_scan
from tiderow.session import checkpoint_root


def with_last_line(events: DataFrame, records: DataFrame) -> DataFrame:
    """``events`` with ``line_partition, line_offset, line_ts, payload`` of the latest
    pair line whose key is the event's ``session``, sent at or before ``event_ts``.

    ``events`` has ``partition, offset, pos, session, event_ts``.  Of lines with
    one time, the one in the larger partition, then at the larger offset, is the
    latest.  Without such a line the four columns are null.

    Lines and events of a key are scanned together in order of time, in ranges,
    so a key with most of the records is spread over many tasks.  Only ids of
    lines take part; the payloads are looked up afterwards.
    """
    checkpoint_root(events.sparkSession)
    events = events.checkpoint()  # parsed once
    lines = accepted_with_copies(records).where(F.col("outcome") == L.PAIR)
    keys = events.select(F.col("session").alias("key")).distinct()
    order = ["at", "is_event", "partition", "offset", "pos"]
    sent = (lines.join(keys, "key", "left_semi")
            .select("key", F.col("timestamp").alias("at"), F.lit(0).alias("is_event"), "partition", "offset",
                    F.lit(0).alias("pos")))
    happened = events.select(F.col("session").alias("key"), F.col("event_ts").alias("at"), F.lit(1).alias("is_event"),
                             "partition", "offset", "pos")
    # Copies of a line are equal, so they don't change which one is the last.
    scanned = segmented_scan(sent.unionByName(happened), by=["key"], order=order,
                             lasts={"line": F.when(F.col("is_event") == 0, F.struct("partition", "offset", "at"))})
    found = scanned.where("is_event = 1").select(
        "partition", "offset", "pos", F.col("line.partition").alias("line_partition"),
        F.col("line.offset").alias("line_offset"), F.col("line.at").alias("line_ts"))
    line_id = ["line_partition", "line_offset"]
    payloads = (lines.select(F.col("partition").alias("line_partition"), F.col("offset").alias("line_offset"), "payload")
                .join(found.select(*line_id).distinct(), line_id, "left_semi").dropDuplicates(line_id))
    return events.join(found, ["partition", "offset", "pos"]).join(payloads, line_id, "left").select(
        *events.columns, *line_id, "line_ts", "payload")
