"""The line job and its keyed state as streams.

``line_job``: topic -> drop copies -> keep lines with a pipe -> split -> upper-
cased payload with the print label.  Each micro-batch writes one folder per
output, named by batch id and overwritten on replay, so a restart after a
failure repeats nothing.  The counters are per-batch rows summed on read,
which makes them durable totals over the whole input.

``line_state_job``: the same records, keyed by trimmed key, aggregated in
update mode (state in the state store, checkpointed); each micro-batch
stores the keys it changed, and readers take each key's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.operators.lines import PRINT_LABEL
from tiderow.sources.topics import RECORD_ID
from tiderow.streaming.common import prepare, run
from tiderow.streaming.copies import without_copies
from tiderow.streaming.upserts import current_rows, write_changes


COUNTERS = "line_counters"


def _decoded(records: DataFrame) -> DataFrame:
    return records.select(*RECORD_ID, "timestamp", L.decode_utf8(F.col("value")).alias("line"))


def start_line_job(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                   label: str = PRINT_LABEL, trigger: str | None = None, dedupe: bool = True):
    """Run the line job on a streaming DataFrame of topic records.

    ``dedupe`` drops captured copies; a live topic gives each record once, so turn
    it off there."""
    prepare(spark)
    classified = L.split_lines(without_copies(_decoded(records)) if dedupe else _decoded(records))
    value = L.upper_full(F.col("payload"))
    rows = classified.select(
        "partition", "offset", "outcome",
        F.when(F.col("outcome") == L.PAIR, value).alias("value"),
        F.when(F.col("outcome") == L.PAIR, F.concat(F.lit(label + "> "), value)).alias("printed"))
    # Per-batch counters in the query's progress (``observedMetrics``), for
    # monitoring; the durable totals are the per-batch rows written below.
    rows = rows.observe(COUNTERS,
                        F.count_if(F.col("outcome") == L.REJECTED).alias("rejected"),
                        F.count_if(F.col("outcome") == L.PAIR).alias("pairs"),
                        F.count_if(F.col("outcome") == L.FALLBACK).alias("fallbacks"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out}/records/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        written = batch.sparkSession.read.parquet(folder)
        (written.where(F.col("outcome") == L.PAIR).select("printed")
         .write.mode("overwrite").text(f"{out}/printed/batch_id={batch_id}"))
        (written.agg(F.count_if(F.col("outcome") == L.REJECTED).alias("rejected"),
                     F.count_if(F.col("outcome") == L.PAIR).alias("pairs"),
                     F.count_if(F.col("outcome") == L.FALLBACK).alias("fallbacks"))
         .write.mode("overwrite").parquet(f"{out}/counters/batch_id={batch_id}"))

    return run(rows.writeStream.foreachBatch(write_batch), checkpoint, trigger)


def line_job_output(spark: SparkSession, out: str) -> DataFrame:
    """The printed output written so far: partition, offset, value, printed."""
    return (spark.read.parquet(f"{out}/records").where(F.col("outcome") == L.PAIR)
            .select("partition", "offset", "value", "printed"))


def line_job_counters(spark: SparkSession, out: str) -> DataFrame:
    """Totals over all micro-batches: rejected, pairs, fallbacks."""
    return spark.read.parquet(f"{out}/counters").agg(
        F.sum("rejected").alias("rejected"), F.sum("pairs").alias("pairs"),
        F.sum("fallbacks").alias("fallbacks"))


def start_line_state_job(spark: SparkSession, records: DataFrame, out: str, checkpoint: str,
                         trigger: str | None = None, dedupe: bool = True):
    """Keep the per-key state of the line job and upsert changed keys per micro-batch.

    ``dedupe`` drops captured copies, which keeps one state entry per accepted record; a
    live topic gives each record once, so turn it off there."""
    prepare(spark)
    # Spark filters the raw values and decodes them for each mention of the line, so this test has only one.
    accepted = L.split_lines(_decoded(records).where(L.is_accepted(F.col("line"))))
    # Copies have the same key, so they can be dropped among the few columns that the state needs.
    accepted = accepted.select(*RECORD_ID, "key", (F.col("payload") == "").alias("is_empty"), L.epoch_ms(F.col("timestamp")).alias("ms"))
    if dedupe:
        accepted = accepted.dropDuplicates(RECORD_ID)
    empty, ms = F.col("is_empty"), F.col("ms")
    order = L.arrival_order(F.col("partition"), F.col("offset"))
    state = accepted.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(empty).alias("empty"),
        F.min_by(ms, order).alias("first_ms"), F.max_by(ms, F.when(empty, order)).alias("last_empty_ms"))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_changes(batch, batch_id, f"{out}/state", ["key"])

    return run(state.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def line_state_table(spark: SparkSession, out: str) -> DataFrame:
    """Current state per key: the row of each key's latest micro-batch."""
    return current_rows(spark, f"{out}/state", ["key"]).select(
        "key", "records", "empty", (F.col("records") - 1 + F.col("empty")).alias("count"),
        F.coalesce("last_empty_ms", "first_ms").alias("last_modified_ms"))
