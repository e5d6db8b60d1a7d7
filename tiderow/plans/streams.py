"""The streaming jobs run over a folder of capture tables.

Each run reads the capture from its first file (the topic's earliest offset),
processes everything available, stops, and returns what it wrote.  Running it
again with the same ``out_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiderow.operators import events as V
from tiderow.session import run_folder
from tiderow.sources.topics import read_capture, read_capture_stream
from tiderow.streaming import dead_letters as SD
from tiderow.streaming import index as SI
from tiderow.streaming import lines as SL
from tiderow.streaming import timeouts as ST

# A stream reads folders or patterns; these match a table kept as one file or as a folder.
SOURCE_FILE = "source_records.parque[t]"
DESTINATION_FILE = "destination_records.parque[t]"


def line_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The line job as a stream: printed output per pair record."""
    out = out_dir or run_folder(spark, "line_job")
    records = read_capture_stream(spark, f"{tables_dir}/{SOURCE_FILE}")
    SL.start_line_job(spark, records, f"{out}/output", f"{out}/checkpoint")
    return SL.line_job_output(spark, f"{out}/output")


def line_state_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The per-key state kept by a stream and upserted by key."""
    out = out_dir or run_folder(spark, "line_state_job")
    records = read_capture_stream(spark, f"{tables_dir}/{SOURCE_FILE}")
    SL.start_line_state_job(spark, records, f"{out}/output", f"{out}/checkpoint")
    return SL.line_state_table(spark, f"{out}/output")


def index_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The indexing job as a stream into a day-partitioned table."""
    out = out_dir or run_folder(spark, "index_job")
    records = read_capture_stream(spark, f"{tables_dir}/{DESTINATION_FILE}")
    SI.start_index_job(spark, records, f"{out}/table", f"{out}/checkpoint")
    # Without events there are no files to take a schema from.
    return spark.read.schema(V.index_events(read_capture(spark, f"{tables_dir}/{DESTINATION_FILE}")).schema).parquet(f"{out}/table").select(
        "partition", "offset", "pos", "event_ts", "doc", "message", "type", "tags", "index_name", "day")


def dead_letter_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records that neither the line job nor the indexing job can use, as records of
    topic ``missing`` with their origin and the reason."""
    out = out_dir or run_folder(spark, "dead_letter_job")
    lines = read_capture_stream(spark, f"{tables_dir}/{SOURCE_FILE}")
    events = read_capture_stream(spark, f"{tables_dir}/{DESTINATION_FILE}")
    SD.start_dead_letter_job(spark, lines, events, f"{out}/checkpoint", out=f"{out}/missing")
    return spark.read.parquet(f"{out}/missing")


def key_timeouts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live key timeouts fired by the watermark."""
    out = out_dir or run_folder(spark, "key_timeouts_stream")
    records = read_capture_stream(spark, f"{tables_dir}/{SOURCE_FILE}")
    ST.start_key_timeouts(spark, records, f"{out}/fired", f"{out}/checkpoint")
    return spark.read.schema(ST.OUTPUT_SCHEMA).parquet(f"{out}/fired")


def event_type_counts_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily per-type event counts, each day final once the watermark passes it."""
    out = out_dir or run_folder(spark, "event_type_counts_stream")
    records = read_capture_stream(spark, f"{tables_dir}/{DESTINATION_FILE}")
    SI.start_event_type_counts(spark, records, f"{out}/counts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/counts")
