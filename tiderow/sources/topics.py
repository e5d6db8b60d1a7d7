"""Topic records in the envelope layout of Spark's Kafka source.

A *capture* is a Parquet table of topic records with the columns
``key, value, topic, partition, offset, timestamp, timestampType``.  Captures
may hold the same record more than once (same topic, partition and offset);
every job counts a record once, so :func:`distinct_records` drops such copies.

The same transformations accept a live Kafka stream from
:func:`read_kafka_stream`; the connector jar must then be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiderow.functions.lines import decode_utf8

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

RECORD_ID = ["topic", "partition", "offset"]


def read_capture(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a topic capture."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def read_capture_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a folder of capture files, oldest files first.

    Stands in for a topic read from the earliest offset: every file present
    or added later is processed once, and the checkpoint remembers which.
    ``path`` is a folder or a pattern of files and folders.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, brokers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      options: dict[str, str] | None = None) -> DataFrame:
    """Live topic read with the Kafka connector, from the earliest offset by default.

    ``options`` are passed on, such as ``kafka.security.protocol``.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if options:
        reader = reader.options(**options)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[F.col(f.name) for f in ENVELOPE_SCHEMA.fields])


def kafka_rows(records: DataFrame) -> DataFrame:
    """Rows for Spark's Kafka sink: topic, key and value; other columns but the
    timestamp become headers, as text."""
    others = [c for c in records.columns if c not in ("topic", "key", "value", "timestamp")]
    headers = F.array(*[F.struct(F.lit(c).alias("key"), F.col(c).cast("string").cast("binary").alias("value")) for c in others])
    return records.select("topic", "key", "value", *([headers.alias("headers")] if others else []))


def write_kafka(records: DataFrame, brokers: str, options: dict[str, str] | None = None) -> None:
    """Write records to the topics they name, with the caller's client ``options``."""
    kafka_rows(records).write.format("kafka").option("kafka.bootstrap.servers", brokers).options(**options or {}).save()


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a record are equal, so which copy survives does not matter.
    The shuffle is keyed by the record id alone.  Project to the columns a job
    needs *before* calling this, so the shuffle carries only those.  (Grouping
    by whole rows with ``distinct`` plans a hash aggregate instead, but hashes
    every column and gains nothing when almost every id is unique; measured
    slower.)
    """
    return records.dropDuplicates(RECORD_ID)


def with_line(records: DataFrame) -> DataFrame:
    """Add ``line``: the value decoded as UTF-8 with replacement characters."""
    return records.withColumn("line", decode_utf8(F.col("value")))
