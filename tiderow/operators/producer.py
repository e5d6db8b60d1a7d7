"""Console producer input: ``producerkey:value`` lines typed by hand or scripted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import lines as L

SEPARATOR = ":"
SOURCE_TOPIC = "source"


def split_producer_lines(lines: DataFrame, separator: str = SEPARATOR,
                         topic: str = SOURCE_TOPIC) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)``: lines split at the first separator, and lines without one.

    Nothing is trimmed; the value keeps any later separators.
    """
    text = F.col("text")
    has_sep = F.coalesce(text.contains(separator), F.lit(False))
    after = F.instr(text, separator) + len(separator)
    records = lines.where(has_sep).select(
        "seq",
        F.substring_index(text, separator, 1).alias("key"),
        text.substr(after, F.length(text)).alias("value"),
        F.col("event_ts").alias("timestamp"),
        F.lit(topic).alias("topic"))
    rejects = lines.where(~has_sep).select("seq", "text")
    return records, rejects


def as_topic_records(records: DataFrame, partitions: int = 1) -> DataFrame:
    """Records in the envelope layout; the offset is the line number, so topic
    order is line order.  With several partitions a record goes to the
    partition of its key's hash."""
    partition = F.lit(0) if partitions == 1 else F.pmod(F.hash("key"), F.lit(partitions))
    return records.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        "topic", partition.cast("int").alias("partition"), F.col("seq").alias("offset"),
        "timestamp", F.lit(0).alias("timestampType"))


def producer_main_output(lines: DataFrame) -> DataFrame:
    """Upper-cased payload of every producer line whose value is a pipe pair."""
    records, _ = split_producer_lines(lines)
    kind = L.outcome(F.col("value"))
    pairs = records.where(kind == L.PAIR)
    return pairs.select("seq", L.upper_full(L.payload(F.col("value"), F.lit(L.PAIR))).alias("value"))
