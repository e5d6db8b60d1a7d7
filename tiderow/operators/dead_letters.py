"""Records that no job can use, on their way back to their producers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.functions import events as J
from tiderow.functions import lines as L
from tiderow.sources.topics import RECORD_ID

DEAD_LETTER_TOPIC = "missing"

NULL_VALUE, NO_PIPE, NOT_JSON_EVENT = "null_value", "no_pipe", "not_json_event"


def _sent_back(records: DataFrame, unusable: Column, reason: str, topic: str) -> DataFrame:
    """Unusable records once each; usable ones leave before copies are dropped."""
    why = F.when(F.col("value").isNull(), NULL_VALUE).when(unusable, reason)
    return (records.withColumn("reason", why).where("reason is not null").dropDuplicates(RECORD_ID)
            .select(F.lit(topic).alias("topic"), "key", "value", "timestamp", F.col("topic").alias("origin_topic"),
                    F.col("partition").alias("origin_partition"), F.col("offset").alias("origin_offset"), "reason"))


def unusable_lines(records: DataFrame, topic: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """Records of the line topic whose value is null or has no pipe."""
    return _sent_back(records, ~L.is_accepted(L.decode_utf8(F.col("value"))), NO_PIPE, topic)


def unusable_events(records: DataFrame, topic: str = DEAD_LETTER_TOPIC) -> DataFrame:
    """Records of the event topic whose value is null or neither a JSON object nor
    an array of objects.  An empty array is usable."""
    text = L.decode_utf8(F.col("value"))
    parsed = records.select("*", text.alias("_text")).select("*", *[c.alias(n) for n, c in J.parsed_columns(F.col("_text")).items()])
    parsed = parsed.withColumn("_elements", J.element_column())
    return _sent_back(parsed, F.exists(J.events_of(F.col("_text")), lambda e: e["failed"]), NOT_JSON_EVENT, topic)
