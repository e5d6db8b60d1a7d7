"""The dead-letter job: unusable records of both topics, sent to a topic of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiderow.operators.dead_letters import DEAD_LETTER_TOPIC, unusable_events, unusable_lines
from tiderow.sources.topics import kafka_rows
from tiderow.streaming.common import prepare, run


def start_dead_letter_job(spark: SparkSession, lines: DataFrame, events: DataFrame, checkpoint: str, *,
                          out: str | None = None, brokers: str | None = None, options: dict[str, str] | None = None,
                          topic: str = DEAD_LETTER_TOPIC, trigger: str | None = None):
    """Send unusable records of the streams ``lines`` and ``events`` to ``topic``.

    With ``out`` they go to a Parquet folder, where a restart neither loses nor
    repeats one.  With ``brokers`` they go to Kafka with the client ``options``;
    origin and reason travel as headers, by which a consumer can drop a record
    that Kafka's at-least-once delivery repeats.
    """
    if (out is None) == (brokers is None):
        raise ValueError("give either out or brokers")
    prepare(spark)
    letters = unusable_lines(lines, topic).unionByName(unusable_events(events, topic))
    if out:
        return run(letters.writeStream.format("parquet").outputMode("append").option("path", out), checkpoint, trigger)
    writer = kafka_rows(letters).writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
    return run(writer.options(**options or {}), checkpoint, trigger)
