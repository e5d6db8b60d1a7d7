"""Stream start-up helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiderow.session import apply_conf

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# Large keyed state: RocksDB keeps it on local disk rather than the JVM heap,
# and changelog checkpointing uploads only each batch's changes.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def prepare(spark: SparkSession) -> None:
    """Pin session settings and keep keyed state in RocksDB.

    The timer processor requires RocksDB, so the default in-memory provider
    is replaced, and changelog checkpointing is switched on.
    """
    apply_conf(spark)
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)
    for name, value in STATE_DEFAULTS.items():
        spark.conf.set(name, value)


def run(writer: DataStreamWriter, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Start a query; without ``trigger`` it processes what is available and stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        query = writer.trigger(processingTime=trigger).start()
        return query
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query
