"""Tables that micro-batches update by key.

Each batch writes the rows that it changed to a folder of its own, which a
repeated batch overwrites.  Now and then the whole table is written, too, so a
reader needs that and the few batches after it, however long the stream has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Batches from one whole table to the next.
WHOLE_EVERY = 20


def write_changes(changed: DataFrame, batch_id: int, folder: str, keys: Sequence[str], every: int | None = None) -> None:
    """Store the rows that a batch changed, one per key."""
    changed.write.mode("overwrite").parquet(f"{folder}/changes/batch_id={batch_id}")
    if batch_id % (every or WHOLE_EVERY) == (every or WHOLE_EVERY) - 1:
        whole = current_rows(changed.sparkSession, folder, keys)
        whole.write.mode("overwrite").parquet(f"{folder}/whole/batch_id={batch_id}")


def current_rows(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of each key.

    A whole table counts once a later batch has written its changes: by then it is complete.
    """
    changes = spark.read.parquet(f"{folder}/changes")
    columns = [c for c in changes.columns if c != "batch_id"]
    schema = changes.schema
    # The folder may not exist yet; an empty write makes it.
    changes.where("false").select(*columns).write.mode("append").parquet(f"{folder}/whole/batch_id=-1")
    whole = spark.read.schema(schema).parquet(f"{folder}/whole")
    latest = changes.agg(F.max("batch_id")).first()[0]
    complete = whole.where(F.col("batch_id") < (latest if latest is not None else -1)).agg(F.max("batch_id")).first()[0]
    start = -1 if complete is None else complete
    rows = whole.where(F.col("batch_id") == start).unionByName(changes.where(F.col("batch_id") > start))
    values = [c for c in columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_latest")).select(*keys, "_latest.*")
