"""Give the records of a topic new partitions by line key, in order of arrival.

Keyed state needs all records of a key in one partition.  Records arrive in the
order of their old partition, at the latest time stamped there so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.operators.scan import segmented_scan

#: Bits of a row number that count rows within a task.
ROW_BITS = 33


def in_new_partitions(records: DataFrame, partitions: int) -> DataFrame:
    """Distinct records with ``key``, ``new_partition`` and ``row``, their place in the new order.

    Records without a line key are spread over all partitions.  One range
    shuffle sorts everything, so a new partition that a hot key fills is spread
    over many tasks.  ``row`` depends on that shuffle: write the rows before
    using it more than once.
    """
    line = records.select("topic", "partition", "offset", "timestamp", "value", L.decode_utf8(F.col("value")).alias("line"))
    keyed = L.split_lines(line).select("topic", "partition", "offset", "key", "value", "timestamp")
    arrived = segmented_scan(keyed, by=["topic", "partition"], order=["offset"],
                             maxes={"arrival": F.col("timestamp")}, dedupe=True)
    spread = F.when(F.col("key").isNull(), F.xxhash64("partition", "offset")).otherwise(F.xxhash64("key"))
    order = ["new_partition", "arrival", "partition", "offset"]
    return (arrived.withColumn("new_partition", F.pmod(spread, F.lit(partitions)).cast("int"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("partition", "offset", "key", "value", "timestamp", "new_partition",
                    F.monotonically_increasing_id().alias("row")))


def with_new_offsets(placed: DataFrame) -> DataFrame:
    """Replace ``row`` by ``new_offset``, which counts each new partition from 0.

    Tasks hold consecutive rows, so one count per task and new partition tells
    where the rows of a task begin.
    """
    task = F.shiftright("row", ROW_BITS).alias("task")
    runs = placed.groupBy("new_partition", task).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("new_partition").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("new_partition", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.withColumn("task", task).join(starts, ["new_partition", "task"])
            .select("partition", "offset", "key", "value", "timestamp", "new_partition",
                    (F.col("row") + F.col("shift")).alias("new_offset")))
