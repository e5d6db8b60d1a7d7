"""Comparing captures of a topic, and refilling topics from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.operators.offsets import restart_offsets
from tiderow.operators.scan import segmented_scan
from tiderow.sources.topics import RECORD_ID, distinct_records

PLACE, CONTENT = ["partition", "offset"], ["key", "value", "timestamp", "timestampType"]


def capture_differences(original: DataFrame, mirror: DataFrame) -> DataFrame:
    """``partition, offset, difference`` where two captures of a topic differ.

    ``difference`` is ``missing`` (only in ``original``), ``added`` (only in ``mirror``)
    or ``changed``.  Captured copies count once, a null differs from an empty value,
    and the topic's name doesn't matter.

    Each capture is read once.  Records are digested to 128 bits where they lie, and only
    their places and digests are exchanged, never keys and values.
    """
    # A null leaves a hash as it was, so nulls are hashed as flags, too.
    content = [F.col("offset"), *(c for name in CONTENT for c in (F.col(name).isNull(), F.col(name)))]
    digests = [F.xxhash64(*content), F.xxhash64(F.lit(1), *content)]

    def digested(capture: DataFrame, side: str) -> DataFrame:
        return capture.dropna(subset=PLACE).select(*PLACE, *(d.alias(f"{side}{n}") for n, d in enumerate(digests)))

    # Copies have equal digests, so the least one stands for them all.  Few places come twice in one
    # task's input, so grouping there, before the exchange, would only fill memory.
    sides = digested(original, "a").unionByName(digested(mirror, "b"), allowMissingColumns=True)
    both = sides.repartition(*PLACE).groupBy(*PLACE).agg(*(F.min(c).alias(c) for c in ("a0", "a1", "b0", "b1")))
    return both.where("not (a0 <=> b0 and a1 <=> b1)").select(
        *PLACE, F.when(F.col("b0").isNull(), "missing").when(F.col("a0").isNull(), "added").otherwise("changed").alias("difference"))


def renumbered(records: DataFrame) -> DataFrame:
    """Records, copies dropped, with ``new_offset``: their place in their partition from 0 on.

    Only ids are ordered; a hot partition is spread over many tasks."""
    ids = segmented_scan(records.select(*RECORD_ID), by=["topic", "partition"], order=["offset"],
                         sums={"new_offset": F.lit(1)}, exclusive=True, dedupe=True)
    return distinct_records(records).join(ids, RECORD_ID).select(*RECORD_ID, "new_offset", "key", "value", "timestamp")


def moved_restarts(commits: DataFrame, numbered: DataFrame) -> DataFrame:
    """``group_id, topic, partition, committed_offset, new_offset``: where each group resumes
    before and after its topics are numbered anew, with as many records left to read."""
    topics = numbered.select("topic").distinct()
    restarts = restart_offsets(commits.join(topics, "topic", "left_semi")).select("group_id", "topic", "partition", "committed_offset")
    same: Column = reduce(Column.__and__, [F.col(f"r.{c}") == F.col(f"n.{c}") for c in ("topic", "partition")])
    below = numbered.select(*RECORD_ID).alias("n").join(restarts.alias("r"), same & (F.col("n.offset") < F.col("committed_offset")))
    counts = below.groupBy("group_id", "r.topic", "r.partition").agg(F.count("*").alias("new_offset"))
    return (restarts.join(counts, ["group_id", "topic", "partition"], "left")
            .withColumn("new_offset", F.coalesce("new_offset", F.lit(0).cast("bigint"))))
