"""Sums along a linked list that is spread over a cluster.

Each pass deals the elements over tasks, and each task joins the runs of the list
that lie within it, so that one element per run goes on to the next pass.  Elements
go by their id, since neighbours in the list often have ids near each other.  To
shorten any other list too, a coin sends some elements to their successor: in every
pass about a quarter of all links, at least, lie within a task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiderow.session import run_folder

#: Elements of a task.
PART = 1 << 16


def joined_runs(table: pa.Table, weights: int) -> list[np.ndarray]:
    """For the elements of one task: the first element of the run that each is in and
    the weights from there up to it; for first elements also the run's successor and weights."""
    a, b, next_a, next_b = (table.column(i).to_numpy() for i in range(4))
    own_weights = np.stack([table.column(4 + i).to_numpy() for i in range(weights)])
    n = len(a)
    _, code = np.unique(np.concatenate([a, next_a]), return_inverse=True)
    key = code * (max(b.max(), next_b.max()) + 2) + np.concatenate([b, next_b]) + 1
    order = np.argsort(key[:n])
    at = np.minimum(np.searchsorted(key[:n], key[n:], sorter=order), n - 1)
    here = np.nonzero(key[:n][order[at]] == key[n:])[0]
    before, sums = np.arange(n), np.zeros_like(own_weights)
    before[order[at[here]]] = here
    sums[:, order[at[here]]] = own_weights[:, here]
    while not np.array_equal(further := before[before], before):
        sums += sums[:, before]
        before = further
    last = np.ones(n, bool)
    last[here] = False
    end = np.arange(n)
    end[before[last]] = np.nonzero(last)[0]
    return [a, b, a[before], b[before], *sums, next_a[end], next_b[end], *(sums + own_weights)[:, end]]


def sums_before(elements: DataFrame, weights: Sequence[str]) -> DataFrame:
    """``a, b`` and, for each of ``weights``, its sum over all earlier elements of the list.

    An element's id is the pair of bigints ``a, b`` (``b`` not negative), and ``next_a,
    next_b`` is that of its successor; the last element has its own ``a`` and -1.
    """
    spark, links = elements.sparkSession, ["a", "b", "next_a", "next_b"]
    names = ["a", "b", "first_a", "first_b", *weights, "next_a", "next_b", *(f"run_{w}" for w in weights)]
    schema = ", ".join(f"{n} bigint" for n in names)

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if b.num_rows]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in joined_runs(pa.Table.from_batches(parts), len(weights))], names=names)

    def coin(a: str, b: str) -> Column:
        return F.xxhash64(F.lit(len(passes)), a, b) % 2 == 0

    passes: list[DataFrame] = []
    while True:
        n = elements.count()
        travels = ~coin("a", "b") & coin("next_a", "next_b")
        placed = (elements.select(*links, *weights).coalesce(1) if n <= PART else
                  elements.select(*links, *weights).repartitionByRange(
                      -(-n // PART), F.when(travels, F.col("next_a")).otherwise(F.col("a")), F.when(travels, F.col("next_b")).otherwise(F.col("b"))))
        folder = run_folder(spark, "tour_sums")
        placed.mapInArrow(join_runs, schema).write.parquet(folder)
        passes.append(spark.read.schema(schema).parquet(folder))
        if n <= PART:
            break
        elements = passes[-1].where("a = first_a and b = first_b").select(*links, *(F.col(f"run_{w}").alias(w) for w in weights))
    found = passes.pop().select("a", "b", *weights)
    for earlier in reversed(passes):
        firsts = found.select(F.col("a").alias("first_a"), F.col("b").alias("first_b"), *(F.col(w).alias(f"before_{w}") for w in weights))
        found = (earlier.select("a", "b", "first_a", "first_b", *weights).join(firsts, ["first_a", "first_b"])
                 .select("a", "b", *((F.col(w) + F.col(f"before_{w}")).alias(w) for w in weights)))
    return found
