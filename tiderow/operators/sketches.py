"""Bounded-memory summaries: heavy hitters in one pass.

:func:`heavy_hitters` keeps a Misra-Gries summary of at most ``capacity``
counters per Spark partition, built with vectorised pandas counts over Arrow
batches.  Summaries are mergeable: the merged estimate of a key undercounts by
at most ``N / (capacity + 1)`` over all N items, where N is the total row count.
Only the small summaries (partitions x capacity rows) are shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's code to Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SUMMARY_SCHEMA = "item string, est long, n long"


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            col = batch["item"]
            n += len(col)
            counts = col.value_counts(dropna=False)
            counters = counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                # Subtract the (capacity+1)-th largest count from every counter
                # and keep the positive ones: the Misra-Gries reduction.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"item": counters.index.astype(object), "est": counters.values.astype("int64")})
        out["n"] = 0
        if len(out) == 0 or n == 0:
            out = pd.concat([out, pd.DataFrame({"item": [None], "est": [0], "n": [n]})])
        else:
            out.loc[out.index[0], "n"] = n
        yield out
    return summarise


def heavy_hitters(items: DataFrame, column: str, min_share: float,
                  error: float = 0.0005) -> DataFrame:
    """Items holding at least ``min_share`` of all rows, with estimated counts.

    Estimates undercount by at most ``error * N``; an item is reported when its
    estimate reaches ``(min_share - error) * N``, so every item at or above the
    threshold is reported and none below ``min_share - 2 * error``.
    """
    capacity = int(1 / error)
    summaries = items.select(F.col(column).alias("item")).mapInPandas(
        _misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("item").agg(F.sum("est").alias("est"))
    # The total is a plain count of the input (JVM only, sharing the input's
    # shuffles); taking it from the summaries would run the Python pass twice.
    total = items.agg(F.count(F.lit(1))).scalar()
    return (merged.where(F.col("est") > 0)
            .where(F.col("est") >= (min_share - error) * total)
            .select(F.col("item").alias(column), F.col("est").alias("est_records")))
