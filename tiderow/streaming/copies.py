"""Dropping captured copies of records in a stream, with little to remember.

A record is known by its offset, and offsets run on almost without gaps.  So
instead of an entry per record, the state holds the ranges of offsets seen, per
block of offsets: one range each where nothing is missing.  Blocks of a busy
partition are handled by different tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

# Ship this module's code to Python workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Offsets of a block.
BLOCK = 1 << 16


def add_offsets(first: np.ndarray, last: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``offsets`` lie in none of the sorted ranges, each value once, and the ranges with these."""
    values, at = np.unique(offsets, return_index=True)
    before = np.searchsorted(first, values, "right") - 1
    new = (before < 0) | (values > np.append(last, np.iinfo(np.int64).min)[before])
    starts, ends = np.concatenate([first, values[new]]), np.concatenate([last, values[new]])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    apart = starts[1:] > ends[:-1] + 1
    return np.sort(at[new]), starts[np.append(True, apart)[:len(starts)]], ends[np.append(apart, True)[:len(starts)]]


class SeenOffsets(StatefulProcessor):
    """Lets each offset of a block pass once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "first array<bigint>, last array<bigint>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        first, last = (np.array(v, np.int64) for v in self.seen.get() or ([], []))
        for frame in rows:
            fresh, first, last = add_offsets(first, last, frame["offset"].to_numpy())
            yield frame.iloc[fresh]
        self.seen.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def without_copies(records: DataFrame) -> DataFrame:
    """A stream of records with each ``topic, partition, offset`` once, over all batches."""
    kinds = ", ".join(f"`{n}` {t}" for n, t in records.dtypes)
    return (records.withColumn("_block", F.floor(F.col("offset") / BLOCK)).groupBy("topic", "partition", "_block")
            .transformWithStateInPandas(SeenOffsets(), outputStructType=kinds, outputMode="Append", timeMode="None"))
