"""When a device began to send clearly more or fewer lines."""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import lines as L
from tiderow.sources.topics import RECORD_ID, distinct_records

#: What a further change must gain in log-likelihood.
PENALTY = 12.0
#: Sums this close are equal.
SAME = 1e-9


def best_cuts(hours: np.ndarray, counts: np.ndarray, end: int, penalty: float = PENALTY) -> list[int]:
    """Hours at which a run of another rate begins, for counts of some of the hours from 0 to ``end``.

    The runs' rates explain the counts best, less ``penalty`` for each cut.  Of equal
    choices the one with fewer runs wins, then the one whose first differing cut is
    earlier.  A cut is never best amid hours without records, so only those beside an
    hour with records are tried.
    """
    order = np.argsort(hours)
    hours, counts = hours[order], counts[order]
    places = np.unique(np.concatenate([[0, end], hours, hours + 1]))
    below = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(hours, places)]
    best, runs, following = np.zeros(len(places)), np.zeros(len(places), int), np.zeros(len(places), int)
    for i in range(len(places) - 2, -1, -1):
        n, h = below[i + 1:] - below[i], places[i + 1:] - places[i]
        total = -n * np.log(np.maximum(n, 1) / h) + best[i + 1:]
        total[:-1] += penalty
        near = np.flatnonzero(total <= total.min() + SAME)
        at = near[np.argmin(runs[i + 1 + near])]  # the first, so the earliest
        best[i], runs[i], following[i] = total[at], runs[i + 1 + at] + 1, i + 1 + at
    cuts, at = [], following[0]
    while at < len(places) - 1:
        cuts.append(int(places[at]))
        at = following[at]
    return cuts


def rate_changes(records: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``key, changed_at, rate_before, rate_after``: changes in the pairs a key sends per hour.

    The time line runs from the hour of the earliest pair to that of the latest, for
    all keys.  Counts are added up per key and hour first, so a key is one row per
    hour at most, however many records it has.
    """
    line = L.decode_utf8(F.col("value"))
    hour = F.floor(F.unix_seconds("timestamp") / 3600)
    once = distinct_records(records.where(L.is_pair(line)).select(*RECORD_ID, hour.alias("hour"), L.trim_key(L.raw_key(line, F.lit(L.PAIR))).alias("key")))
    hourly = once.groupBy("key", "hour").agg(F.count("*").alias("n"))
    span = records.where(L.is_pair(line)).agg(F.min(hour).alias("first"), F.max(hour).alias("last")).first()
    first, end = span.first or 0, (span.last or 0) - (span.first or 0) + 1
    # A given number of partitions isn't reduced for being small: the work is in Python, not in the rows.
    tasks = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_key = hourly.repartition(tasks, "key").groupBy("key").agg(F.sum("n").alias("total"), F.collect_list(F.struct("hour", "n")).alias("hours"))
    # Fewer records than this can't pay for a change, even if all came in one hour.
    by_key = by_key.where(F.col("total") * math.log(end) > penalty - SAME).select("key", "hours")
    start = datetime.fromtimestamp(first * 3600, timezone.utc)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, hours in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, n = (hours.values.field(i).to_numpy() for i in (0, 1))
                edges = [0, *best_cuts(at - first, n, end, penalty), end]
                rates = [float(n[(at - first >= a) & (at - first < b)].sum() / (b - a)) for a, b in zip(edges, edges[1:])]
                found += [(key, start + timedelta(hours=e), *r) for e, *r in zip(edges[1:-1], rates, rates[1:])]
            columns = list(zip(*found)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.timestamp("us", "UTC"), pa.float64(), pa.float64()))],
                names=["key", "changed_at", "rate_before", "rate_after"])

    return by_key.mapInArrow(changes, "key string, changed_at timestamp, rate_before double, rate_after double")
