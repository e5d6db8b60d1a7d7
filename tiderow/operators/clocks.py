"""How far each device's clock is off, and how fast it drifts.

The error of a clock is fitted by the line whose absolute distances to the events
sum up least, which a few wildly wrong times hardly move.  A busy device's events
are first summed up in cells around a rough line.  Cells grow with the distance from
it, so what they blur stays a small share of the distances, and there is a bounded
number of them however many events a device has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiderow.functions import events as J
from tiderow.operators.events import explode_events
from tiderow.session import run_folder

DAY_US = 86_400_000_000
#: Cells of a device's time line; a cell's height as a share of its distance, and at least, in ms.
TIMES, SHARE, LEAST_MS = 256, 0.004, 0.5


def best_line(x: np.ndarray, y: np.ndarray, n: np.ndarray, slope: float) -> tuple[float, float]:
    """Offset and slope of the line with the least sum of ``n`` times the absolute distances."""
    def fit(b: float) -> tuple[float, float]:
        rest = y - b * x
        order = np.argsort(rest)
        middle = rest[order][np.searchsorted(np.cumsum(n[order]), n.sum() / 2)]
        return float((n * np.abs(rest - middle)).sum()), float(middle)

    if np.ptp(x) == 0:
        return fit(0.0)[1], 0.0
    # The least sum for a slope is convex in it: widen a range until it holds the best one, then narrow it.
    low = high = slope
    here, step = fit(slope)[0], 1.0 + fit(slope)[0] / n.sum() / np.ptp(x)
    for way in (-1, 1):
        reach, last, at = step, here, slope
        while (further := fit(slope + way * reach)[0]) < last:
            last, at, reach = further, slope + way * reach, reach * 2
        low, high = (slope - reach, high) if way < 0 else (low, slope + reach)
    golden = (5 ** 0.5 - 1) / 2
    a, b = high - golden * (high - low), low + golden * (high - low)
    at_a, at_b = fit(a)[0], fit(b)[0]
    while high - low > 1e-9 * max(1.0, abs(low), abs(high)):
        if at_a <= at_b:
            high, b, at_b = b, a, at_a
            a = high - golden * (high - low)
            at_a = fit(a)[0]
        else:
            low, a, at_a = a, b, at_b
            b = low + golden * (high - low)
            at_b = fit(b)[0]
    best = (low + high) / 2
    return fit(best)[1], best


def clock_errors(records: DataFrame) -> DataFrame:
    """``session, events, offset_ms, drift_ms_per_day`` of every session with valid event times.

    The offset is the clock's error at the session's first record, negative if the
    clock is behind; without two record times there is no drift.
    """
    spark = records.sparkSession
    events = explode_events(records).where(~F.col("json_failed"))
    own_time, _ = J.event_time(F.col("body"), F.lit(None).cast("timestamp"))
    timed = events.select(J.string_field(F.col("body"), "session").alias("session"), F.unix_micros("timestamp").alias("at"),
                          F.unix_micros(own_time).alias("own")).where("session is not null and own is not null")
    folder = run_folder(spark, "clock_errors")
    timed.select("session", "at", ((F.col("own") - F.col("at")) / 1000.0).alias("error")).write.parquet(folder)
    timed = spark.read.schema("session string, at bigint, error double").parquet(folder)

    spans = timed.groupBy("session").agg(F.min("at").alias("start"), (F.max("at") - F.min("at")).alias("span"))
    placed = timed.join(spans, "session").withColumn("x", (F.col("at") - F.col("start")) / DAY_US)
    # A rough line through the medians of the first and the last third of the time line.
    third = F.col("span") / DAY_US / 3
    middle = lambda c, some: F.percentile_approx(F.when(some, F.col(c)), 0.5)
    early, late = F.col("x") <= third, F.col("x") >= 2 * third
    rough = placed.groupBy("session").agg(middle("x", early).alias("x_early"), middle("error", early).alias("early"),
                                          middle("x", late).alias("x_late"), middle("error", late).alias("late"))
    slope = F.when(F.col("x_late") > F.col("x_early"), (F.col("late") - F.col("early")) / (F.col("x_late") - F.col("x_early"))).otherwise(0.0)
    lines = rough.select("session", slope.alias("slope"), (F.col("early") - slope * F.col("x_early")).alias("offset"))

    distance = F.col("error") - F.col("offset") - F.col("slope") * F.col("x")
    height = F.signum(distance) * F.floor(F.log1p(F.abs(distance) * SHARE / LEAST_MS) / SHARE)
    cells = (placed.join(lines, "session")
             .groupBy("session", "slope", F.floor(F.col("x") * DAY_US * TIMES / F.greatest("span", F.lit(1))).alias("time"), height.alias("height"))
             .agg(F.avg("x").alias("x"), F.avg("error").alias("y"), F.count("*").alias("n")))
    # A given number of partitions isn't reduced for being small: the work is in Python, not in the rows.
    by_session = (cells.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "session").groupBy("session")
                  .agg(F.sum("n").alias("events"), F.first("slope").alias("slope"), F.collect_list(F.struct("x", "y", "n")).alias("cells")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for slope, some in zip(batch.column(2).to_pylist(), batch.column(3)):
                found.append(best_line(*(some.values.field(i).to_numpy() for i in range(3)), slope))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *(pa.array([f[i] for f in found], pa.float64()) for i in (0, 1))],
                                             names=["session", "events", "offset_ms", "drift_ms_per_day"])

    return by_session.mapInArrow(fit, "session string, events bigint, offset_ms double, drift_ms_per_day double")
