"""Removing what names a device from stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that an id continues with.
ID_CHARS = "A-Za-z0-9_-"


def devices_named(texts: Sequence[Column], devices: Sequence[str]) -> Column:
    """Those of ``devices`` that one of the texts contains as a whole word, ASCII letter
    case aside.  Nulls name nobody."""
    def named(device: str) -> Column:
        pattern = rf"(?i)(?<![{ID_CHARS}])\Q{device}\E(?![{ID_CHARS}])"
        return F.exists(F.array(*texts), lambda text: F.coalesce(text.rlike(pattern), F.lit(False)))

    found = F.array(*(F.when(named(d), F.lit(d)) for d in devices)).cast("array<string>")
    return F.filter(found, lambda d: d.isNotNull())


def without_devices(rows: DataFrame, texts: Sequence[Column], devices: Sequence[str]) -> DataFrame:
    """All rows that name none of the devices, unchanged."""
    return rows.where(F.size(devices_named(texts, devices)) == 0)


def removed_by_day(rows: DataFrame, texts: Sequence[Column], day: Column, devices: Sequence[str]) -> DataFrame:
    """``device, day, removed``: rows that name each device; one that names two counts for both."""
    return (rows.select(F.explode(devices_named(texts, devices)).alias("device"), day.alias("day"))
            .groupBy("device", "day").agg(F.count("*").alias("removed")))
