"""Helpers for comparing Spark rows with rows from DuckDB or a model."""

from __future__ import annotations

import math
from datetime import datetime, timezone


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def bag(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want, limit: int = 5):
    a, b = bag(got), bag(want)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only got: {list(sa - sb)[:limit]}; "
                             f"only expected: {list(sb - sa)[:limit]}")
