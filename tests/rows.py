"""Comparing query results as multisets of plain Python values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def plain(value):
    """A hashable, comparable form of a result value (NaN equals NaN, times in UTC)."""
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):  # a struct, in the order of its fields
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    if hasattr(value, "asDict"):
        return tuple(plain(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in df.collect())


def python_rows(rows) -> Counter:
    return Counter(tuple(plain(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in query: {only_left}\nonly in expected: {only_right}"
