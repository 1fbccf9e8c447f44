"""Row-set comparison of a Spark result with rows from another engine.

Used by tests to check a query against its reference SQL: rows are compared
as multisets after normalising types (instants to naive UTC, decimals and
floats to rounded floats).
"""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter


def normalise(value, digits: int = 6):
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "nan"
        return round(f, digits) + 0.0
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v, digits) for v in value)
    return value


def row_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in r) for r in rows)


def differences(left_rows, right_rows, digits: int = 6, show: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = row_multiset(left_rows, digits), row_multiset(right_rows, digits)
    if a == b:
        return []
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return [f"rows {sum(a.values())} vs {sum(b.values())}",
            *[f"only left:  {r}" for r in only_a], *[f"only right: {r}" for r in only_b]]
