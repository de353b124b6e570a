"""Result rows of Spark and of reference SQL in a form that can be compared."""

from __future__ import annotations

import decimal
import math


def _value(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)):
        return (2, str(decimal.Decimal(v).normalize()))
    if isinstance(v, float):
        return (3, "nan" if math.isnan(v) else repr(round(v, 6)))
    if hasattr(v, "isoformat"):
        return (4, v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat())
    return (5, str(v))


def comparable(rows) -> list[tuple]:
    """The rows in order, their values free of differences in type and trailing zeros."""
    return sorted(tuple(_value(v) for v in r) for r in rows)
