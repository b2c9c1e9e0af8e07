"""Comparison helpers for the tests."""

import datetime as dt
import decimal
import math


def norm(v):
    """Values compared exactly: doubles bit for bit, decimals as decimals."""
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def bag(rows):
    """Rows as a sorted list of normalised tuples (a multiset)."""
    return sorted((tuple(norm(v) for v in r) for r in rows), key=_key)
