"""Result comparison helpers for tests: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def normalise(value, digits: int = 9):
    """A comparable form: instants as epoch microseconds, floats rounded."""
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", (value - _EPOCH) // dt.timedelta(microseconds=1))
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def rows_of(records, digits: int = 9):
    return [tuple(normalise(v, digits) for v in r) for r in records]


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def same_rows(left, right, ordered: bool = False, digits: int = 9):
    """True when both row lists match (as multisets unless ``ordered``)."""
    a, b = rows_of(left, digits), rows_of(right, digits)
    if not ordered:
        a, b = sorted(a, key=sort_key), sorted(b, key=sort_key)
    return a == b


def first_difference(left, right, digits: int = 9):
    a = sorted(rows_of(left, digits), key=sort_key)
    b = sorted(rows_of(right, digits), key=sort_key)
    sa, sb = set(a), set(b)
    return [r for r in a if r not in sb][:3], [r for r in b if r not in sa][:3], len(a), len(b)
