"""Comparison of a Spark result with a reference result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def rows_match(actual, expected, rel=1e-9, abs_tol=1e-9, ordered=False):
    """(ok, message): do two lists of row tuples hold the same rows?"""
    a = [tuple(_norm(x) for x in r) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    if len(a) != len(e):
        return False, f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return False, f"row {i}: {x} != {y}"
    return True, ""
