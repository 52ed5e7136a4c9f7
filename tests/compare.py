"""Order-insensitive comparison of two result tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x, digits) for x in v]
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool):
        return int(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, int):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        # A date read through pandas arrives as midnight; compare it as a date.
        return v.date().isoformat() if v.time() == dt.time(0) else v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 6):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, digits: int = 6):
    """Both frames hold the same multiset of rows over ``actual``'s columns."""
    columns = list(actual.columns)
    missing = [c for c in columns if c not in expected.columns]
    assert not missing, f"expected lacks columns {missing}"
    a = rows_of(actual, columns, digits)
    b = rows_of(expected, columns, digits)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i} differs:\n  actual   {x}\n  expected {y}"
