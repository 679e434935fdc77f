"""Comparison of Spark results with DuckDB results and with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import numpy as np
import pandas as pd


def _value(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, np.floating)):
        return float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return v


def _sort_key(v):
    if isinstance(v, bool):
        return (1, "", str(v))
    if isinstance(v, (int, float)):
        return (0, "", round(float(v), 4))
    return (2 if v is None else 1, "", "" if v is None else str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_value(x) for x in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple(_sort_key(x) for x in r))


def same_rows(expected: pd.DataFrame, got: pd.DataFrame, rel: float = 1e-6) -> str | None:
    """None when the two frames hold the same rows (any order, numbers within ``rel``); else a reason."""
    if list(expected.columns) != list(got.columns):
        return f"columns differ: {list(expected.columns)} vs {list(got.columns)}"
    e, g = rows_of(expected), rows_of(got)
    if len(e) != len(g):
        return f"row counts differ: {len(e)} vs {len(g)}"
    for a, b in zip(e, g):
        for x, y in zip(a, b):
            numeric = isinstance(x, (int, float)) and isinstance(y, (int, float))
            if numeric and not isinstance(x, bool):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel):
                    return f"rows differ: {a} vs {b}"
            elif x != y:
                return f"rows differ: {a} vs {b}"
    return None
