"""Helpers that compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pandas as pd


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        v = v.replace(tzinfo=None)
        if v.time() == datetime.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)].astype(object).where(pdf[list(columns)].notna(), None)
    return [tuple(_norm_value(v) for v in row) for row in pdf.itertuples(index=False)]


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float)
                                          else repr(v)) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     abs_tol: float = 1e-9, max_report: int = 5) -> None:
    """Same columns, same multiset of rows (floats compared with tolerance)."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = sorted(rows_of(actual, cols), key=_key)
    e = sorted(rows_of(expected, cols), key=_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e)
           if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(
        f"got {x} expected {y}" for x, y in bad[:max_report])
