"""Comparison helpers for the test suite."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

TABLES = ["posts", "status_wire", "sentiment_replies", "sentiment_train", "sentiment_lexicon"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, pd.Timestamp):
        return int(v.value // 1000) if v.tzinfo is None else int(v.tz_convert("UTC").value // 1000)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "timestamp") and hasattr(v, "tzinfo"):
        return int(round(v.timestamp() * 1_000_000))
    return v


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, cols: list[str] | None = None,
                     rel: float = 1e-9, float_cols: list[str] = ()) -> None:
    """Multiset equality of rows, with a relative tolerance on ``float_cols``."""
    cols = cols or list(expected.columns)
    exact = [c for c in cols if c not in float_cols]
    a = rows_of(actual, exact + list(float_cols))
    e = rows_of(expected, exact + list(float_cols))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a.sort(key=_key)
    e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        if not _close(x, y, rel):
            raise AssertionError(f"row {i} differs:\n  actual   {x}\n  expected {y}")
