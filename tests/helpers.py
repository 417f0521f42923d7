"""Test helpers: DuckDB SQL of each job's result and tolerant DataFrame comparison."""

from __future__ import annotations

import math
import os
from importlib import resources

import duckdb
import numpy as np
import pandas as pd

TABLES = ("bars", "weights", "holdings_pages", "bar_requests", "feature_requests", "prediction_log")


def job_sql(module: str, name: str) -> str:
    return resources.files(module).joinpath(f"{name}.sql").read_text()


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    df = con.execute(sql).fetchdf()
    return _normalise(df)


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def spark_frame(df) -> pd.DataFrame:
    return _normalise(df.toPandas())


def _plain(v):
    if hasattr(v, "asDict"):
        return v.asDict(recursive=True)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, np.ndarray):
        return v.tolist()
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _same(a, b, tol: float) -> bool:
    a, b = _plain(a), _plain(b)
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, (list, tuple)):
        la, lb = list(a), list(b)
        return len(la) == len(lb) and all(_same(x, y, tol) for x, y in zip(la, lb))
    if isinstance(a, dict):
        return set(a) == set(b) and all(_same(a[k], b[k], tol) for k in a)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None, tol: float = 1e-9,
                        ignore=()) -> None:
    """Same column names, same rows (order-insensitive, sorted by ``key`` or all columns)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = [c for c in actual.columns if c not in ignore]
    sort_cols = list(key) if key else [c for c in cols if actual[c].dtype != object or
                                       actual[c].map(lambda v: isinstance(v, str) or v is None).all()]
    a = actual.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    e = expected.sort_values(sort_cols, na_position="first").reset_index(drop=True)
    bad = []
    for i in range(len(a)):
        for c in cols:
            va, ve = _plain(a.at[i, c]), _plain(e.at[i, c])
            if not _same(va, ve, tol):
                bad.append((i, c, va, ve))
                if len(bad) > 5:
                    break
        if len(bad) > 5:
            break
    assert not bad, bad
