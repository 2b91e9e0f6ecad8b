"""Helpers for comparing a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("price_bars", "bar_requests", "instruments", "exchanges")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, datetime.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo else v
    if isinstance(v, np.generic):
        return v.item()
    return v


def _same(x, y, rel: float, abs_tol: float) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, tuple) or isinstance(y, tuple):
        return (isinstance(x, tuple) and isinstance(y, tuple) and len(x) == len(y)
                and all(_same(a, b, rel, abs_tol) for a, b in zip(x, y)))
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def assert_frames_match(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str],
                        rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same key set and, per key, equal values (doubles within tolerance)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    a = spark_pdf.sort_values(keys).reset_index(drop=True)
    b = duck_pdf.sort_values(keys).reset_index(drop=True)
    bad = []
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), b[col].tolist())):
            ok = _same(_norm(x), _norm(y), rel, abs_tol)
            if not ok:
                bad.append((col, i, x, y))
                if len(bad) > 10:
                    break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:10]}"
