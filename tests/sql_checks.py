"""DuckDB over the test tables, and comparing Spark results with it."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sku_info", "user_info", "user_action", "user_order", "model_scores", "submissions"]


def duck(base_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(s: pd.Series) -> pd.Series:
    if s.dtype.kind == "M" or (s.dtype == object and s.dropna().map(lambda v: hasattr(v, "isoformat")).any()):
        return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT
                     else str(pd.Timestamp(v).date()))
    return s


def assert_matches(sdf, con, sql: str, key: list[str], tol: float = 1e-6):
    """Spark result equals the SQL result as a bag of rows (floats to ``tol``)."""
    a = sdf.toPandas()
    b = con.execute(sql).df()
    assert list(a.columns) == list(b.columns), (list(a.columns), list(b.columns))
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)}"
    order = key or list(a.columns)
    a = a.apply(_norm).sort_values(order, na_position="first").reset_index(drop=True)
    b = b.apply(_norm).sort_values(order, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype.kind == "f" or y.dtype.kind == "f":
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=tol, equal_nan=True)
        else:
            ok = np.array([(u is None or u is pd.NA or (isinstance(u, float) and np.isnan(u))) and
                           (v is None or v is pd.NA or (isinstance(v, float) and np.isnan(v))) or u == v
                           for u, v in zip(x.astype(object), y.astype(object))])
        assert ok.all(), f"column {c}: {(~ok).sum()} differences, first at {np.argmin(ok)}: {x[np.argmin(ok)]} vs {y[np.argmin(ok)]}"
    return a
