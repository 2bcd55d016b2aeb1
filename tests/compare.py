"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("packet_fields", "flow_records", "conn_log", "flow_batch", "capture_files", "scaler_params")


def run_duckdb(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _clean(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return v


def frames_equal(a: pd.DataFrame, b: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-6) -> str | None:
    """None if equal as multisets of rows (floats within tolerance), else a description."""
    if list(a.columns) != list(b.columns):
        return f"columns {list(a.columns)} != {list(b.columns)}"
    if len(a) != len(b):
        return f"row counts {len(a)} != {len(b)}"
    cols = list(a.columns)
    numeric = [c for c in cols if pd.api.types.is_numeric_dtype(a[c]) and pd.api.types.is_numeric_dtype(b[c])]
    a = a.astype({c: "float64" for c in numeric})
    b = b.astype({c: "float64" for c in numeric})
    for df in (a, b):
        for c in cols:
            if c not in numeric:
                df[c] = df[c].map(_clean)
    order = lambda d: d.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    a, b = order(a), order(b)
    for c in cols:
        if c in numeric:
            x, y = a[c].to_numpy(float), b[c].to_numpy(float)
            ok = np.isclose(x, y, rtol=rtol, atol=atol) | (np.isnan(x) & np.isnan(y))
            if not ok.all():
                i = int(np.where(~ok)[0][0])
                return f"{c}: {x[i]} != {y[i]} ({int((~ok).sum())} rows)"
        else:
            ok = [(p == q) or (p is None and q is None) for p, q in zip(a[c], b[c])]
            if not all(ok):
                i = ok.index(False)
                return f"{c}: {a[c][i]!r} != {b[c][i]!r}"
    return None
