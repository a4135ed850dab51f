"""Shared helpers: canonical row comparison and DuckDB views over a data folder."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["patients", "admissions", "icustays", "chartevents", "labevents", "outputevents", "d_items"]


def cell(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "NULL"
    if isinstance(v, (bool, np.bool_)):
        return str(int(v))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return f"{float(v):.9g}"
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(cell(x) for x in v) + "]"
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return str(v)


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    df = df.astype(object).where(pd.notna(df), None)
    out = pd.DataFrame({c: [cell(v) for v in df[c]] for c in df.columns})
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame):
    a, b = canonical(got), canonical(want)
    assert list(a.columns) == list(b.columns)
    assert a.shape == b.shape, (a.shape, b.shape)
    diff = a != b
    if diff.values.any():
        cols = list(diff.any(axis=0)[lambda s: s].index)
        raise AssertionError(f"values differ in {cols[:6]}:\n{a[diff.any(axis=1)].head()}\n{b[diff.any(axis=1)].head()}")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
