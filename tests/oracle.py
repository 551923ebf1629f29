"""Compare a Spark result with the same query run by DuckDB over the same Parquet files."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duck(folder)
    try:
        return con.execute(sql).df()
    finally:
        con.close()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif s.dtype == object:
            sample = s.dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], str):
                out[c] = pd.to_datetime(s)
    return out


def _sort_key(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    keyed = df.copy()
    tmp = []
    for i, c in enumerate(cols):
        k = f"__k{i}"
        s = keyed[c]
        if pd.api.types.is_float_dtype(s):
            keyed[k] = s.round(9).fillna(-1e300)
        else:
            keyed[k] = s.astype(str).where(s.notna(), "\x00null")
        tmp.append(k)
    return keyed.sort_values(tmp, kind="mergesort").drop(columns=tmp).reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                rtol: float = 1e-7, atol: float = 1e-9, check_order_of_columns: bool = True) -> None:
    """Row sets must match; floats within tolerance, NaN equals NaN, null equals null."""
    if check_order_of_columns:
        assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    else:
        assert set(actual.columns) == set(expected.columns)
        expected = expected[list(actual.columns)]
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _norm(actual)
    e = _norm(expected)
    cols = key or list(a.columns)
    a = _sort_key(a, cols)
    e = _sort_key(e, cols)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv = pd.to_numeric(x, errors="coerce").astype(float).to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype(float).to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            if not ok.all():
                i = int(np.argmin(ok))
                raise AssertionError(f"column {c}: {int((~ok).sum())} differ; first at {i}: {xv[i]} vs {yv[i]}\n"
                                     f"{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if not (p == q or (p is None and q is None))]
            if bad:
                i = bad[0]
                raise AssertionError(f"column {c}: {len(bad)} differ; first at {i}: {xs[i]!r} vs {ys[i]!r}\n"
                                     f"{a.iloc[i].to_dict()}\n{e.iloc[i].to_dict()}")


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()
