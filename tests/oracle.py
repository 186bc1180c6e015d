"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            df[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            df[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            df[c] = s.map(_norm_obj)
    return df


def _norm_obj(v):
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list) and v and isinstance(v[0], tuple):
        return tuple(sorted(v))
    if isinstance(v, (list, np.ndarray)):
        return tuple(float(x) if x is not None else None for x in v)
    return v


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rtol=1e-7, atol=1e-9):
    """Same rows (as a multiset keyed by ``keys``) with doubles equal to a tolerance."""
    a, e = _norm(actual), _norm(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    a = a.sort_values(list(keys)).reset_index(drop=True)
    e = e.sort_values(list(keys)).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            nx, ny = np.isnan(xv), np.isnan(yv)
            bad = (nx != ny) | (~nx & ~ny & ~np.isclose(xv, yv, rtol=rtol, atol=atol))
            assert not bad.any(), f"column {c}: {bad.sum()} differ, e.g.\n{a[bad].head()}\n{e[bad].head()}"
        elif isinstance(x.iloc[0] if len(x) else None, tuple) and len(x) and x.iloc[0] and isinstance(x.iloc[0][0], float):
            for i, (p, q) in enumerate(zip(x, y)):
                assert (p is None) == (q is None), (c, i, p, q)
                if p is not None:
                    assert np.allclose(np.array(p, float), np.array(q, float), rtol=rtol, atol=atol, equal_nan=True), (c, i, p, q)
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} differ, e.g. {[(xs[i], ys[i]) for i in bad[:3]]}"


def compare(df, root: str, sql: str, keys, **tol):
    assert_same(df.toPandas(), duck(root, sql), keys, **tol)
