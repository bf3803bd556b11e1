"""The test tables, DuckDB over them, and frame equality with a floating-point
tolerance."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def tables(name: str) -> str:
    """A folder of test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "isoformat"):
            out[c] = pd.to_datetime(s)
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Same columns, same keys, equal values (floats within tolerance, NULL
    equal to NULL and NaN)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual).sort_values(key).reset_index(drop=True)
    e = _normalise(expected).sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    assert not a.duplicated(key).any(), "duplicate keys in result"
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) \
                and not pd.api.types.is_bool_dtype(x):
            xv = pd.to_numeric(x, errors="coerce").astype("float64").to_numpy()
            yv = pd.to_numeric(y, errors="coerce").astype("float64").to_numpy()
            ok = np.isclose(xv, yv, rtol=rtol, atol=atol, equal_nan=True)
            bad = np.flatnonzero(~ok)
            assert not len(bad), f"column {c}: {len(bad)} mismatches, first rows\n" \
                f"{a.loc[bad[:5], key + [c]]}\nexpected\n{e.loc[bad[:5], key + [c]]}"
        else:
            xs = x.astype(object).where(x.notna(), None)
            ys = y.astype(object).where(y.notna(), None)
            diff = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not diff, f"column {c}: {len(diff)} mismatches, e.g. {xs[diff[0]]!r} != {ys[diff[0]]!r}"


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()
