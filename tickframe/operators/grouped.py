"""Python functions applied per group, as Arrow-batched grouped functions.

For work no built-in expresses: an ordered series transform per ticker, and a
frame-in/frame-out function per ticker, date or sector.  A group must fit in one task's memory, so the key must bound
the group (one ticker's sessions, one month's universe).
"""

from __future__ import annotations

import traceback
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def grouped_transform(df: DataFrame, key: str, order: str, col: str,
                      fn: Callable[[pd.Series], pd.Series], out: str) -> DataFrame:
    """Add ``out = fn(col)`` computed per group over the rows sorted by
    ``order``; ``fn`` maps a series to a series of the same length."""
    schema = T.StructType(df.schema.fields + [T.StructField(out, T.DoubleType())])

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        pdf[out] = pd.Series(fn(pdf[col]), index=pdf.index).astype("float64")
        return pdf

    return df.groupBy(key).applyInPandas(apply, schema)


def grouped_apply(df: DataFrame, keys: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str, isolate_errors: bool = True) -> DataFrame:
    """``fn`` per group; with ``isolate_errors`` a failing group yields one
    row with its keys, ``status = 'error'`` and the message, and the other
    groups go on (``status = 'ok'``)."""
    out_schema = f"{schema}, status string, error string" if isolate_errors else schema
    names = [f.split()[0].strip("`") for f in schema.split(",")]

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        if not isolate_errors:
            return fn(pdf)
        try:
            res = fn(pdf).copy()
            res["status"], res["error"] = "ok", None
            return res
        except Exception as exc:  # the group is reported and skipped
            row = {n: (pdf[n].iloc[0] if n in keys else None) for n in names}
            row.update(status="error", error="".join(traceback.format_exception_only(exc)).strip())
            return pd.DataFrame([row])

    return df.groupBy(*keys).applyInPandas(apply, out_schema)
