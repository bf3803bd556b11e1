"""Table operators shared by the jobs: naming, reshaping, slicing,
de-duplication and date arithmetic, each one Spark expression.

Keys are ordinary columns (``date``, ``ticker``); wide frames are produced
only on request, for display or export, since every job keeps the long form.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """A vendor's column name in lower-case snake case (``Adj Close`` -> ``adj_close``)."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame, date_col: str = "Date", ticker_col: str = "Ticker") -> DataFrame:
    """Name the keys ``date`` and ``ticker``; other names become lower-case
    snake case (``Adj Close`` -> ``adj_close``, ``Mkt-RF`` -> ``mkt_rf``)."""
    renames = {c: ("date" if c == date_col else "ticker" if c == ticker_col else snake_case(c)) for c in df.columns}
    return df.withColumnsRenamed(renames)


def select_columns(df: DataFrame, keep: list[str] | None = None, exclude: list[str] | None = None) -> DataFrame:
    """Keep the listed columns, or all but the excluded ones."""
    if keep is not None:
        return df.select(*keep)
    return df.drop(*(exclude or []))


def wide_to_long(df: DataFrame, ids: list[str], columns: list[str], name: str = "ticker",
                 value: str = "value") -> DataFrame:
    """Move columns to rows; rows whose value is missing vanish."""
    return df.unpivot(ids, columns, name, value).where(F.col(value).isNotNull())


def long_to_wide(df: DataFrame, key: str, column: str, value: str, values: list | None = None) -> DataFrame:
    """One column per distinct ``column`` value; absent cells are NULL."""
    return df.groupBy(key).pivot(column, values).agg(F.first(value))


def date_slice(df: DataFrame, start=None, end=None, col: str = "date") -> DataFrame:
    """Rows with ``start <= col <= end`` (both ends inclusive, either open);
    the predicate reaches the Parquet scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df.where(cond)


def cross_section(df: DataFrame, col: str, value) -> DataFrame:
    """Rows of one date, cluster or sector."""
    return df.where(F.col(col) == F.lit(value))


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows missing any column (or any listed column)."""
    return df.dropna(how="any", subset=subset)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct symbols, dates or sectors."""
    return df.select(*cols).distinct()


def group_sizes(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per group (by ticker, by date or both)."""
    return df.groupBy(*keys).count()


def date_bounds(df: DataFrame, col: str = "date") -> DataFrame:
    """First and last date, one row; used to bound a later scan."""
    return df.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def sort_rows(df: DataFrame, cols: list[str], ascending: list[bool] | bool = True) -> DataFrame:
    """Sort with missing values last in either direction."""
    flags = ascending if isinstance(ascending, list) else [ascending] * len(cols)
    return df.orderBy(*[F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last()
                        for c, a in zip(cols, flags)])


def head(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first n rows in ``order`` (a top-k: n rows kept per partition)."""
    return df.orderBy(*order).limit(n)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union of per-period results, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def dedup_by_value(df: DataFrame, cols: list[str], order: list[str]) -> DataFrame:
    """First row (in ``order``) for each distinct tuple of ``cols``, whatever
    the other columns hold; two dates with equal values collapse to one."""
    w = Window.partitionBy(*cols).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def dedup_by_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """First row (smallest ``order``) for each key, as one aggregate that
    combines map-side (``dropDuplicates`` would keep an arbitrary row)."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("_r"))
            .select(*keys, "_r.*"))


def parse_date(c) -> Column:
    """ISO dates, unpadded ones such as ``2024-5-25`` included."""
    return F.col(c).cast("date") if isinstance(c, str) else c.cast("date")


def format_date(c) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(c, "yyyy-MM-dd")


def shift_days(c, n: int) -> Column:
    """A date moved by ``n`` calendar days."""
    return F.date_add(c, n)


def months_back(c, months: int) -> Column:
    """A date moved back by calendar months."""
    return F.add_months(c, -months)


def date_sequence(start, end) -> Column:
    """Consecutive days from ``start`` to ``end`` as rows (explode)."""
    return F.explode(F.sequence(start, end))


def scale_round(c, factor: float = 1.0, digits: int = 4) -> Column:
    """Scale (percent, millions, billions) and round half-even."""
    col = F.col(c) if isinstance(c, str) else c
    return F.bround(col * factor, digits)


def inline_table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """A small table from literal rows, with an explicit schema."""
    return spark.createDataFrame(rows, schema)
