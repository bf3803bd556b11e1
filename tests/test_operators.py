"""Table and grouped operators on small inputs built here (values made up
for the tests), including odd rows: NULLs, ties and repeated keys."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tickframe.functions.columns import finite, normalize_symbol, parse_number
from tickframe.operators import frames, grouped

D = dt.date


def test_names_reshape_and_slices(spark):
    df = spark.createDataFrame([(D(2024, 1, 2), "abc", 1.0, 5.0)], "Date date, Ticker string, `Adj Close` double, `Mkt-RF` double")
    assert frames.normalize_columns(df).columns == ["date", "ticker", "adj_close", "mkt_rf"]
    wide = spark.createDataFrame([(D(2024, 1, 2), 1.0, None), (D(2024, 1, 3), 2.0, 3.0)],
                                 "date date, A double, B double")
    long = frames.wide_to_long(wide, ["date"], ["A", "B"])
    assert long.count() == 3
    back = frames.long_to_wide(long, "date", "ticker", "value", ["A", "B"]).orderBy("date").collect()
    assert back[0]["B"] is None and back[1]["B"] == 3.0
    dates = spark.createDataFrame([(D(2024, 1, d),) for d in range(1, 11)], "date date")
    assert frames.date_slice(dates, "2024-01-03", "2024-01-05").count() == 3
    assert frames.date_slice(dates, None, "2024-01-05").count() == 5
    assert frames.date_bounds(dates).first() == (D(2024, 1, 1), D(2024, 1, 10))


def test_sort_head_and_dedup(spark):
    rows = [(D(2024, 1, 1), 0.1), (D(2024, 1, 2), None), (D(2024, 1, 3), 0.1), (D(2024, 1, 4), -0.2)]
    df = spark.createDataFrame(rows, "date date, r double")
    assert [r.r for r in frames.sort_rows(df, ["r"], False).collect()][-1] is None
    assert frames.head(df, 2, ["date"]).count() == 2
    kept = frames.dedup_by_value(df, ["r"], ["date"]).orderBy("date").collect()
    assert [r.date.day for r in kept] == [1, 2, 4]
    dup = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 5, "c")], "k int, seq int, v string")
    assert sorted(frames.dedup_by_key(dup, ["k"], "seq").collect()) == [(1, 1, "a"), (2, 5, "c")]


def test_dates_and_numbers(spark):
    df = spark.createDataFrame([("2024-5-25", " brk.b ", "12.5", float("inf"))],
                               "d string, t string, s string, x double")
    r = df.select(frames.parse_date("d").alias("d"), normalize_symbol("t").alias("t"),
                  parse_number("s").alias("s"), finite("x").alias("x"),
                  frames.format_date(frames.shift_days(frames.parse_date("d"), -370)).alias("back"),
                  frames.scale_round(F.lit(0.123456), 100, 2).alias("pct")).first()
    assert r.d == D(2024, 5, 25) and r.t == "BRK-B" and r.s == 12.5 and r.x is None
    assert r.back == "2023-05-21" and r.pct == 12.35
    junk = spark.createDataFrame([("n/a",), ("Infinity",), (" 7 ",), ("1e3",), ("",)], "s string")
    assert [x[0] for x in junk.select(parse_number("s")).collect()] == [None, None, 7.0, 1000.0, None]
    days = spark.createDataFrame([(D(2024, 2, 27), D(2024, 3, 1))], "a date, b date")
    assert days.select(frames.date_sequence(F.col("a"), F.col("b"))).count() == 4


def test_grouped_functions_isolate_a_failing_group(spark):
    df = spark.createDataFrame([("A", 1, 1.0), ("A", 2, 3.0), ("B", 1, 2.0), ("C", 1, -1.0)],
                               "ticker string, seq int, x double")
    cum = grouped.grouped_transform(df, "ticker", "seq", "x", lambda s: s.cumsum(), "running")
    assert {(r.ticker, r.seq): r.running for r in cum.collect()}[("A", 2)] == 4.0

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["x"] < 0).any():
            raise ValueError("negative input")
        return pd.DataFrame({"ticker": [pdf.ticker.iloc[0]], "total": [pdf.x.sum()]})

    out = {r.ticker: r for r in grouped.grouped_apply(df, ["ticker"], fit, "ticker string, total double").collect()}
    assert out["A"].total == 4.0 and out["A"].status == "ok"
    assert out["C"].status == "error" and "negative input" in out["C"].error and out["C"].total is None


def test_jdbc_export_accepts_only_replace_or_append(spark):
    import pytest
    from tickframe.sources import export
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        export.export_jdbc(df, "jdbc:none", "t", mode="ignore")
