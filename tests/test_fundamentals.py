"""Profile snapshots and statements with awkward values, checked against
the SQL statement of each job on the same rows (all values made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from helpers import assert_frames_match, duck
from tickframe.plans import reference as rf

T0 = dt.datetime(2024, 1, 1)
T1 = dt.datetime(2024, 2, 1)

SNAPSHOTS = [
    ("abc", T0, '{"trailingPE": "12.5", "sector": "Energy", "sharesOutstanding": 0}'),
    ("ABC ", T1, '{"trailingPE": "n/a", "priceToBook": " 3.25 ", "marketCap": "Infinity"}'),
    ("bq.b", T0, "{'trailingPE': 3}"),
    ("cde", T0, '{"trailingPE": NaN, "marketCap": 12}'),
    ("def", T0, '{"trailingPE": 1e3, "marketCap": "7.5e9", "returnOnEquity": -0.2}'),
    ("def", T1, '{"trailingPE": 1'),
    ("efg", T0, "{}"),
    ("fgh", T0, '{"trailingPE": null, "priceToBook": {"x": 1}, "industry": "Caf\\u00e9s"}'),
    ("ghi", T0, '[1, 2]'),
]

STATEMENTS = [
    # ticker, statement, period_type, period_end, item, value, currency, filed_at
    ("abc", "balance_sheet", "annual", dt.date(2023, 12, 31), "Total Assets", 100.0, "USD", T0),
    ("abc", "balance_sheet", "annual", dt.date(2023, 12, 31), "Total Assets", 120.0, "USD", T1),
    ("abc", "balance_sheet", "annual", dt.date(2023, 12, 31), "Total Liabilities Net Minority Interest", None, "USD", T0),
    ("abc", "balance_sheet", "annual", dt.date(2022, 12, 31), "Total Liabilities Net Minority Interest", 40.0, "USD", T0),
    ("abc", "income_statement", "annual", dt.date(2023, 12, 31), "Net Income", -5.0, "USD", T0),
    ("ABC", "income_statement", "quarterly", dt.date(2024, 3, 31), "Net Income", 9.0, "USD", T1),
    ("def", "income_statement", "annual", dt.date(2023, 6, 30), "Net Income", 7.0, "EUR", T0),
    ("def", "balance_sheet", "annual", dt.date(2023, 6, 30), "Total Assets", 50.0, "EUR", T0),
    ("def", "balance_sheet", "annual", dt.date(2023, 6, 30), "Total Liabilities Net Minority Interest", 20.0, "EUR", T0),
]


def _tables(spark) -> str:
    folder = tempfile.mkdtemp(prefix="fundamentals-")
    spark.createDataFrame(SNAPSHOTS, "ticker string, fetched_at timestamp_ntz, info string") \
        .coalesce(1).write.parquet(os.path.join(folder, "company_info.parquet"))
    spark.createDataFrame(STATEMENTS, "ticker string, statement string, period_type string, period_end date, "
                                      "item string, value double, currency string, filed_at timestamp_ntz") \
        .coalesce(1).write.parquet(os.path.join(folder, "financials.parquet"))
    return folder


def test_profiles_statements_and_per_share_values(spark):
    folder = _tables(spark)
    duck_folder = tempfile.mkdtemp(prefix="fundamentals-duck-")
    for name in ["company_info", "financials"]:
        # DuckDB reads one file per table
        files = [f for f in os.listdir(os.path.join(folder, f"{name}.parquet")) if f.endswith(".parquet")]
        os.symlink(os.path.join(folder, f"{name}.parquet", files[0]), os.path.join(duck_folder, f"{name}.parquet"))
    info = rf.company_info_fields_query(spark, folder).toPandas()
    assert_frames_match(info, duck(duck_folder, rf.COMPANY_INFO_FIELDS_SQL), ["ticker"])
    got = info.set_index("ticker")
    assert set(got.index) == {"ABC", "CDE", "DEF", "FGH"}
    assert got.loc["CDE", "pe"] != got.loc["CDE", "pe"] and got.loc["CDE", "market_cap"] == 12.0
    assert got.loc["ABC", "pb"] == 3.25 and got.loc["ABC", "market_cap"] != got.loc["ABC", "market_cap"]
    assert got.loc["DEF", "pe"] == 1000.0 and got.loc["FGH", "industry"] == "Cafés"
    items = rf.latest_statement_items_query(spark, folder).toPandas()
    assert_frames_match(items, duck(duck_folder, rf.LATEST_STATEMENT_ITEMS_SQL), ["ticker"])
    abc = items.set_index("ticker").loc["ABC"]
    assert abc.total_assets == 120.0 and abc.total_liabilities != abc.total_liabilities
    per_share = rf.per_share_values_query(spark, folder).toPandas()
    assert_frames_match(per_share, duck(duck_folder, rf.PER_SHARE_VALUES_SQL), ["ticker"])
