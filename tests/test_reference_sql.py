"""Queries that SQL can state exactly, compared with their reference SQL
(DuckDB) on the small tables and on the odd tables (nulls, repeated rows
and repeated keys)."""

from __future__ import annotations

import pytest

from helpers import assert_frames_match, duck, tables
from tickframe.plans import correlation_study as cs
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import reference as rf
from tickframe.plans import statement_history as sh
from tickframe.streaming import jobs as st

CASES = {
    "price_table": (pp.load_price_history_query, pp.PRICE_TABLE_SQL, ["date", "ticker"]),
    "quarantined_bars": (pp.quarantined_bars_query, pp.QUARANTINED_BARS_SQL, ["date", "ticker"]),
    "load_report": (pp.load_report_query, pp.LOAD_REPORT_SQL, ["rows_read"]),
    "append_daily_prices": (pp.append_daily_prices_query, pp.PRICE_TABLE_SQL, ["date", "ticker"]),
    "price_history_coverage": (pp.price_history_coverage_query, pp.PRICE_HISTORY_COVERAGE_SQL, ["ticker"]),
    "daily_log_returns": (pp.daily_log_returns_query, pp.DAILY_LOG_RETURNS_SQL, ["date", "ticker"]),
    "one_year_return": (pp.one_year_return_query, pp.ONE_YEAR_RETURN_SQL, ["ticker"]),
    "load_factor_table": (fp.load_factor_table_query, rf.LOAD_FACTOR_TABLE_SQL, ["date"]),
    "index_daily_returns": (rf.index_daily_returns_query, rf.INDEX_DAILY_RETURNS_SQL, ["date"]),
    "company_info_fields": (rf.company_info_fields_query, rf.COMPANY_INFO_FIELDS_SQL, ["ticker"]),
    "latest_statement_items": (rf.latest_statement_items_query, rf.LATEST_STATEMENT_ITEMS_SQL, ["ticker"]),
    "per_share_values": (rf.per_share_values_query, rf.PER_SHARE_VALUES_SQL, ["ticker"]),
    "historical_metrics": (cs.historical_metrics_query, cs.HISTORICAL_METRICS_SQL, ["date", "ticker"]),
    "stock_features": (cs.stock_features_query, cs.STOCK_FEATURES_SQL, ["date", "ticker"]),
    "stock_features_extended": (cs.stock_features_extended_query, cs.STOCK_FEATURES_EXTENDED_SQL,
                                ["date", "ticker"]),
    "latest_ratios": (cs.latest_ratios_query, cs.LATEST_RATIOS_SQL, ["ticker"]),
    "describe_metrics_by_ticker": (cs.describe_metrics_by_ticker_query, cs.DESCRIBE_METRICS_BY_TICKER_SQL,
                                   ["ticker", "metric"]),
    "ljung_box": (cs.ljung_box_query, cs.LJUNG_BOX_SQL, ["ticker", "metric"]),
    "correlation_matrix": (cs.correlation_matrix_query, cs.CORRELATION_MATRIX_SQL,
                           ["ticker", "metric_a", "metric_b"]),
    "average_correlation": (cs.average_correlation_query, cs.AVERAGE_CORRELATION_SQL,
                            ["metric_a", "metric_b"]),
    "valuation_history": (sh.valuation_history_query, sh.VALUATION_HISTORY_SQL, ["date", "ticker"]),
    "statement_revisions": (sh.statement_revisions_query, sh.STATEMENT_REVISIONS_SQL,
                            ["ticker", "statement", "period_type", "period_end", "item", "revision"]),
    "stream_price_ingest": (st.stream_price_ingest_query, pp.PRICE_TABLE_SQL, ["date", "ticker"]),
    "stream_monthly_dollar_volume": (st.stream_monthly_dollar_volume_query, st.MONTHLY_DOLLAR_VOLUME_SQL,
                                     ["month", "ticker"]),
    "stream_bar_quality_counts": (st.stream_bar_quality_counts_query, st.BAR_QUALITY_COUNTS_SQL,
                                  ["file_name"]),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, name, folder):
    query, sql, key = CASES[name]
    root = tables(folder)
    actual = query(spark, root).toPandas()
    expected = duck(root, sql)
    assert_frames_match(actual, expected, key)
