"""Laws every job keeps: results ignore input row order and file layout,
and no plan holds a Cartesian product, a nested-loop join or a
row-at-a-time Python function."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from helpers import assert_frames_match, tables
from tickframe.plans import correlation_study as cs
from tickframe.plans import features as fp
from tickframe.plans import prices as pp
from tickframe.plans import reference as rf
from tickframe.plans import strategy as sp
from tickframe.plans import valuation_study as vs
from tickframe.streaming import jobs as st


def shuffled_copy(folder: str, seed: int, files: int) -> str:
    """The same tables with every table's rows permuted and split into
    several files."""
    out = tempfile.mkdtemp(prefix="shuffled-")
    rng = np.random.default_rng(seed)
    for name in os.listdir(folder):
        if not name.endswith(".parquet"):
            continue
        table = pq.read_table(os.path.join(folder, name))
        table = table.take(rng.permutation(table.num_rows))
        os.makedirs(os.path.join(out, name))
        bounds = np.linspace(0, table.num_rows, files + 1).astype(int)
        for i in range(files):
            pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                           os.path.join(out, name, f"part-{i}.parquet"))
    return out


@pytest.mark.parametrize("query,key", [
    (pp.load_price_history_query, ["date", "ticker"]),
    (fp.daily_indicators_query, ["date", "ticker"]),
    (fp.horizon_returns_query, ["date", "ticker"]),
    (cs.historical_metrics_query, ["date", "ticker"]),
    (rf.parse_constituent_pages_query, ["ticker"]),
    (rf.company_info_fields_query, ["ticker"]),
])
def test_results_ignore_row_order_and_layout(spark, query, key):
    base = query(spark, tables("odd")).toPandas()
    for seed, files in [(1, 3), (2, 7)]:
        again = query(spark, shuffled_copy(tables("odd"), seed, files)).toPandas()
        assert_frames_match(again, base, key, rtol=1e-12, atol=1e-12)


FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]

PLANNED = {
    "load_price_history": pp.load_price_history_query,
    "daily_log_returns": pp.daily_log_returns_query,
    "price_history_coverage": pp.price_history_coverage_query,
    "build_features": fp.features_query,
    "rolling_factor_betas": fp.rolling_factor_betas_query,
    "cluster_selection": sp.cluster_selection_query,
    "expected_returns": sp.expected_returns_query,
    "cluster_strategy_returns": sp.cluster_strategy_returns_query,
    "strategy_vs_benchmark": sp.strategy_vs_benchmark_query,
    "correlation_matrix": cs.correlation_matrix_query,
    "ljung_box": cs.ljung_box_query,
    "feature_matrix": cs.feature_matrix_query,
    "valuation_outlier_filter": vs.valuation_outlier_filter_query,
    "sector_box_stats": vs.sector_box_stats_query,
    "sector_member_counts": rf.sector_member_counts_query,
    "stream_monthly_dollar_volume": st.stream_monthly_dollar_volume_query,
}


@pytest.mark.parametrize("name", sorted(PLANNED))
def test_plans_have_no_cartesian_products_or_row_udfs(spark, name):
    df = PLANNED[name](spark, tables("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"
