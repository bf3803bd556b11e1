"""The correlation and valuation studies against brute-force Python."""

from __future__ import annotations

import hashlib
import math
from html.parser import HTMLParser

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from helpers import assert_frames_match, tables
from tickframe.functions.distributions import t_quantile, t_two_sided_p
from tickframe.operators import metrics
from tickframe.plans import correlation_study as cs
from tickframe.plans import reference as rf
from tickframe.plans import valuation_study as vs
from tickframe.sources.tables import read_table


class FirstTable(HTMLParser):
    """Rows of cell texts of the first <table> of a page (stdlib parser)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth, self.done, self.rows, self.cell = 0, False, [], None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "table":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag in ("td", "th"):
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "table":
            self.depth -= 1
            self.done = self.depth == 0
        elif self.depth and tag in ("td", "th") and self.cell is not None:
            self.rows[-1].append(" ".join("".join(self.cell).split()))
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def expected_members(pages: pd.DataFrame) -> pd.DataFrame:
    best = {}
    for page in pages.sort_values(["fetched_at", "page_id"]).itertuples():
        parser = FirstTable()
        parser.feed(page.html)
        header, *body = parser.rows
        for cells in body:
            rec = dict(zip(header, cells))
            ticker = rec["Symbol"].upper().replace(".", "-")
            sector = rec.get("GICS Sector") or None
            best[ticker] = {
                "ticker": ticker, "security": rec.get("Security") or None,
                "sector": " ".join(w.capitalize() for w in sector.split()) if sector else None,
                "sub_industry": rec.get("GICS Sub-Industry") or None,
                "date_added": pd.to_datetime(rec["Date added"]).date() if rec.get("Date added") else None,
                "cik": int(rec["CIK"]) if rec.get("CIK") else None,
            }
    return pd.DataFrame(best.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_member_pages_parse_like_a_real_html_parser(spark, folder):
    pages = read_table(spark, tables(folder), "listing_pages")
    actual = rf.parse_constituent_pages_query(spark, tables(folder)).toPandas()
    expected = expected_members(pages.toPandas())
    assert_frames_match(actual, expected, ["ticker"])


def md5_order(values, seed="42"):
    return sorted(values, key=lambda v: (hashlib.md5((seed + v).encode()).hexdigest(), v))


def test_sample_and_split_are_seeded_hash_orders(spark):
    root = tables("sf0.01")
    members = rf.members(spark, root).toPandas()
    sample = cs.sample_tickers_query(spark, root).toPandas().sort_values("pick")
    assert list(sample["ticker"]) == md5_order(list(members["ticker"]))[:5]
    assert list(sample["pick"]) == [1, 2, 3, 4, 5]
    split = cs.train_test_split_query(spark, root).toPandas()
    dates = [d.isoformat() for d in split["date"]]
    test = set(md5_order(dates)[: math.ceil(0.2 * len(dates))])
    assert {d.isoformat() for d in split.loc[split.is_test, "date"]} == test


def test_split_by_correlation_with_ties(spark):
    rows = [("a", 0.5), ("b", 0.5), ("c", 0.1), ("d", 0.0), ("e", -0.2), ("f", None), ("g", -0.2), ("h", 0.9)]
    df = spark.createDataFrame(rows, "feature string, correlation double")
    out = dict(cs.split_by_correlation(df).select("feature", "group").collect())
    # n = 7 with a correlation, in the order h a b c d e g: the first is 'high', the last five 'low'
    assert out == {"h": "high", **dict.fromkeys("bcdeg", "low")}


def test_correlations_that_differ_by_rounding_are_tied(spark):
    rows = [("pe", 0.5 + 4e-15), ("pb", 0.5), ("x", 0.1), ("y", -0.1)]
    out = cs.split_by_correlation(spark.createDataFrame(rows, "feature string, correlation double")).collect()
    assert {r.feature: r.group for r in out} == {"pb": "high", "pe": "low", "x": "low", "y": "low"}


def brute_force_fit(train: pd.DataFrame, test: pd.DataFrame, features: list[str]):
    x = np.column_stack([np.ones(len(train)), train[features].to_numpy()]) if features else np.ones((len(train), 1))
    coef = np.linalg.pinv(x) @ train["target"].to_numpy()
    xt = np.column_stack([np.ones(len(test)), test[features].to_numpy()]) if features else np.ones((len(test), 1))
    pred = xt @ coef
    y = test["target"].to_numpy()
    return 1 - ((y - pred) ** 2).sum() / ((y - y.mean()) ** 2).sum(), np.abs(y - pred).mean()


@pytest.fixture(scope="module")
def study(spark):
    root = tables("sf0.01")
    basic = cs.study_matrix(spark, root)
    extended = cs.study_matrix(spark, root, extended=True)
    return basic, extended


def wide(long: pd.DataFrame, split: pd.DataFrame) -> pd.DataFrame:
    w = long.pivot(index=["date", "target"], columns="feature", values="value").reset_index()
    return w.merge(split, on="date")


def test_correlation_scenarios_match_least_squares(study):
    basic, _ = study
    split = cs.train_test_split(basic).toPandas()
    groups = cs.split_by_correlation(cs.target_correlation(basic)).toPandas()
    w = wide(basic.toPandas(), split)
    train, test = w[~w.is_test], w[w.is_test]
    high = sorted(groups.loc[groups.group == "high", "feature"])
    both = sorted(groups["feature"])
    out = cs.correlation_scenarios(basic, cs.split_by_correlation(cs.target_correlation(basic)),
                                   cs.train_test_split(basic)).toPandas().set_index("scenario")
    r2_h, mae_h = brute_force_fit(train, test, high)
    r2_b, mae_b = brute_force_fit(train, test, both)
    assert np.isclose(out.loc["high_only", "r2"], r2_h, rtol=1e-6)
    assert np.isclose(out.loc["high_plus_low", "mae"], mae_b, rtol=1e-6)
    assert np.isclose(out.loc["high_plus_low", "r2_gain"], r2_b - r2_h, atol=1e-8)
    assert np.isclose(out.loc["high_plus_low", "mae_reduction"], mae_h - mae_b, atol=1e-10)
    assert out.loc["high_only", "num_features"] == len(high)


def test_feature_ablation_matches_least_squares(study):
    _, extended = study
    split = cs.train_test_split(extended).toPandas()
    long = extended.toPandas()
    w = wide(long, split)
    train, test = w[~w.is_test], w[w.is_test]
    metric = dict(zip(long.feature, long.metric))
    out = cs.feature_ablation(extended, cs.train_test_split(extended)).toPandas().set_index("model")
    for model, chosen_metrics in cs.ABLATION_MODELS:
        chosen = sorted(f for f in metric if metric[f] in chosen_metrics)
        r2, mae = brute_force_fit(train, test, chosen)
        assert np.isclose(out.loc[model, "r2"], r2, rtol=1e-6, atol=1e-9), model
        assert np.isclose(out.loc[model, "mae"], mae, rtol=1e-6), model
        corr = w[chosen].corr().to_numpy()
        off = np.abs(corr[np.triu_indices(len(chosen), 1)])
        expected = off.mean() if len(chosen) > 1 and np.isfinite(off).all() else None
        if expected is None:
            assert out.loc[model, "avg_correlation"] is None or np.isnan(out.loc[model, "avg_correlation"])
        else:
            assert np.isclose(out.loc[model, "avg_correlation"], expected, rtol=1e-6), model


@pytest.fixture(scope="module")
def snapshot(spark):
    return vs.snapshot(spark, tables("sf0.1"))


def sequential_filter(df: pd.DataFrame) -> pd.DataFrame:
    kept = df.copy()
    for c in ["pe", "pb", "return_pct"]:
        m, s = kept[c].mean(), kept[c].std(ddof=1)
        kept = kept[(kept[c] >= m - 3 * s) & (kept[c] <= m + 3 * s)]
    return kept


def test_outlier_filter_and_regressions(spark, snapshot):
    snap = snapshot.toPandas()
    snap["return_pct"] = snap["return_1y"] * 100
    expected = sequential_filter(snap[["ticker", "pe", "pb", "return_pct", "sector"]])
    filtered = vs.valuation_outlier_filter(snapshot)
    assert_frames_match(filtered.toPandas(), expected.reset_index(drop=True), ["ticker"])
    reg = vs.market_valuation_regression(filtered).toPandas()
    for model, xs in vs.MODELS:
        x = np.column_stack([np.ones(len(expected)), expected[xs].to_numpy()])
        y = expected["return_pct"].to_numpy()
        coef, *_ = np.linalg.lstsq(x, y, rcond=None)
        dof = len(y) - len(xs) - 1
        s2 = ((y - x @ coef) ** 2).sum() / dof
        se = np.sqrt(np.diag(s2 * np.linalg.inv(x.T @ x)))
        got = reg[reg.model == model].set_index("term").loc[["const", *xs]]
        assert np.allclose(got["coef"], coef, rtol=1e-7)
        assert np.allclose(got["std_err"], se, rtol=1e-7)
        t = coef / se
        assert np.allclose(got["p_value"], [t_two_sided_p(v, dof) for v in t], rtol=1e-9)
        q = t_quantile(0.975, dof)
        assert np.allclose(got["ci_low"], coef - q * se, rtol=1e-7)


def test_student_t_tail_and_quantile():
    # tail by numerical integration of the density, as an independent check
    for t, dof in [(2.0, 10), (0.5, 3), (3.1, 40)]:
        grid = np.linspace(t, 400, 2_000_001)
        dens = (math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
                * (1 + grid ** 2 / dof) ** (-(dof + 1) / 2))
        tail = 2 * np.trapezoid(dens, grid)
        assert abs(t_two_sided_p(t, dof) - tail) < 1e-6
    assert abs(t_quantile(0.975, 10) - 2.228138851986) < 1e-9


def test_sector_study_and_box_stats(spark, snapshot):
    filtered = vs.valuation_outlier_filter(snapshot)
    study = vs.sector_valuation_study(filtered).toPandas()
    rows = filtered.toPandas().dropna(subset=["sector"])
    counts = rows.groupby("sector").size()
    assert set(study["sector"]) == set(counts[counts > 10].index)
    for _, r in study.iterrows():
        g = rows[rows.sector == r.sector]
        x = np.column_stack([np.ones(len(g)), g[["pe", "pb"]].to_numpy()])
        coef, *_ = np.linalg.lstsq(x, g["return_pct"].to_numpy(), rcond=None)
        assert r.pe_coef == round(coef[1], 4) or abs(r.pe_coef - coef[1]) < 5e-5
    snap = snapshot.toPandas().dropna(subset=["sector", "return_1y"])
    box = vs.sector_box_stats(snapshot).toPandas().set_index("sector")
    for sector, g in snap.groupby("sector"):
        v = g["return_1y"].to_numpy()
        q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        b = box.loc[sector]
        assert np.isclose(b.q1, q1) and np.isclose(b["median"], med) and np.isclose(b.q3, q3)
        assert b.whisker_low == v[v >= lo].min() and b.whisker_high == v[v <= hi].max()
        assert b.outliers == ((v < v[v >= lo].min()) | (v > v[v <= hi].max())).sum()


def test_describe_and_profile(spark, snapshot):
    snap = snapshot.toPandas()
    desc = vs.describe_valuation(snapshot).toPandas().set_index("metric")
    for m in vs.SNAPSHOT_METRICS:
        v = snap[m].dropna()
        assert desc.loc[m, "count"] == len(v)
        assert np.isclose(desc.loc[m, "mean"], v.mean()) and np.isclose(desc.loc[m, "q75"], v.quantile(0.75))
    prof = vs.profile_columns(snapshot).toPandas().set_index("column")
    for c in snap.columns:
        assert prof.loc[c, "non_null"] == snap[c].notna().sum() and prof.loc[c, "rows"] == len(snap)


def test_csv_report_round_trip(spark):
    root = tables("sf0.01")
    back = vs.export_valuation_report_query(spark, root).toPandas()
    assert_frames_match(back, vs.snapshot(spark, root).toPandas(), ["ticker"], rtol=0, atol=0)


def test_approximate_quartiles_stay_within_rank_error(spark):
    long = metrics.to_long(cs.historical_metrics_query(spark, tables("sf0.01")), ["date", "ticker"],
                           metrics.METRICS)
    approx = metrics.describe(long, ["ticker", "metric"], approximate=True).toPandas()
    values = long.where(F.col("value").isNotNull()).toPandas()
    for (ticker, metric), g in values.groupby(["ticker", "metric"]):
        v = np.sort(g["value"].to_numpy())
        row = approx[(approx.ticker == ticker) & (approx.metric == metric)].iloc[0]
        for q, col in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
            ranks = np.flatnonzero(v == row[col])
            assert len(ranks), "an approximate quartile is an observed value"
            exact = q * (len(v) - 1)
            assert np.min(np.abs(ranks - exact)) <= 0.01 * len(v) + 1
