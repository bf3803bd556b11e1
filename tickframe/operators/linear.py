"""Least-squares fits on a wide feature matrix, from distributed moments.

The design follows Spark ML's normal-equation solver: tree aggregates on
the JVM compute the count, means and the covariance of every pair of
columns, which is all a least-squares fit with intercept needs; only that
``p x p`` summary reaches the driver, where the minimum-norm solution is
found.  Scoring is a column expression with the fitted coefficients as
literals, evaluated inside whole-stage codegen over the rows.

The summary is quadratic in the number of columns, so this is meant for
screened matrices (tens of features), not for the raw panel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.operators.regression import min_norm_fit


def qcol(name: str) -> Column:
    """A column whose name may hold characters such as '-'."""
    return F.col(f"`{name}`")


@dataclass
class Moments:
    """Count, means and population covariance matrix of named columns."""
    columns: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray  # population covariance (divisor n)

    def index(self, names: list[str]) -> list[int]:
        return [self.columns.index(c) for c in names]

    def correlation(self, a: str, b: str) -> float | None:
        i, j = self.columns.index(a), self.columns.index(b)
        den = self.cov[i, i] * self.cov[j, j]
        if self.n < 2 or not np.isfinite(den) or den <= 0:
            return None
        return float(self.cov[i, j] / np.sqrt(den))


def moments(wide: DataFrame, columns: list[str]) -> Moments:
    """Count, means and population covariances of ``columns``.

    Spark ML's ``Summarizer`` (count, mean, variance) and ``Correlation``
    aggregate the assembled vectors on the JVM with tree aggregation; only
    the p-vectors and the p x p matrix come back."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer

    p = len(columns)
    names = [f"c{i}" for i in range(p)]
    plain = wide.select(*[qcol(c).alias(n) for c, n in zip(columns, names)])
    vectors = VectorAssembler(inputCols=names, outputCol="v", handleInvalid="skip")
    assembled = vectors.transform(plain).select("v")
    stats = Summarizer.metrics("count", "mean", "variance").summary(F.col("v"))
    summary = assembled.select(stats.alias("s")).first()["s"]
    n = int(summary["count"])
    if n == 0:
        return Moments(list(columns), 0, np.full(p, np.nan), np.full((p, p), np.nan))
    mean = np.asarray(summary["mean"].toArray(), dtype="float64")
    var = np.asarray(summary["variance"].toArray(), dtype="float64") * ((n - 1) / n if n > 1 else 0.0)
    sd = np.sqrt(np.clip(var, 0, None))
    if n > 1 and (sd > 0).sum() > 1:
        corr = np.asarray(Correlation.corr(assembled, "v").first()[0].toArray(), dtype="float64")
    else:
        corr = np.eye(p)
    corr = np.where(np.isfinite(corr), corr, 0.0)
    cov = corr * np.outer(sd, sd)
    np.fill_diagonal(cov, var)
    return Moments(list(columns), n, mean, cov)


@dataclass
class LinearFit:
    """Intercept and slopes of a least-squares fit, scored as a column expression."""
    features: list[str]
    intercept: float
    coef: list[float]

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for name, c in zip(self.features, self.coef):
            expr = expr + F.lit(float(c)) * qcol(name)
        return expr


def fit_min_norm(m: Moments, target: str, features: list[str]) -> LinearFit:
    """Least squares of ``target`` on an intercept and ``features``; the
    minimum-norm solution when the features are collinear.  With no
    features the fit is the target's mean."""
    y = m.columns.index(target)
    if not features:
        return LinearFit([], float(m.mean[y]), [])
    x = m.index(features)
    sxx = m.cov[np.ix_(x, x)] * m.n
    sxy = m.cov[x, y] * m.n
    beta = min_norm_fit(sxx, sxy)
    intercept = float(m.mean[y] - m.mean[x] @ beta)
    return LinearFit(list(features), intercept, [float(b) for b in beta])


def holdout_scores(test: DataFrame, target: str, fits: dict[str, LinearFit]) -> DataFrame:
    """One row per fit: r2 about the test mean (may be negative) and mean
    absolute error, from one aggregate over the test rows."""
    y = qcol(target)
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop(y).alias("var_y")]
    for i, fit in enumerate(fits.values()):
        e = y - fit.prediction()
        aggs += [F.avg(e * e).alias(f"mse{i}"), F.avg(F.abs(e)).alias(f"mae{i}")]
    scored = test.agg(*aggs)
    rows = [F.struct(F.lit(name).alias("name"),
                     F.lit(len(fit.features)).cast("bigint").alias("num_features"),
                     (1 - F.try_divide(F.col(f"mse{i}"), F.col("var_y"))).alias("r2"),
                     F.col(f"mae{i}").alias("mae"))
            for i, (name, fit) in enumerate(fits.items())]
    return scored.select(F.inline(F.array(*rows)))
