"""Seeded k-means, one independent fit per group (month).

``pyspark.ml`` k-means neither fits many groups at once nor accepts fixed
initial centres, so each month's rows go through Lloyd's iteration in a
grouped function.  A month holds only the liquid universe (fewer than 150
names by construction), so a group is small and bounded.

Rules: squared Euclidean distance on unscaled features; ties go to the lower
label; a centre left without members moves to the row furthest from its
own centre (that row leaves its old cluster); iteration stops when
assignments repeat or after ``max_iter`` rounds; a group with fewer rows
than centres gets NULL labels.  Rows are processed in ticker order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickframe.operators.grouped import grouped_apply

MAX_ITER = 300


def seeded_lloyd(x: np.ndarray, centres: np.ndarray, max_iter: int = MAX_ITER) -> np.ndarray:
    """Labels of Lloyd's iteration from the given initial centres.

    Each centre moves to the mean of all its members; a centre left without
    members moves to the row furthest from its own centre (several empty ones,
    in order, to the next furthest rows), which stays a member where it is."""
    k = centres.shape[0]
    centres = centres.astype("float64").copy()
    labels_prev = None
    labels = None
    for _ in range(max_iter):
        dist = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = np.argmin(dist, axis=1)
        if labels_prev is not None and np.array_equal(labels, labels_prev):
            break
        labels_prev = labels
        sums = np.zeros_like(centres)
        counts = np.zeros(k)
        np.add.at(sums, labels, x)
        np.add.at(counts, labels, 1)
        empty = np.flatnonzero(counts == 0)
        if len(empty):
            own = dist[np.arange(len(x)), labels]
            order = np.argsort(-own, kind="stable")
            for cluster, row in zip(empty, order):
                sums[cluster] = x[row]
                counts[cluster] = 1
        nonzero = counts > 0
        centres[nonzero] = sums[nonzero] / counts[nonzero, None]
    return labels


def rsi_seeded_centres(features: list[str], seeds=(30.0, 45.0, 55.0, 70.0),
                       seed_feature: str = "rsi") -> np.ndarray:
    """Initial centres: every feature 0 except the seed feature at the given levels."""
    centres = np.zeros((len(seeds), len(features)))
    centres[:, features.index(seed_feature)] = seeds
    return centres


def monthly_clusters(features_df: DataFrame, features: list[str], by: str = "date",
                     seeds=(30.0, 45.0, 55.0, 70.0), seed_feature: str = "rsi",
                     isolate_errors: bool = False) -> DataFrame:
    """Cluster label per (by, ticker) from an independent fit per group.
    ``isolate_errors`` as in :func:`~tickframe.operators.grouped.grouped_apply`."""
    centres = rsi_seeded_centres(features, seeds, seed_feature)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ticker", kind="mergesort").reset_index(drop=True)
        out = pd.DataFrame({by: pdf[by], "ticker": pdf["ticker"]})
        if len(pdf) < len(centres):
            out["cluster"] = pd.array([None] * len(pdf), dtype="Int32")
            return out
        labels = seeded_lloyd(pdf[features].to_numpy(dtype="float64"), centres)
        out["cluster"] = labels.astype("int32")
        return out

    schema = f"{by} date, ticker string, cluster int"
    return grouped_apply(features_df.select(by, "ticker", *features), [by], fit, schema, isolate_errors)
