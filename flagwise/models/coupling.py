"""Class probabilities from pairwise probabilities (Wu, Lin and Weng 2004, method 2).

For one row, with ``r_ab`` the calibrated probability of class ``a`` against
``b``, the probabilities ``p`` minimise
``sum_a sum_{b != a} (r_ba p_a - r_ab p_b)^2`` subject to ``sum(p) = 1``.
That is the quadratic form ``p' Q p`` with ``Q_aa = sum_b r_ba^2`` and
``Q_ab = -r_ba r_ab``; its minimiser solves the bordered linear system
``[[Q, 1], [1', 0]] [p; mu] = [0; 1]``.

Only the features reach Python. Margins and the small linear solve of each row
run in NumPy, for a few hundred rows at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagwise.models.ovo import OneVsOneModel

CLIP = 1e-7
SLICE = 512


def couple(margins: np.ndarray, pair_a: np.ndarray, pair_b: np.ndarray, A: np.ndarray, B: np.ndarray, k: int) -> np.ndarray:
    """Rows of class probabilities for a matrix of pair margins (rows x pairs).

    ``pair_a``/``pair_b`` are class indices ``0..k-1`` of each pair.
    """
    n = margins.shape[0]
    r_ab = 1.0 / (1.0 + np.exp(margins * A[None, :] + B[None, :]))
    r_ab = np.clip(r_ab, CLIP, 1.0 - CLIP)
    r_ba = 1.0 - r_ab
    q = np.zeros((n, k + 1, k + 1))
    idx = np.arange(n)
    for p in range(len(pair_a)):
        a, b = pair_a[p], pair_b[p]
        q[idx, a, a] += r_ba[:, p] ** 2
        q[idx, b, b] += r_ab[:, p] ** 2
        off = -r_ba[:, p] * r_ab[:, p]
        q[idx, a, b] += off
        q[idx, b, a] += off
    q[:, :k, k] = 1.0
    q[:, k, :k] = 1.0
    rhs = np.zeros((n, k + 1))
    rhs[:, k] = 1.0
    sol = np.linalg.solve(q, rhs[..., None])[..., 0]
    return sol[:, :k]


def pairwise_coupling(model: OneVsOneModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per (input row, model class) with the coupled class probability."""
    if model.prob_a is None:
        raise ValueError("the model has no sigmoid calibration parameters")
    classes = model.classes
    index = {c: i for i, c in enumerate(classes)}
    pair_a = np.array([index[int(c)] for c in model.class_a])
    pair_b = np.array([index[int(c)] for c in model.class_b])
    A = model.prob_a.astype(float)
    B = model.prob_b.astype(float)
    k = len(classes)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def probabilities(*features: pd.Series) -> pd.Series:
        x = np.stack([values.to_numpy(dtype=np.float64) for values in features], axis=1)
        # A few rows at a time: each needs a matrix of classes x classes and all its pairs' margins.
        parts = (x[start : start + SLICE] @ model.weights.T + model.intercept for start in range(0, len(x), SLICE))
        return pd.Series([row for part in parts for row in couple(part, pair_a, pair_b, A, B, k)], dtype=object)

    model.check_input(df)
    class_lits = F.array(*[F.lit(int(c)).cast("bigint") for c in classes])
    with_p = df.select(*keep, probabilities(*[F.col(f"`{name}`").cast("double") for name in model.feature_names]).alias("_p"))
    return with_p.select(
        *keep,
        F.posexplode("_p").alias("_i", "probability"),
    ).select(*keep, F.element_at(class_lits, F.col("_i") + 1).alias("class"), "probability")


def predict_with_probabilities(model: OneVsOneModel, df: DataFrame, keep: Sequence[str], width: int) -> DataFrame:
    """``keep`` columns, ``predicted_class`` by vote, and ``probabilities`` of the classes ``0`` to ``width - 1``.

    Classes that the model never saw have a probability of 0.
    """
    if model.prob_a is None:
        raise ValueError("the model has no sigmoid calibration parameters")
    classes = np.array(model.classes)
    pair_a, pair_b = np.searchsorted(classes, model.class_a), np.searchsorted(classes, model.class_b)

    @F.pandas_udf("class long, probabilities array<double>")
    def scored(*features: pd.Series) -> pd.DataFrame:
        x = np.stack([values.to_numpy(dtype=np.float64) for values in features], axis=1)
        found = np.zeros((len(x), width))
        if len(x):
            coupled = couple(x @ model.weights.T + model.intercept, pair_a, pair_b, model.prob_a, model.prob_b, len(classes))
            found[:, classes] = np.maximum(coupled, 0)
            found /= found.sum(axis=1, keepdims=True)
        return pd.DataFrame({"class": model.winners(list(x.T))[0], "probabilities": list(found)})

    best = scored(*[F.col(f"`{name}`").cast("double") for name in model.feature_names])
    return df.select(*keep, best.alias("_s")).select(*keep, F.col("_s.class").alias("predicted_class"), "_s.probabilities")
