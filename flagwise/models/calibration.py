"""Platt calibration of one-vs-one pair classifiers on cross-fitted margins.

For each pair ``(a, b)`` the margin ``f`` of a row comes from the pair's
classifier trained without the row's fold. The sigmoid
``P(a | f) = 1 / (1 + exp(A f + B))`` is fitted by Newton's method on the
smoothed targets of Platt (1999): ``(N_a + 1) / (N_a + 2)`` for rows of
``a`` and ``1 / (N_b + 2)`` for rows of ``b``. Every Newton step is one pass
that sums each pair's gradient and 2x2 Hessian over its rows, on the executors.
"""

from __future__ import annotations

import itertools
import logging

import numpy as np
from pyspark.sql import DataFrame

from flagwise.models.svm_fit import Problem, feature_matrix, partial_sums, run_pass

log = logging.getLogger("flagwise")


def _pair_index(pairs: list[tuple[int, int]]):
    index: dict[int, list[tuple[int, float]]] = {}
    for p, (a, b) in enumerate(pairs):
        index.setdefault(a, []).append((p, 1.0))
        index.setdefault(b, []).append((p, -1.0))
    return {k: (np.array([j for j, _ in v]), np.array([s for _, s in v])) for k, v in index.items()}


def platt_fit(
    rows: DataFrame,
    pairs: list[tuple[int, int]],
    problems: list[Problem],
    weights: np.ndarray,
    intercept: np.ndarray,
    counts: dict[int, int],
    iterations: int = 30,
) -> tuple[np.ndarray, np.ndarray]:
    """(A, B) per pair from out-of-fold margins; ``rows`` holds ``x``, ``cls`` and ``fold``."""
    n_pairs = len(pairs)
    model_of = {}
    for j, pr in enumerate(problems):
        model_of[(pr.class_a, pr.class_b, pr.fold)] = j
    index = _pair_index(pairs)
    n_pos = np.array([counts[a] for a, _ in pairs], dtype=float)
    n_neg = np.array([counts[b] for _, b in pairs], dtype=float)
    t_pos = (n_pos + 1.0) / (n_pos + 2.0)
    t_neg = 1.0 / (n_neg + 2.0)
    A = np.zeros(n_pairs)
    B = np.log((n_neg + 1.0) / (n_pos + 1.0))
    folds = sorted({pr.fold for pr in problems})
    lookup = np.full((n_pairs, max(folds) + 1), -1)
    for p, (a, b) in enumerate(pairs):
        for f in folds:
            lookup[p, f] = model_of[(a, b, f)]

    def stats(A_, B_):
        def run(batches):
            acc = np.zeros(n_pairs * 6)
            for batch in batches:
                x = feature_matrix(batch)
                cls, fold = batch.column("cls").to_numpy(), batch.column("fold").to_numpy()
                for k, f_out in itertools.product(np.unique(cls), folds):
                    rows_k = (cls == k) & (fold == f_out)
                    if int(k) not in index or not rows_k.any():
                        continue
                    ps, signs = index[int(k)]
                    js = lookup[ps, f_out]  # the models trained without the rows' fold
                    f = x[rows_k] @ weights[js].T + intercept[js]
                    t = np.where(signs > 0, t_pos[ps], t_neg[ps])[None, :]
                    z = f * A_[ps][None, :] + B_[ps][None, :]
                    p = np.where(z >= 0, np.exp(-z) / (1.0 + np.exp(-z)), 1.0 / (1.0 + np.exp(z)))
                    # Negative log-likelihood: t softplus(z) + (1 - t) softplus(-z).
                    loss = t * np.logaddexp(0.0, z) + (1.0 - t) * np.logaddexp(0.0, -z)
                    # d/dz of the loss is (t - p); d z/dA = f, d z/dB = 1.
                    d = t - p
                    h = p * (1.0 - p)
                    for col, vals in enumerate((loss, d * f, d, h * f * f, h * f, h)):
                        np.add.at(acc, ps * 6 + col, vals.sum(0))
            yield partial_sums(acc)

        return run_pass(rows, run, n_pairs * 6).reshape(n_pairs, 6)

    loss = None
    for _ in range(iterations):
        s = stats(A, B)
        loss_now = s[:, 0]
        if loss is not None:
            # A sum over many rows is only known up to rounding.
            worse = loss_now > loss + 1e-12 * (1.0 + loss)
            if worse.any():
                # Back off the pairs whose loss rose and retry them.
                A[worse] = (A[worse] + prev_A[worse]) / 2
                B[worse] = (B[worse] + prev_B[worse]) / 2
                continue
        g = s[:, 1:3]
        h = np.stack([np.stack([s[:, 3], s[:, 4]], -1), np.stack([s[:, 4], s[:, 5]], -1)], -2) + np.eye(2)[None] * 1e-12
        step = np.linalg.solve(h, g[..., None])[..., 0]
        prev_A, prev_B, loss = A.copy(), B.copy(), loss_now
        A = A - step[:, 0]
        B = B - step[:, 1]
        if np.abs(step).max() < 1e-9:
            break
    else:
        log.warning("calibration stopped after %d steps; its last step was %.2g", iterations, np.abs(step).max())
    return A, B


__all__ = ["platt_fit"]
