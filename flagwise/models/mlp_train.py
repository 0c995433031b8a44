"""Mini-batch gradient descent for the 8-8-4-1 dense regressor, sharded on Spark.

Rows are dealt to ``shards`` shards once, by a seeded hash, and kept there. Each
epoch puts every shard's rows in a new seeded order, which moves no row between
machines; every shard runs plain mini-batch gradient descent over its rows in
that order, starting from the current weights, and the driver averages the
shards' weights by row count (McMahan et al. 2017). Rows stream through a
shard, so its size doesn't bound the data. The number of shards is a parameter
and never follows from the number of rows: training is the same algorithm at
every size, and with one shard it is exactly sequential.

Inputs and target are standardised with training means and deviations (one
Spark aggregation), so the tanh layer does not saturate on raw magnitudes;
reported errors are in the target's own units. The same pass that trains a
shard also measures the incoming weights on the shard's test rows, so each
epoch costs one pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.operators.splits import seeded_hash

#: Shards that train side by side; more of them use more cores, and take fewer steps each.
SHARDS = 8
LAYERS = [(8, 8), (8, 4), (4, 1)]


def init_params(seed: int, sizes=LAYERS) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    params = {}
    for i, (n_in, n_out) in enumerate(sizes, start=1):
        limit = math.sqrt(6.0 / (n_in + n_out))
        params[f"dense_{i}/kernel"] = rng.uniform(-limit, limit, size=(n_in, n_out))
        params[f"dense_{i}/bias"] = np.zeros(n_out)
    return params


def forward(p, x):
    a1 = np.tanh(x @ p["dense_1/kernel"] + p["dense_1/bias"])
    a2 = 1.0 / (1.0 + np.exp(-(a1 @ p["dense_2/kernel"] + p["dense_2/bias"])))
    out = a2 @ p["dense_3/kernel"] + p["dense_3/bias"]
    return a1, a2, out[:, 0]


def sgd_step(p, x, y, rate):
    """One gradient step on the batch's mean squared error; returns the batch loss before it."""
    a1, a2, out = forward(p, x)
    err = out - y
    n = len(y)
    g_out = (2.0 / n) * err[:, None]
    g_k3 = a2.T @ g_out
    g_b3 = g_out.sum(0)
    g_a2 = g_out @ p["dense_3/kernel"].T
    g_z2 = g_a2 * a2 * (1.0 - a2)
    g_k2 = a1.T @ g_z2
    g_b2 = g_z2.sum(0)
    g_a1 = g_z2 @ p["dense_2/kernel"].T
    g_z1 = g_a1 * (1.0 - a1 * a1)
    g_k1 = x.T @ g_z1
    g_b1 = g_z1.sum(0)
    for name, g in (("dense_1/kernel", g_k1), ("dense_1/bias", g_b1), ("dense_2/kernel", g_k2),
                    ("dense_2/bias", g_b2), ("dense_3/kernel", g_k3), ("dense_3/bias", g_b3)):
        p[name] = p[name] - rate * g
    return float((err * err).mean())


def standardisation(train: DataFrame, features: Sequence[str], target: str) -> tuple[np.ndarray, np.ndarray, float, float]:
    aggs = []
    for c in list(features) + [target]:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = train.agg(*aggs).collect()[0]
    mu = np.array([r[f"m_{c}"] for c in features], dtype=float)
    sd = np.array([r[f"s_{c}"] or 1.0 for c in features], dtype=float)
    sd[sd == 0] = 1.0
    return mu, sd, float(r[f"m_{target}"]), float(r[f"s_{target}"] or 1.0)


def to_original_units(p, mu, sd, ym, ys):
    """Fold the standardisation into the weights so they score raw rows directly."""
    q = {k: v.copy() for k, v in p.items()}
    q["dense_1/kernel"] = p["dense_1/kernel"] / sd[:, None]
    q["dense_1/bias"] = p["dense_1/bias"] - (mu / sd) @ p["dense_1/kernel"]
    q["dense_3/kernel"] = p["dense_3/kernel"] * ys
    q["dense_3/bias"] = p["dense_3/bias"] * ys + ym
    return q


def dealt(data: DataFrame, shards: int, seed: int, epoch: int, key: str) -> DataFrame:
    """Deal rows to one partition for each shard, in an order of their own for the epoch."""
    tagged = data.withColumn("_order", seeded_hash(f"{seed}-{epoch}", [F.col(key)]))
    tagged = tagged.withColumn("_shard", F.pmod(F.col("_order"), F.lit(shards)).cast("int"))
    return tagged.repartitionById(shards, "_shard").sortWithinPartitions("_order", key)


def reordered(placed: DataFrame, epoch: int, key: str) -> DataFrame:
    """The rows of every shard in an order of their own for the epoch, without moving them to other shards."""
    return placed.withColumn("_order", F.xxhash64(F.lit(epoch), F.col(key))).sortWithinPartitions("_order", key)


def train_regressor(
    rows: DataFrame,
    features: Sequence[str],
    target: str,
    epochs: int = 1,
    rate: float = 0.1,
    batch: int = 64,
    seed: int = 42,
    key: str = "row_id",
    split: str = "split",
    shards: int = SHARDS,
):
    """Train on rows with ``split == 'train'``, measure on ``'test'``; returns (weights, history).

    ``weights`` score raw feature rows; ``history`` is one dict per epoch with
    ``epoch``, ``train_mse`` (mean of the epoch's batch losses) and
    ``test_mse`` (over all test rows after the epoch).
    """
    data = dealt(rows.select(key, split, *features, target), shards, seed, 0, key).persist(StorageLevel.MEMORY_AND_DISK)
    train = data.where(F.col(split) == "train")
    mu, sd, ym, ys = standardisation(train, features, target)
    params = init_params(seed)
    history = []
    feats = list(features)

    def epoch_pass(current, epoch, do_train):
        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            p = {k: v.copy() for k, v in current.items()}
            n_train = n_test = 0
            train_sse = test_sse = 0.0
            # Rows that don't fill a batch wait for the next part.
            xt, yt = np.empty((0, len(feats))), np.empty(0)
            for pdf in parts:
                x = (pdf[feats].to_numpy(dtype=float) - mu) / sd
                y = (pdf[target].to_numpy(dtype=float) - ym) / ys
                is_test = (pdf[split] == "test").to_numpy()
                if is_test.any():
                    _, _, out = forward(current, x[is_test])
                    test_sse += float((((out - y[is_test]) * ys) ** 2).sum())
                    n_test += int(is_test.sum())
                if do_train:
                    xt, yt = np.concatenate([xt, x[~is_test]]), np.concatenate([yt, y[~is_test]])
                    full = len(yt) - len(yt) % batch
                    for s in range(0, full, batch):
                        train_sse += sgd_step(p, xt[s : s + batch], yt[s : s + batch], rate) * batch
                    n_train += full
                    xt, yt = xt[full:], yt[full:]
            if len(yt):
                train_sse += sgd_step(p, xt, yt, rate) * len(yt)
                n_train += len(yt)
            flat = np.concatenate([p[k].ravel() for k in sorted(p)])
            yield pd.DataFrame(
                {"n_train": [n_train], "n_test": [n_test], "test_sse": [test_sse],
                 "train_sse": [float(train_sse * ys * ys)], "w": [flat.tolist()]}
            )

        got = reordered(data, epoch, key).mapInPandas(
            run, "n_train long, n_test long, test_sse double, train_sse double, w array<double>"
        ).collect()
        return got

    names = sorted(params)
    shapes = {k: params[k].shape for k in names}

    def unflatten(flat):
        out, i = {}, 0
        for k in names:
            size = int(np.prod(shapes[k]))
            out[k] = np.asarray(flat[i : i + size]).reshape(shapes[k])
            i += size
        return out

    pending_train = None
    for epoch in range(1, epochs + 2):
        got = epoch_pass(params, epoch, do_train=epoch <= epochs)
        n_te = sum(r["n_test"] for r in got)
        if pending_train is not None:
            history.append({"epoch": epoch - 1, "train_mse": pending_train, "test_mse": sum(r["test_sse"] for r in got) / max(n_te, 1)})
        if epoch > epochs:
            break
        n_tr = sum(r["n_train"] for r in got)
        avg = sum(np.asarray(r["w"]) * r["n_train"] for r in got) / max(n_tr, 1)
        params = unflatten(avg)
        pending_train = sum(r["train_sse"] for r in got) / max(n_tr, 1)
    data.unpersist()
    return to_original_units(params, mu, sd, ym, ys), history
