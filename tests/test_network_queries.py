"""Network queries against plain NumPy over the same tables."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from flagwise.functions.schema import HOUSING_FEATURES, HOUSING_TARGET
from flagwise.plans import networks


def tensors(folder, model_id):
    table = pd.read_parquet(os.path.join(folder, "net_weights.parquet"))
    table = table[table["model_id"] == model_id]
    return {r.tensor: np.asarray(r.values_, dtype=float).reshape(r.shape_) for r in table.rename(columns={"values": "values_", "shape": "shape_"}).itertuples()}


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def logits_of(sample, w):
    """The network applied to one sequence, step by step."""
    steps, layer = [np.asarray(s, dtype=float) for s in sample], 0
    while f"lstm.weight_ih_l{layer}" in w:
        w_in, w_state, b_in, b_state = (w[f"lstm.{n}_l{layer}"] for n in ("weight_ih", "weight_hh", "bias_ih", "bias_hh"))
        state = cell = np.zeros(w_state.shape[1])
        out = []
        for step in steps:
            enter, forget, new, leave = np.split(w_in @ step + b_in + w_state @ state + b_state, 4)
            cell = sigmoid(forget) * cell + sigmoid(enter) * np.tanh(new)
            state = sigmoid(leave) * np.tanh(cell)
            out.append(state)
        steps, layer = out, layer + 1
    return w["fc2.weight"] @ np.maximum(w["fc1.weight"] @ steps[-1] + w["fc1.bias"], 0) + w["fc2.bias"]


@pytest.fixture(scope="module")
def sequences(sf_small):
    """Clean sequences with their expected logits and loss."""
    w = tensors(sf_small, networks.LSTM_MODEL)
    table = pd.read_parquet(os.path.join(sf_small, "sequence_samples.parquet"))
    table = table[[not np.isnan(np.stack(x)).any() for x in table["x"]]].copy()
    table["logits"] = [logits_of(x, w) for x in table["x"]]
    table["loss"] = [np.log(np.exp(z).sum()) - z[y] for z, y in zip(table["logits"], table["y"], strict=True)]
    return table


def test_lstm_predictions(spark, sf_small, sequences):
    got = networks.lstm_predict(spark, sf_small).toPandas().sort_values("sample_id")
    want = sequences.sort_values("sample_id")
    assert got["sample_id"].tolist() == want["sample_id"].tolist()
    np.testing.assert_allclose(np.stack(got["logits"]), np.stack(want["logits"]), rtol=1e-9, atol=1e-9)
    assert got["predicted"].tolist() == [int(np.argmax(z)) for z in want["logits"]]


def test_cross_entropy_by_row_and_by_batch(spark, sf_small, sequences):
    test = sequences[sequences["split"] == "test"].sort_values(["shard", "position", "sample_id"])
    row = networks.cross_entropy(spark, sf_small).first()
    hits = [np.argmax(z) == y for z, y in zip(test["logits"], test["y"], strict=True)]
    assert (row["rows"], row["loss"], row["accuracy"]) == (len(test), pytest.approx(test["loss"].mean()), pytest.approx(100 * np.mean(hits)))
    batches = test["loss"].groupby(np.arange(len(test)) // 32).mean()
    row = networks.cross_entropy_batch_mean(spark, sf_small).first()
    assert (row["rows"], row["batches"], row["loss"]) == (len(test), len(batches), pytest.approx(batches.mean()))


def test_regression_error(spark, sf_small):
    w = tensors(sf_small, networks.MLP_MODEL)
    names = {layer: sorted(n for n in w if n.startswith(layer)) for layer in ("dense_1", "dense_2", "dense_3")}
    table = pd.read_parquet(os.path.join(sf_small, "housing_rows.parquet"))
    table = table[(table["split"] == "test") & table[[*HOUSING_FEATURES, HOUSING_TARGET]].notna().all(axis=1)]
    x = table[HOUSING_FEATURES].to_numpy(dtype=float)
    for layer, shape in zip(names, (np.tanh, sigmoid, lambda z: z), strict=True):
        bias, kernel = (w[n] for n in names[layer])
        x = shape(x @ kernel + bias)
    row = networks.regression_mse(spark, sf_small).first()
    assert row["rows"] == len(table)
    assert row["mse"] == pytest.approx(np.mean((table[HOUSING_TARGET] - x[:, 0]) ** 2))
