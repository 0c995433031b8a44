"""Two small fixed networks: a dense regressor and an LSTM sequence classifier.

Weights are stored one tensor per row (``tensor``, ``shape``, row-major
``values``). A network's tensors are bounded by its architecture, so they are
loaded on the driver and shipped with the task closure.

* The dense regressor (8 -> 8 tanh -> 4 sigmoid -> 1 linear) is small enough
  to inline as SQL expressions: scoring stays in generated JVM code.
* The LSTM (2 layers, hidden 64, 8 steps) runs in NumPy on Arrow batches of
  rows through a pandas UDF; rows never leave their partition.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_TENSORS = 64


def load_tensors(rows: DataFrame) -> dict[str, np.ndarray]:
    """Tensors of one network as arrays shaped by their ``shape`` column."""
    got = rows.dropDuplicates(["tensor"]).select("tensor", "shape", "values").limit(MAX_TENSORS + 1).collect()
    if not got:
        raise FileNotFoundError("network has no stored tensors")
    if len(got) > MAX_TENSORS:
        raise ValueError("too many tensors for one network")
    return {r["tensor"]: np.asarray(r["values"], dtype=np.float64).reshape(tuple(r["shape"])) for r in got}


# ----------------------------------------------------------------- dense net
MLP_LAYERS = [("dense_1", "tanh"), ("dense_2", "sigmoid"), ("dense_3", "linear")]


def _lit(v: float) -> str:
    text = repr(float(v))
    return f"({text}D)" if text.startswith("-") else f"{text}D"


def mlp_sql(tensors: dict[str, np.ndarray], inputs: Sequence[str]) -> str:
    """The regressor's prediction as one SQL expression over ``inputs`` (kernel is [in, out])."""
    current = [f"`{c}`" for c in inputs]
    for name, act in MLP_LAYERS:
        kernel = tensors[f"{name}/kernel"]
        bias = tensors[f"{name}/bias"]
        nxt = []
        for j in range(kernel.shape[1]):
            z = " + ".join(f"{_lit(kernel[i, j])} * {current[i]}" for i in range(kernel.shape[0]))
            z = f"({z} + {_lit(bias[j])})"
            if act == "tanh":
                z = f"tanh{z}"
            elif act == "sigmoid":
                z = f"(1D / (1D + exp(-{z})))"
            nxt.append(z)
        current = nxt
    if len(current) != 1:
        raise ValueError("the regressor must end in one output")
    return current[0]


def mlp_forward(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    h = np.tanh(x @ params["dense_1/kernel"] + params["dense_1/bias"])
    h = 1.0 / (1.0 + np.exp(-(h @ params["dense_2/kernel"] + params["dense_2/bias"])))
    return (h @ params["dense_3/kernel"] + params["dense_3/bias"])[:, 0]


# ---------------------------------------------------------------------- LSTM
def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * z))


def lstm_layer_names(tensors: dict[str, np.ndarray]) -> int:
    n = 0
    while f"lstm.weight_ih_l{n}" in tensors:
        n += 1
    return n


def lstm_forward(params: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    """Logits for a batch ``x`` shaped [N, T, F]; gates in order i, f, g, o; weights [out, in]."""
    n, steps, _ = x.shape
    layers = lstm_layer_names(params)
    seq = x
    for layer in range(layers):
        w_ih = params[f"lstm.weight_ih_l{layer}"]
        w_hh = params[f"lstm.weight_hh_l{layer}"]
        b = params[f"lstm.bias_ih_l{layer}"] + params[f"lstm.bias_hh_l{layer}"]
        hidden = w_hh.shape[1]
        h = np.zeros((n, hidden))
        c = np.zeros((n, hidden))
        pre_in = seq @ w_ih.T + b  # [N, T, 4H]
        outs = np.empty((n, steps, hidden))
        for t in range(steps):
            z = pre_in[:, t, :] + h @ w_hh.T
            i = _sigmoid(z[:, :hidden])
            f = _sigmoid(z[:, hidden : 2 * hidden])
            g = np.tanh(z[:, 2 * hidden : 3 * hidden])
            o = _sigmoid(z[:, 3 * hidden :])
            c = f * c + i * g
            h = o * np.tanh(c)
            outs[:, t, :] = h
        seq = outs
    last = seq[:, -1, :]
    hid = np.maximum(last @ params["fc1.weight"].T + params["fc1.bias"], 0.0)
    return hid @ params["fc2.weight"].T + params["fc2.bias"]


def lstm_logits_udf(params: dict[str, np.ndarray]) -> Callable[[Column], Column]:
    """A function from ``x array<array<float>>`` to ``logits array<double>``.

    Steps are flattened in the JVM, so that a sequence reaches Python as one flat array.
    """
    features = params["lstm.weight_ih_l0"].shape[1]

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(flat: pd.Series) -> pd.Series:
        if len(flat) == 0:
            return pd.Series([], dtype=object)
        x = np.stack(flat.to_numpy()).astype(np.float64).reshape(len(flat), -1, features)
        return pd.Series(list(lstm_forward(params, x)))

    return lambda x: logits(F.flatten(x))


def argmax_first(logits: Column) -> Column:
    """0-based index of the largest entry, the first one on ties."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("bigint")


def row_cross_entropy(logits: Column, label: Column) -> Column:
    """``log(sum(exp(logits))) - logits[label]``, shifted by the max for stability."""
    m = F.array_max(logits)
    lse = m + F.log(F.aggregate(logits, F.lit(0.0), lambda acc, v: acc + F.exp(v - m)))
    return lse - F.element_at(logits, (label + 1).cast("int"))


def has_nan(x: Column) -> Column:
    """True when any value of a nested sequence is NaN."""
    return F.exists(x, lambda step: F.exists(step, lambda v: F.isnan(v)))
