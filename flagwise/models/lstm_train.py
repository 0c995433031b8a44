"""Training of the LSTM sequence classifier with Adam, sharded on Spark.

Network: stacked LSTM (gates i, f, g, o; weights [out, in]; both bias
vectors), the last step's top hidden state -> linear 16 -> ReLU -> linear K.
Dropout (0.2 by default) is applied between LSTM layers and after the ReLU
while training only. Backpropagation through time is written out in NumPy.

As for the dense regressor, rows are dealt to shards once and reordered in them
for every epoch; each shard runs mini-batch Adam from the current weights and
moments on rows that stream through; weights and moments are then averaged by row
count, summed on the executors. Of a short table, a mini-batch is dealt to the
shards, each stepping on its part of it, so that an epoch has as many steps as
with one shard. Where every shard gets enough steps anyway, it steps on whole
mini-batches of its own, so that the shards divide the work; the longer the table,
the more shards there are, so that none of them takes longer.
The same pass first measures the incoming weights (without dropout) on the
shard's train and test rows, so every epoch is one pass over the data. One
shard is exactly sequential training.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.models.mlp_train import dealt, reordered
from flagwise.models.svm_fit import feature_matrix, partial_sums, run_pass

#: Shards that train side by side; large tables have one for every ``ENOUGH_STEPS`` whole mini-batches.
SHARDS = 4
#: Steps of an epoch in each shard from which on a shard's steps take more rows, up to a whole mini-batch.
ENOUGH_STEPS = 500
#: Sequences that are scored at once.
SCORED = 128


def init_lstm(n_in: int, hidden: int, layers: int, dense: int, classes: int, seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    p = {}
    k = 1.0 / math.sqrt(hidden)
    for layer in range(layers):
        width = n_in if layer == 0 else hidden
        p[f"lstm.weight_ih_l{layer}"] = rng.uniform(-k, k, (4 * hidden, width))
        p[f"lstm.weight_hh_l{layer}"] = rng.uniform(-k, k, (4 * hidden, hidden))
        p[f"lstm.bias_ih_l{layer}"] = rng.uniform(-k, k, 4 * hidden)
        p[f"lstm.bias_hh_l{layer}"] = rng.uniform(-k, k, 4 * hidden)
    k1 = 1.0 / math.sqrt(hidden)
    p["fc1.weight"] = rng.uniform(-k1, k1, (dense, hidden))
    p["fc1.bias"] = rng.uniform(-k1, k1, dense)
    k2 = 1.0 / math.sqrt(dense)
    p["fc2.weight"] = rng.uniform(-k2, k2, (classes, dense))
    p["fc2.bias"] = rng.uniform(-k2, k2, classes)
    return p


def _tanh(z: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """The hyperbolic tangent by way of ``exp``, which NumPy computes several times faster."""
    with np.errstate(over="ignore"):
        out = np.exp(np.multiply(z, -2, out=out), out=out)
    out += 1
    np.divide(2, out, out=out)
    out -= 1
    return out


def _forward(p, x, rng=None, dropout: float = 0.0):
    """Logits of a batch in the precision of ``x``, and what their gradient needs."""
    n, steps, _ = x.shape
    kind = x.dtype
    layers = sum(name.startswith("lstm.weight_ih_l") for name in p)

    def kept(shape):
        return (rng.random(shape, dtype=np.float32) >= dropout).astype(kind) / kind.type(1.0 - dropout)

    drops = dropout > 0 and rng is not None
    caches = []
    seq = np.ascontiguousarray(x.transpose(1, 0, 2))  # steps come first
    for layer in range(layers):
        w_ih, w_hh = p[f"lstm.weight_ih_l{layer}"], p[f"lstm.weight_hh_l{layer}"]
        hd = w_hh.shape[1]
        mask = kept(seq.shape) if layer > 0 and drops else None
        if mask is not None:
            seq = seq * mask
        # sigmoid(z) is tanh(z / 2) / 2 + 1 / 2, so one tanh serves all four gates.
        half = np.repeat(np.array([0.5, 0.5, 1.0, 0.5], dtype=kind), hd)
        acts = (seq.reshape(steps * n, -1) @ w_ih.T + (p[f"lstm.bias_ih_l{layer}"] + p[f"lstm.bias_hh_l{layer}"])).reshape(steps, n, 4 * hd)
        hs, cs = np.zeros((steps + 1, n, hd), dtype=kind), np.zeros((steps + 1, n, hd), dtype=kind)
        tcs = np.empty((steps, n, hd), dtype=kind)
        for t in range(steps):
            a = acts[t]
            a += hs[t] @ w_hh.T
            a *= half
            _tanh(a, out=a)
            a *= half
            a += 1 - half
            cs[t + 1] = a[:, hd : 2 * hd] * cs[t] + a[:, :hd] * a[:, 2 * hd : 3 * hd]
            _tanh(cs[t + 1], out=tcs[t])
            np.multiply(a[:, 3 * hd :], tcs[t], out=hs[t + 1])
        caches.append((seq, mask, acts, hs, cs, tcs))
        seq = hs[1:]
    last = seq[-1]
    u1 = last @ p["fc1.weight"].T + p["fc1.bias"]
    m1 = kept(u1.shape) if drops else np.ones_like(u1)
    a1d = np.maximum(u1, 0) * m1
    return a1d @ p["fc2.weight"].T + p["fc2.bias"], (caches, last, u1, m1, a1d)


def loss_and_grads(p, x, y, rng=None, dropout: float = 0.0):
    """Mean cross-entropy of a batch and the gradient of every tensor, in the precision of ``x``."""
    logits, (caches, last, u1, m1, a1d) = _forward(p, x, rng, dropout)
    n, steps, _ = x.shape
    kind = x.dtype
    mx = logits.max(1, keepdims=True)
    ex = np.exp(logits - mx)
    total = ex.sum(1, keepdims=True)
    loss = float((np.log(total[:, 0]) + mx[:, 0] - logits[np.arange(n), y]).mean())
    dlog = ex / total
    dlog[np.arange(n), y] -= 1
    dlog /= n
    du1 = (dlog @ p["fc2.weight"]) * m1 * (u1 > 0)
    g = {"fc2.weight": dlog.T @ a1d, "fc2.bias": dlog.sum(0), "fc1.weight": du1.T @ last, "fc1.bias": du1.sum(0)}
    dseq = np.zeros((steps, *last.shape), dtype=kind)
    dseq[-1] = du1 @ p["fc1.weight"]
    for layer in reversed(range(len(caches))):
        seq_in, mask, acts, hs, cs, tcs = caches[layer]
        w_ih, w_hh = p[f"lstm.weight_ih_l{layer}"], p[f"lstm.weight_hh_l{layer}"]
        hd = w_hh.shape[1]
        dz = acts * (1 - acts)
        dz[:, :, 2 * hd : 3 * hd] = 1 - acts[:, :, 2 * hd : 3 * hd] ** 2
        through = acts[:, :, 3 * hd :] * (1 - tcs * tcs)
        dh_rec = dc_rec = np.zeros((n, hd), dtype=kind)
        for t in reversed(range(steps)):
            a, d = acts[t], dz[t]
            dh = dseq[t] + dh_rec
            dc = dc_rec + dh * through[t]
            d[:, :hd] *= dc * a[:, 2 * hd : 3 * hd]
            d[:, hd : 2 * hd] *= dc * cs[t]
            d[:, 2 * hd : 3 * hd] *= dc * a[:, :hd]
            d[:, 3 * hd :] *= dh * tcs[t]
            dc_rec = dc * a[:, hd : 2 * hd]
            dh_rec = d @ w_hh
        flat = dz.reshape(steps * n, -1)
        g[f"lstm.weight_ih_l{layer}"] = flat.T @ seq_in.reshape(steps * n, -1)
        g[f"lstm.weight_hh_l{layer}"] = flat.T @ hs[:-1].reshape(steps * n, -1)
        g[f"lstm.bias_ih_l{layer}"] = g[f"lstm.bias_hh_l{layer}"] = flat.sum(0)
        if layer:
            dseq = (flat @ w_ih).reshape(steps, n, -1)
            if mask is not None:
                dseq *= mask
    return loss, g


def adam_step(p, g, m, v, t, rate=1e-3, b1=0.9, b2=0.999, eps=1e-8):
    """Move the vectors of all weights and of both moments by one gradient, in place."""
    m *= b1
    m += (1 - b1) * g
    v *= b2
    v += (1 - b2) * g * g
    p -= (rate / (1 - b1**t)) * m / (np.sqrt(v / (1 - b2**t)) + eps)


def train_lstm(
    rows: DataFrame,
    epochs: int = 10,
    batch: int = 32,
    rate: float = 1e-3,
    hidden: int = 64,
    layers: int = 2,
    dense: int = 16,
    dropout: float = 0.2,
    seed: int = 42,
    key: str = "sample_id",
    shards: int = SHARDS,
):
    """Train on ``split == 'train'`` rows (``x``, ``y`` in 0..K-1); returns (params, history).

    ``batch`` rows make one step: over all shards together, or in each shard of a large table.
    There are ``shards`` shards, and more where each of them still gets ``ENOUGH_STEPS`` whole batches.
    """
    first = rows.select(F.size("x"), F.size(F.element_at("x", 1))).first()
    shape = (-1, first[0], first[1])
    training = F.count_if(F.col("split") == "train")
    top, n_train = rows.agg(F.max("y"), training).first()
    shards = max(shards, n_train // (batch * ENOUGH_STEPS)) if shards > 1 else 1
    data = dealt(rows.select(key, "split", F.flatten("x").alias("x"), "y"), shards, seed, 0, key).persist(StorageLevel.MEMORY_AND_DISK)
    largest = data.groupBy("_shard").agg(training.alias("n")).agg(F.max("n")).first()[0]
    share = min(batch, max(1, batch // shards, n_train // (shards * ENOUGH_STEPS)))
    start = init_lstm(shape[2], hidden, layers, dense, int(top) + 1, seed)
    names = sorted(start)
    ends = np.cumsum([start[k].size for k in names])

    def tensors(flat):
        return {k: part.reshape(start[k].shape) for k, part in zip(names, np.split(flat, ends[:-1]), strict=True)}

    params = np.concatenate([start[k].ravel() for k in names])
    m, v = np.zeros_like(params), np.zeros_like(params)
    step_count = 0
    history = []
    pending = None
    for epoch in range(1, epochs + 2):
        cur_p, cur_m, cur_v, t0 = params, m, v, step_count
        do_train = epoch <= epochs

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p, mm, vv = (a.astype(np.float32) for a in (cur_p, cur_m, cur_v))
            incoming, moving = tensors(p.copy()), tensors(p)
            stats = {name: np.zeros(3) for name in ("train", "test")}
            t, rng, xt, yt = t0, None, None, None

            def steps(full):
                for s in range(0, full, share):
                    _, grads = loss_and_grads(moving, xt[s : s + share], yt[s : s + share], rng, dropout)
                    adam_step(p, np.concatenate([grads[k].ravel() for k in names]), mm, vv, t + s // share + 1, rate)
                return t + -(-full // share)

            for part in batches:
                if not part.num_rows:
                    continue
                x = feature_matrix(part, kind=np.float32).reshape(shape)
                y = part.column("y").to_numpy().astype(np.int64)
                split = np.array(part.column("split").to_pylist())
                logits = np.concatenate([_forward(incoming, x[s : s + SCORED])[0] for s in range(0, len(x), SCORED)])
                mx = logits.max(1)
                lse = np.log(np.exp(logits - mx[:, None]).sum(1)) + mx
                row_loss = lse - logits[np.arange(len(y)), y]
                hit = np.argmax(logits, 1) == y
                for name, sums in stats.items():
                    sel = split == name
                    sums += row_loss[sel].sum(dtype=float), hit[sel].sum(), sel.sum()
                if do_train:
                    if rng is None:
                        rng, xt, yt = np.random.default_rng([seed, epoch, part.column("_shard")[0].as_py()]), x[:0], y[:0]
                    tr = split == "train"
                    xt, yt = np.concatenate([xt, x[tr]]), np.concatenate([yt, y[tr]])
                    full = len(yt) - len(yt) % share
                    t = steps(full)
                    # Rows that don't fill a batch wait for the next part.
                    xt, yt = xt[full:], yt[full:]
            if yt is not None and len(yt):
                t = steps(len(yt))
            n = stats["train"][2]
            yield partial_sums(np.concatenate([*stats.values(), *(n * a.astype(float) for a in (p, mm, vv))]))

        got = run_pass(reordered(data, epoch, key), run, 6 + 3 * len(params))
        tr_loss, tr_hit, n_tr, te_loss, te_hit, n_te = got[:6]
        if pending is not None:
            history.append(
                {
                    "epoch": pending,
                    "train_loss": float(tr_loss / max(n_tr, 1)),
                    "train_accuracy": float(100.0 * tr_hit / max(n_tr, 1)),
                    "test_loss": float(te_loss / max(n_te, 1)),
                    "test_accuracy": float(100.0 * te_hit / max(n_te, 1)),
                }
            )
        if not do_train:
            break
        params, m, v = np.split(got[6:] / max(n_tr, 1), 3)
        step_count += -(-largest // share)
        pending = epoch
    data.unpersist()
    return tensors(params), history
