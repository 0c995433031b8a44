"""Gradient checks and scoring identities for the two networks."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from flagwise.models import lstm_train
from flagwise.models.lstm_train import init_lstm, loss_and_grads, train_lstm
from flagwise.models.mlp_train import dealt, forward, init_params, reordered, sgd_step, to_original_units
from flagwise.models.networks import lstm_forward, mlp_forward
from flagwise.plans import networks


def test_lstm_gradients_match_finite_differences():
    p = init_lstm(3, 5, 2, 4, 3, seed=0)
    rng = np.random.default_rng(1)
    x = rng.random((6, 4, 3))
    y = rng.integers(0, 3, 6)
    loss, grads = loss_and_grads(p, x, y)
    for name in p:
        for _ in range(3):
            idx = tuple(int(rng.integers(0, s)) for s in p[name].shape)
            up = {k: v.copy() for k, v in p.items()}
            down = {k: v.copy() for k, v in p.items()}
            up[name][idx] += 1e-6
            down[name][idx] -= 1e-6
            numeric = (loss_and_grads(up, x, y)[0] - loss_and_grads(down, x, y)[0]) / 2e-6
            assert abs(numeric - grads[name][idx]) < 1e-6


def test_lstm_training_forward_equals_scoring_forward():
    p = init_lstm(3, 8, 2, 4, 3, seed=2)
    x = np.random.default_rng(3).random((5, 6, 3))
    logits = lstm_forward(p, x)
    loss, _ = loss_and_grads(p, x, np.zeros(5, dtype=int))
    mx = logits.max(1)
    want = (np.log(np.exp(logits - mx[:, None]).sum(1)) + mx - logits[:, 0]).mean()
    assert np.isclose(loss, want)


def test_mlp_step_lowers_loss_and_gradient_is_right():
    rng = np.random.default_rng(4)
    p = init_params(5)
    x = rng.normal(size=(64, 8))
    y = x[:, 0] * 0.5 - x[:, 3]
    base = float(((forward(p, x)[2] - y) ** 2).mean())
    q = {k: v.copy() for k, v in p.items()}
    sgd_step(q, x, y, 1e-4)
    # A tiny step moves along the negative gradient: compare with finite differences.
    k = "dense_2/kernel"
    g = (p[k] - q[k]) / 1e-4
    bumped = {a: b.copy() for a, b in p.items()}
    bumped[k][1, 2] += 1e-6
    numeric = (float(((forward(bumped, x)[2] - y) ** 2).mean()) - base) / 1e-6
    assert abs(numeric - g[1, 2]) < 1e-4
    for _ in range(200):
        sgd_step(p, x, y, 0.1)
    assert float(((forward(p, x)[2] - y) ** 2).mean()) < base


def test_standardisation_folds_into_weights():
    rng = np.random.default_rng(6)
    p = init_params(7)
    mu, sd, ym, ys = rng.normal(size=8), rng.random(8) + 0.5, 3.0, 2.0
    x = rng.normal(size=(10, 8))
    want = forward(p, (x - mu) / sd)[2] * ys + ym
    assert np.allclose(mlp_forward(to_original_units(p, mu, sd, ym, ys), x), want)


def test_regressor_learns_over_several_shards(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = networks.mlp_fit(spark, data, epochs=8).orderBy("epoch").collect()
    target = spark.read.parquet(f"{data}/housing_rows.parquet").where("split = 'test' and totalBedrooms is not null")
    assert [r.epoch for r in rows] == list(range(1, 9))
    assert rows[-1].test_mse <= rows[0].test_mse
    assert rows[-1].test_mse < target.selectExpr("var_pop(medianHouseValue)").first()[0]


def test_sequence_network_predicts_unseen_samples(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    known = spark.read.parquet(f"{data}/sequence_samples.parquet").select("sample_id", "y")
    found = networks.lstm_fit(spark, data).join(known, "sample_id")
    assert found.selectExpr("avg(int(predicted = y))").first()[0] >= 0.85


def test_rows_are_dealt_to_every_shard_once(spark):
    rows = spark.range(1000).withColumnRenamed("id", "row_id")
    placed = dealt(rows, 4, 42, 1, "row_id").selectExpr("row_id", "_shard", "spark_partition_id() as part").collect()
    assert sorted(r.row_id for r in placed) == list(range(1000))
    assert all(r["_shard"] == r.part for r in placed) and {r.part for r in placed} == {0, 1, 2, 3}


def test_lstm_learns_on_four_shards(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "sf0.01", "sequence_samples.parquet"))
    rows = rows.where(~F.exists(F.flatten("x"), F.isnan))
    _, history = train_lstm(rows, shards=4)
    assert history[-1]["test_accuracy"] >= 85 and history[-1]["test_loss"] < history[0]["test_loss"]


def test_epochs_reorder_the_rows_of_a_shard_without_a_shuffle(spark):
    placed = dealt(spark.range(400).withColumnRenamed("id", "row_id"), 4, 42, 0, "row_id").cache()
    epochs = [reordered(placed, epoch, "row_id") for epoch in (1, 2)]
    plan = epochs[0]._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]
    first, second = ([(r.part, r.row_id) for r in e.selectExpr("row_id", "spark_partition_id() as part").collect()] for e in epochs)
    assert sorted(first) == sorted(second) and first != second


def test_single_precision_is_kept_through_a_training_step():
    p = {k: v.astype(np.float32) for k, v in init_lstm(3, 5, 2, 4, 3, seed=0).items()}
    x = np.random.default_rng(1).random((6, 4, 3), dtype=np.float32)
    _, grads = loss_and_grads(p, x, np.zeros(6, dtype=int), np.random.default_rng(2), 0.2)
    assert {g.dtype for g in grads.values()} == {np.dtype(np.float32)}


def test_longer_tables_have_more_shards(spark, monkeypatch):
    monkeypatch.setattr(lstm_train, "ENOUGH_STEPS", 2)
    dealt_to = []
    monkeypatch.setattr(lstm_train, "dealt", lambda data, shards, *rest: dealt_to.append(shards) or dealt(data, shards, *rest))
    for rows in (40, 80):
        made = spark.range(rows).selectExpr("id as sample_id", "'train' as split", "array(array(double(id % 2))) as x", "id % 2 as y")
        _, history = train_lstm(made, epochs=1, batch=4, hidden=4, dense=3, shards=2)
        assert len(history) == 1 and np.isfinite(history[0]["train_loss"])
    assert dealt_to == [5, 10]
