"""One-vs-one scoring, persistence, coupling, kernels and the pair trainer."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from flagwise.models.coupling import couple, pairwise_coupling
from flagwise.models.ovo import ModelNotFoundError, OneVsOneModel


def _model():
    # Three classes 1, 4, 9 whose pairs each vote once for a different class.
    return OneVsOneModel(
        feature_names=["a"], label_names=["x"],
        class_a=[1, 1, 4], class_b=[4, 9, 9],
        weights=[[1.0], [-1.0], [1.0]], intercept=[0.0, 0.0, 0.0],
    )


def test_vote_tie_goes_to_lowest_class(spark):
    df = spark.createDataFrame([(1, 1.0)], "row_id long, a double")
    got = _model().predict(df, keep=["row_id"]).collect()[0]
    # margins: +1 -> 1, -1 -> 9, +1 -> 4: one vote each.
    assert got.predicted_class == 1 and got.votes == 1


def test_zero_margin_votes_class_b(spark):
    df = spark.createDataFrame([(1, 0.0)], "row_id long, a double")
    votes = {r["class"]: r.votes for r in _model().vote_counts(df, ["row_id"]).collect()}
    assert votes == {1: 0, 4: 1, 9: 2}


def test_scoring_matches_numpy(spark, sf_small):
    models = spark.read.parquet(os.path.join(sf_small, "svm_models.parquet"))
    model = OneVsOneModel.from_table(models, "svc-linear-2026-06")
    ind = spark.read.parquet(os.path.join(sf_small, "indicators.parquet")).dropna(subset=model.feature_names)
    ind = ind.where(~F.greatest(*[F.isnan(c).cast("int") for c in model.feature_names]).cast("boolean"))
    pdf = ind.select("row_id", *model.feature_names).toPandas()
    got = dict(model.predict(ind, keep=["row_id"]).select("row_id", "predicted_class").collect())
    x = pdf[model.feature_names].to_numpy()
    m = x @ model.weights.T + model.intercept
    classes = np.array(model.classes)
    idx = {c: i for i, c in enumerate(classes)}
    votes = np.zeros((len(x), len(classes)))
    for p in range(model.n_pairs):
        votes[:, idx[model.class_a[p]]] += m[:, p] > 0
        votes[:, idx[model.class_b[p]]] += m[:, p] <= 0
    want = classes[votes.argmax(1)]
    assert all(got[r] == w for r, w in zip(pdf["row_id"], want))
    assert 6 not in set(got.values())


def test_save_load_round_trip(spark):
    model = _model()
    path = os.path.join(tempfile.mkdtemp(prefix="flagwise-model-"), "m")
    model.save(spark, path)
    back = OneVsOneModel.load(spark, path)
    assert back.feature_names == ["a"] and back.label_names == ["x"]
    assert np.array_equal(back.weights, model.weights) and back.classes == [1, 4, 9]
    with pytest.raises(ModelNotFoundError):
        OneVsOneModel.load(spark, path + "-missing")


def test_coupling_sums_to_one_and_matches_definition():
    rng = np.random.default_rng(0)
    pair_a = np.array([0, 0, 1]); pair_b = np.array([1, 2, 2])
    margins = rng.normal(size=(5, 3))
    p = couple(margins, pair_a, pair_b, np.array([-2.0, -1.0, -1.5]), np.array([0.1, 0.0, -0.2]), 3)
    assert np.allclose(p.sum(1), 1.0)
    r = np.clip(1 / (1 + np.exp(margins * np.array([-2.0, -1.0, -1.5]) + np.array([0.1, 0.0, -0.2]))), 1e-7, 1 - 1e-7)

    def objective(pv, i):
        total = 0.0
        for q, (a, b) in enumerate(zip(pair_a, pair_b)):
            rab, rba = r[i, q], 1 - r[i, q]
            total += (rba * pv[a] - rab * pv[b]) ** 2 + (rab * pv[b] - rba * pv[a]) ** 2
        return total

    for i in range(5):
        best = objective(p[i], i)
        for _ in range(200):
            d = rng.normal(size=3) * 1e-3
            d -= d.mean()
            assert objective(p[i] + d, i) >= best - 1e-12


def test_coupling_sends_features_and_not_margins_to_python(spark):
    model = _model()
    model.prob_a, model.prob_b = np.full(3, -1.5), np.zeros(3)
    df = spark.range(1500).selectExpr("id as row_id", "double(id) / 1000 as a")
    found = pairwise_coupling(model, df, ["row_id"])
    assert "_m0" not in found._jdf.queryExecution().toString()
    got = found.orderBy("row_id", "class").toPandas()
    margins = df.toPandas()[["a"]].to_numpy() @ model.weights.T + model.intercept
    want = couple(margins, np.array([0, 0, 1]), np.array([1, 2, 2]), model.prob_a, model.prob_b, 3)
    assert np.allclose(got["probability"].to_numpy().reshape(-1, 3), want)
