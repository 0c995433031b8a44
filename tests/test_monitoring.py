"""Jobs that watch recommendations, against plain pandas versions."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from flagwise.functions.schema import FEATURES, LABELS
from flagwise.operators.distance import largest_gaps, sorted_parts, value_counts
from flagwise.plans import monitoring, serving


def votes(models: pd.DataFrame, model_id: str, x: np.ndarray) -> np.ndarray:
    """Predicted classes of a saved model, pair by pair."""
    counts = np.zeros((len(x), 16), int)
    for pair in models[models.model_id == model_id].drop_duplicates(["class_a", "class_b"]).itertuples():
        for_a = x @ np.array(pair.weights) + pair.intercept > 0
        counts[np.arange(len(x)), np.where(for_a, pair.class_a, pair.class_b)] += 1
    return counts.argmax(axis=1)


@pytest.fixture(scope="module")
def tables(data_root):
    read = lambda name: pd.read_parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
    return read("indicators"), read("svm_models")


def test_weekly_accuracy_matches_pandas(spark, sf_small, tables):
    rows, models = tables
    rows = rows[rows[FEATURES].notna().all(axis=1) & rows[LABELS].isin([0, 1]).all(axis=1)].copy()
    fitting = models[models.feature_names.map(len) == len(FEATURES)].drop_duplicates("model_id").sort_values(["trained_at", "model_id"])
    place = np.searchsorted(fitting.trained_at.to_numpy(), rows.recorded_at.to_numpy(), side="right") - 1
    rows, place = rows[place >= 0], place[place >= 0]
    rows["model_id"] = fitting.model_id.to_numpy()[place]
    guess = {m: votes(models, m, rows[FEATURES].to_numpy()) for m in set(rows.model_id)}
    picked = np.array([guess[m][i] for i, m in enumerate(rows.model_id)])
    rows["right"] = picked == rows[LABELS].to_numpy() @ np.array([8, 4, 2, 1])
    day = rows.recorded_at.dt.tz_localize(None).dt.normalize()
    rows["week"] = (day - pd.to_timedelta(day.dt.weekday, unit="D")).dt.date
    wanted = rows.groupby(["week", "model_id"])["right"].agg(["size", "sum"])
    found = monitoring.model_monitor_job(spark, sf_small).toPandas().set_index(["week", "model_id"]).sort_index()
    assert found.index.tolist() == wanted.index.tolist()
    assert found["rows"].tolist() == wanted["size"].tolist() and found["correct"].tolist() == wanted["sum"].tolist()
    assert (found.passed == (found.correct / found["rows"] >= 0.75)).all()


def plain_distance(a: np.ndarray, b: np.ndarray) -> float:
    at = np.union1d(a, b)
    share = lambda x: np.searchsorted(np.sort(x), at, side="right") / len(x)
    return np.abs(share(a) - share(b)).max()


def test_distance_of_distributions(spark):
    rng = np.random.default_rng(6)
    reference, samples = rng.normal(size=500).round(2), {"a": rng.normal(1, 1, 80).round(2), "b": np.full(5, 0.3), "c": np.array([-9.0, 9.0])}
    made = [(None, float(v)) for v in reference] + [(k, float(v)) for k, own in samples.items() for v in own]
    counts = value_counts(spark.createDataFrame(made, "who string, x double"), ["x"], F.col("who"))
    found = {r.who: r for r in largest_gaps(sorted_parts(counts).checkpoint(), "who").collect()}
    assert found.keys() == samples.keys()
    for who, own in samples.items():
        assert found[who].distance == pytest.approx(plain_distance(own, reference), abs=1e-12)
        assert found[who].rows == len(own) and found[who].mean == pytest.approx(own.mean()) and found[who].reference_mean == pytest.approx(reference.mean())


def test_drift_matches_pandas(spark, sf_small, tables):
    rows = tables[0]
    rows = rows[rows[FEATURES].notna().all(axis=1) & rows[LABELS].isin([0, 1]).all(axis=1)]
    months = pd.read_parquet(os.path.join(sf_small, "score_requests.parquet")).drop_duplicates("request_id").set_index("request_id")["received_at"]
    sent = serving.parse_requests(spark, sf_small).toPandas()
    sent["month"] = sent.request_id.map(months).dt.tz_localize(None).dt.to_period("M").dt.start_time.dt.date
    found = monitoring.serving_drift_job(spark, sf_small).toPandas().set_index(["month", "feature"])
    assert len(found) == sent.month.nunique() * len(FEATURES)
    for (month, feature), row in found.iterrows():
        own = sent.loc[sent.month == month, feature].to_numpy()
        assert row.request_rows == len(own) and row.request_mean == pytest.approx(own.mean())
        assert row.distance == pytest.approx(plain_distance(own, rows[feature].to_numpy()), abs=1e-12)
