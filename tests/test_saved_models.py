"""Jobs that train a model, save it, and use what was saved."""

from __future__ import annotations

import json
import os
from math import log

import pytest
from pyspark.sql import functions as F
from flagwise.models.coupling import pairwise_coupling, predict_with_probabilities
from flagwise.models.ovo import ModelNotFoundError
from flagwise.models.store import load_latest_model, publish_model
from flagwise.plans import training
from flagwise.plans.common import DEFAULT_MODEL, PARTIAL_MODEL, saved_model, scorable_indicator_rows


def share_right(rows, column="predicted_class"):
    return rows.agg(F.avg((F.col(column) == F.col("true_class")).cast("double"))).first()[0]


def test_readers_find_the_latest_whole_model(spark, sf_small, tmp_path):
    folder = str(tmp_path / "models")
    with pytest.raises(ModelNotFoundError):
        load_latest_model(spark, folder)
    for name in (DEFAULT_MODEL, PARTIAL_MODEL):
        path = publish_model(spark, saved_model(spark, sf_small, name), folder)
        assert load_latest_model(spark, folder).model_id == name
    # As if the save had stopped before its end.
    os.remove(os.path.join(path, "metadata", "_SUCCESS"))
    assert load_latest_model(spark, folder).model_id == DEFAULT_MODEL


def test_retrained_model_is_compared_from_its_folder(spark, sf_small, tmp_path):
    with pytest.raises(ModelNotFoundError):
        training.compare_published(spark, sf_small, str(tmp_path / "empty"))
    found = training.retrain_compare_job(spark, sf_small, str(tmp_path / "models"))
    assert share_right(found, "retrained_class") >= 0.55
    deployed = saved_model(spark, sf_small, PARTIAL_MODEL).predict(scorable_indicator_rows(spark, sf_small), keep=["row_id"])
    assert found.join(deployed, "row_id").where("deployed_class != predicted_class").count() == 0
    folder = os.path.dirname(found.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0])
    with open(os.path.join(folder, "evaluation.json")) as report:
        assert json.load(report)["regression_metrics"]["accuracy"]["value"] == pytest.approx(share_right(found, "retrained_class"))


def test_probabilities_are_those_of_the_coupling(spark, sf_small):
    model, rows = saved_model(spark, sf_small, PARTIAL_MODEL), scorable_indicator_rows(spark, sf_small).limit(50)
    single = {(r.row_id, r["class"]): r.probability for r in pairwise_coupling(model, rows, ["row_id"]).collect()}
    for r in predict_with_probabilities(model, rows, ["row_id"], 16).collect():
        assert [single.get((r.row_id, c), 0.0) for c in range(16)] == pytest.approx(r.probabilities, abs=1e-9)


def test_saved_calibration_gives_sound_probabilities(spark, sf_small, tmp_path):
    found = training.recommend_probability_job(spark, sf_small, str(tmp_path)).toPandas()
    assert found.probabilities.map(sum).tolist() == pytest.approx([1] * len(found))
    loss = [-log(max(p[c], 1e-7)) for p, c in zip(found.probabilities, found.true_class)]
    assert sum(loss) / len(loss) < 1.3
