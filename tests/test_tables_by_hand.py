"""Queries over whole tables, against plain pandas versions."""

from __future__ import annotations

import json
import os

import numpy as np
import pandas as pd
import pytest

from flagwise.functions.schema import FEATURES, HOUSING_FEATURES, LABELS
from flagwise.plans import networks, scoring, serving


@pytest.fixture(scope="module")
def valid(data_root):
    rows = pd.read_parquet(os.path.join(data_root, "sf0.001", "indicators.parquet"))
    return rows[rows[FEATURES].notna().all(axis=1) & rows[LABELS].isin([0, 1]).all(axis=1)]


def test_report_holds_the_share_of_right_rows(spark, sf_small):
    scored = scoring.scored_valid_rows(spark, sf_small).toPandas()
    report = scoring.evaluation_report(spark, sf_small).first()
    right = (scored.true_class == scored.predicted_class).mean()
    assert report.rows == len(scored) and report.accuracy == pytest.approx(right)
    assert json.loads(report.report)["regression_metrics"]["accuracy"]["value"] == pytest.approx(right)


def test_housing_features_stay_in_order(spark, sf_small):
    rows = pd.read_parquet(os.path.join(sf_small, "housing_rows.parquet")).set_index("row_id")
    found = networks.assemble_features(spark, sf_small).toPandas().set_index("row_id")
    own = rows.loc[found.index]
    assert len(found) and np.array_equal(np.array(found.features.tolist(), float), own[HOUSING_FEATURES].to_numpy(float), equal_nan=True)


def test_responses_follow_the_order_of_rows(spark, sf_small):
    single = serving.recommend_batch_job(spark, sf_small).toPandas().sort_values(["request_id", "pos"])
    wanted = {number: [json.loads(r) for r in own] for number, own in single.groupby("request_id")["response"]}
    found = serving.response_json(spark, sf_small).collect()
    assert {r.request_id: json.loads(r.response) for r in found} == wanted
    assert all(r.rows == len(wanted[r.request_id]) for r in found)
