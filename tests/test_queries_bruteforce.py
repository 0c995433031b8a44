"""Queries without reference SQL, checked against brute-force pandas versions."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd

from flagwise.functions.schema import FEATURES, LABELS
from flagwise.plans import files, scoring


def test_latest_learner_matches_pandas(spark, sf_small):
    got = scoring.latest_learner_recommendation(spark, sf_small).toPandas().set_index("learner_id")
    ind = pd.read_parquet(os.path.join(sf_small, "indicators.parquet"))
    ok = ind[FEATURES].notna().all(axis=1)
    ind = ind[ok]
    latest = ind.sort_values(["recorded_at", "loaded_at", "row_id"]).groupby("learner_id").tail(1).set_index("learner_id")
    assert sorted(got.index) == sorted(latest.index)
    assert (got["row_id"] == latest.loc[got.index, "row_id"]).all()
    bits = got[LABELS].to_numpy() @ np.array([8, 4, 2, 1])
    assert (bits == got["predicted_class"].to_numpy()).all()


def test_row_identity_matches_pandas(spark, sf_small):
    got = files.csv_row_identity(spark, sf_small).toPandas()
    rows = files.scan_csv_tree(spark, sf_small).toPandas()
    merged = rows.merge(got, on=["path", "line"])
    assert len(merged) == len(rows) == len(got)
    content = merged[FEATURES + LABELS].astype(str).agg("|".join, axis=1)
    merged["prefix"] = merged["row_key"].str.rsplit("#", n=1).str[0]
    # Equal content gives an equal prefix, and different content a different one.
    assert (merged.groupby(content)["prefix"].nunique() == 1).all()
    assert content.groupby(merged["prefix"]).nunique().max() == 1
    expected = merged.sort_values(["path", "line"]).groupby(content).cumcount() + 1
    assert (merged.loc[expected.index, "occurrence"] == expected).all()
    assert merged["row_key"].is_unique
