"""Jobs on learners' histories, against plain pandas and NumPy versions."""

from __future__ import annotations

import os
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from flagwise.functions.schema import FEATURES, LABELS
from flagwise.models.least_squares import fit_least_squares


@pytest.fixture(scope="module")
def indicators(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.001", "indicators.parquet"))


def plain_records(rows: pd.DataFrame) -> pd.DataFrame:
    valid = rows[rows[FEATURES].notna().all(axis=1) & rows[LABELS].isin([0, 1]).all(axis=1)]
    once = valid.sort_values("row_id").drop_duplicates(["learner_id", "recorded_at", *FEATURES, *LABELS])
    return once.sort_values(["learner_id", "recorded_at", "row_id"])


def test_dependent_columns_have_no_fit(spark):
    rng = np.random.default_rng(1)
    a, b = rng.random(40), rng.random(40)
    rows = spark.createDataFrame(pd.DataFrame({"a": a, "b": b, "sum": 3 * a + b - 1, "one": 1.0, "y": rng.random(40)}))
    assert fit_least_squares(rows, ["a", "b"], ["y"])[1] is not None
    for columns in (["a", "b", "sum"], ["a", "one"]):
        assert fit_least_squares(rows, columns, ["y"]) == (40, None, None)
    assert fit_least_squares(rows.limit(3), ["a", "b"], ["y"]) == (3, None, None)
    assert fit_least_squares(rows.limit(0), ["a"], ["y"]) == (0, None, None)
