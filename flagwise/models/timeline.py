"""Score each row with the model that was in force when it was recorded.

Saved models are few and small, so they travel with the query. A row finds its model by binary
search in their training times, and is scored once; there is no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwise.models.ovo import ModelNotFoundError, OneVsOneModel

#: More saved models than this are refused.
MAX_MODELS = 1_000


class ModelTimeline:
    """Models in the order in which they came into force; of equal times, the larger id holds."""

    def __init__(self, models: Sequence[tuple[int, OneVsOneModel]]) -> None:
        if not models:
            raise ModelNotFoundError("no saved model has these features")
        ordered = sorted(models, key=lambda m: (m[0], m[1].model_id))
        self.times = np.array([at for at, _ in ordered], dtype=np.int64)
        self.models = [model for _, model in ordered]

    @classmethod
    def from_table(cls, models: DataFrame, features: Sequence[str]) -> ModelTimeline:
        """All models of a saved-model table that use exactly these features, in this order."""
        fitting = models.where(F.col("feature_names") == F.array(*map(F.lit, features)))
        found = fitting.groupBy("model_id").agg(F.unix_micros(F.max("trained_at"))).limit(MAX_MODELS + 1).collect()
        if len(found) > MAX_MODELS:
            raise ValueError(f"more than {MAX_MODELS} saved models")
        return cls([(at, OneVsOneModel.from_table(fitting, model_id)) for model_id, at in found])

    def predict(self, rows: DataFrame, at: str, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns, ``model_id`` and ``predicted_class``; rows from before every model are left out."""
        times, models = self.times, self.models

        @F.pandas_udf("model_id string, class long")
        def in_force(at: pd.Series, *features: pd.Series) -> pd.DataFrame:
            place = np.searchsorted(times, at.to_numpy(), side="right") - 1
            cells = [f.to_numpy(dtype=np.float64) for f in features]
            ids, classes = np.empty(len(at), object), np.zeros(len(at), np.int64)
            for k in np.unique(place[place >= 0]):
                own = place == k
                ids[own] = models[k].model_id
                classes[own] = models[k].winners([c[own] for c in cells])[0]
            return pd.DataFrame({"model_id": ids, "class": classes})

        known = rows.where(F.unix_micros(at) >= int(times[0]))
        found = in_force(F.unix_micros(at), *[F.col(f).cast("double") for f in models[0].feature_names])
        return known.select(*keep, found.alias("_found")).select(*keep, "_found.model_id", F.col("_found.class").alias("predicted_class"))
