"""One-vs-one linear classifier: scoring, voting, probabilities, save and load.

A model is a set of pair rows ``(class_a, class_b, weights, intercept)``. For
a feature row ``x`` each pair's margin ``weights . x + intercept`` votes for
``class_a`` when it is positive and for ``class_b`` otherwise; the class with
the most votes wins and a tie goes to the lowest class.

A model has at most one row per pair of classes, so its size is bounded by
the label width (16 classes give 120 pairs) and it is safe to hold on the
driver and to send with the query. Predictions are made batch by batch in
NumPy, as over a hundred margins are too many columns for Spark's generated
code. Queries that return single margins or vote counts get them as column
expressions. Neither needs a shuffle.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FORMAT_NAME = "flagwise.ovo-linear"
FORMAT_VERSION = 1

# Hard ceiling on the pair rows a model may hold before it is refused.
MAX_PAIRS = 2016


class ModelNotFoundError(FileNotFoundError):
    """Raised when a requested model is absent; an empty model is never returned."""


@dataclass
class OneVsOneModel:
    feature_names: list[str]
    label_names: list[str]
    class_a: np.ndarray
    class_b: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray
    prob_a: np.ndarray | None = None
    prob_b: np.ndarray | None = None
    model_id: str | None = None
    extra: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.class_a = np.asarray(self.class_a, dtype=np.int64)
        self.class_b = np.asarray(self.class_b, dtype=np.int64)
        self.weights = np.asarray(self.weights, dtype=np.float64).reshape(len(self.class_a), -1)
        self.intercept = np.asarray(self.intercept, dtype=np.float64)
        if self.prob_a is not None:
            self.prob_a = np.asarray(self.prob_a, dtype=np.float64)
            self.prob_b = np.asarray(self.prob_b, dtype=np.float64)
        if len(self.class_a) == 0:
            raise ValueError("a one-vs-one model needs at least one class pair")
        if self.weights.shape[1] != len(self.feature_names):
            raise ValueError("weights do not match the feature names")

    # ------------------------------------------------------------------ shape
    @property
    def classes(self) -> list[int]:
        return sorted(set(self.class_a.tolist()) | set(self.class_b.tolist()))

    @property
    def n_pairs(self) -> int:
        return len(self.class_a)

    # --------------------------------------------------------------- loading
    @classmethod
    def from_pair_rows(
        cls,
        pairs: DataFrame,
        model_id: str | None = None,
        feature_names: Sequence[str] | None = None,
        label_names: Sequence[str] | None = None,
    ) -> "OneVsOneModel":
        """Build a model from a DataFrame of pair rows (as in a saved-model table).

        Identical copies of a pair row are collapsed. The row count is checked
        before anything is collected.
        """
        cols = set(pairs.columns)
        keep = ["class_a", "class_b", "weights", "intercept"]
        for opt in ("prob_a", "prob_b", "feature_names", "label_names"):
            if opt in cols:
                keep.append(opt)
        deduped = pairs.select(*keep).dropDuplicates(["class_a", "class_b"])
        rows = deduped.limit(MAX_PAIRS + 1).collect()
        if not rows:
            raise ModelNotFoundError(f"model {model_id!r} has no pair rows")
        if len(rows) > MAX_PAIRS:
            raise ValueError(f"model {model_id!r} holds more than {MAX_PAIRS} pairs")
        rows.sort(key=lambda r: (r["class_a"], r["class_b"]))
        first = rows[0].asDict()
        feature_names = list(feature_names if feature_names is not None else first.get("feature_names") or [])
        label_names = list(label_names if label_names is not None else first.get("label_names") or [])
        has_prob = "prob_a" in keep and all(
            r["prob_a"] is not None and r["prob_b"] is not None for r in rows
        )
        return cls(
            feature_names=feature_names,
            label_names=label_names,
            class_a=[r["class_a"] for r in rows],
            class_b=[r["class_b"] for r in rows],
            weights=[list(r["weights"]) for r in rows],
            intercept=[r["intercept"] for r in rows],
            prob_a=[r["prob_a"] for r in rows] if has_prob else None,
            prob_b=[r["prob_b"] for r in rows] if has_prob else None,
            model_id=model_id,
        )

    @classmethod
    def from_table(cls, models: DataFrame, model_id: str) -> "OneVsOneModel":
        """Load one model from a saved-model table holding many models."""
        return cls.from_pair_rows(models.where(F.col("model_id") == model_id), model_id)

    # ---------------------------------------------------------------- scoring
    def check_input(self, df: DataFrame) -> None:
        missing = [n for n in self.feature_names if n not in df.columns]
        if missing:
            raise ValueError(f"input lacks the model's features: {missing}")

    @staticmethod
    def _num(v: float) -> str:
        text = repr(float(v))
        if text in ("nan", "inf", "-inf"):
            raise ValueError("model weights must be finite")
        return f"({text}D)" if text.startswith("-") else f"{text}D"

    def margin_sql(self, features: Sequence[str] | None = None) -> list[str]:
        """One SQL margin expression per pair, in pair order.

        Expressions are built as SQL text and parsed once by Spark, which is
        far cheaper than assembling thousands of column objects one by one.
        """
        names = list(features) if features is not None else list(self.feature_names)
        out = []
        for p in range(self.n_pairs):
            terms = [f"{self._num(w)} * `{x}`" for w, x in zip(self.weights[p], names)]
            out.append(" + ".join(terms) + f" + {self._num(self.intercept[p])}")
        return out

    def margin_columns(self, features: Sequence[str] | None = None) -> list[Column]:
        return [F.expr(e) for e in self.margin_sql(features)]

    def with_margins(self, df: DataFrame, prefix: str = "_m") -> DataFrame:
        """Add one margin column per pair, named ``<prefix><pair index>``."""
        self.check_input(df)
        exprs = [f"{e} AS {prefix}{p}" for p, e in enumerate(self.margin_sql())]
        return df.selectExpr("*", *exprs)

    def vote_sql(self, prefix: str = "_m") -> dict[int, str]:
        """Vote count per class, as SQL over the margin columns of ``with_margins``."""
        votes: dict[int, str] = {}
        for c in self.classes:
            terms = []
            for p in range(self.n_pairs):
                if self.class_a[p] == c:
                    terms.append(f"CAST({prefix}{p} > 0 AS INT)")
                elif self.class_b[p] == c:
                    terms.append(f"CAST({prefix}{p} <= 0 AS INT)")
            votes[c] = " + ".join(terms) if terms else "0"
        return votes

    def vote_columns(self, prefix: str = "_m") -> dict[int, Column]:
        return {c: F.expr(e) for c, e in self.vote_sql(prefix).items()}

    def winners(self, features: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The winning class and its votes of every row; ``features`` holds one array for each feature."""
        # Terms are added in the order of the SQL margins, so that both agree to the last bit.
        margin = np.multiply.outer(features[0], self.weights[:, 0])
        for k, values in enumerate(features[1:], 1):
            margin += np.multiply.outer(values, self.weights[:, k])
        return self.elected(margin + self.intercept)

    def elected(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winning class and its votes of every row of pair margins."""
        classes = np.array(self.classes)
        class_a, class_b = (np.equal.outer(side, classes).astype(np.float32) for side in (self.class_a, self.class_b))
        for_b = margins <= 0
        votes = (~for_b).astype(np.float32) @ class_a + for_b.astype(np.float32) @ class_b
        # The first of the largest is the lowest class.
        return classes[votes.argmax(axis=1)], votes.max(axis=1).astype(np.int32)

    def _winner(self) -> Callable[..., Column]:
        """A function from the feature columns to the winning class and its votes."""
        model = self

        @F.pandas_udf("class long, votes int")
        def winner(*features: pd.Series) -> pd.DataFrame:
            classes, votes = model.winners([values.to_numpy(dtype=np.float64) for values in features])
            return pd.DataFrame({"class": classes, "votes": votes})

        return winner

    def predict(self, df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
        """Rows of ``keep`` columns plus ``predicted_class`` and ``votes`` (the winner's).

        Features must not be null.
        """
        self.check_input(df)
        keep = list(keep) if keep is not None else [c for c in df.columns]
        best = self._winner()(*[F.col(f"`{n}`").cast("double") for n in self.feature_names])
        return df.select(*keep, best.alias("_best")).select(
            *keep, F.col("_best.class").alias("predicted_class"), F.col("_best.votes").alias("votes")
        )

    def vote_counts(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One row per (input row, model class) with that class's vote count."""
        scored = self.with_margins(df.select(*dict.fromkeys(list(keep) + self.feature_names)))
        votes = self.vote_columns()
        pairs = F.array(
            *[F.struct(F.lit(c).cast("bigint").alias("class"), v.alias("votes")) for c, v in votes.items()]
        )
        return scored.select(*keep, F.inline(pairs))

    def decision_values(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One row per (input row, pair) with the pair's margin."""
        scored = self.with_margins(df.select(*dict.fromkeys(list(keep) + self.feature_names)))
        entries = F.array(
            *[
                F.struct(
                    F.lit(int(self.class_a[p])).cast("bigint").alias("class_a"),
                    F.lit(int(self.class_b[p])).cast("bigint").alias("class_b"),
                    F.col(f"_m{p}").alias("margin"),
                )
                for p in range(self.n_pairs)
            ]
        )
        return scored.select(*keep, F.inline(entries))

    # ------------------------------------------------------------ persistence
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a versioned folder: ``pairs/`` Parquet and ``metadata/`` JSON."""
        rows = [
            (
                int(self.class_a[p]),
                int(self.class_b[p]),
                [float(v) for v in self.weights[p]],
                float(self.intercept[p]),
                None if self.prob_a is None else float(self.prob_a[p]),
                None if self.prob_b is None else float(self.prob_b[p]),
            )
            for p in range(self.n_pairs)
        ]
        schema = T.StructType(
            [
                T.StructField("class_a", T.LongType(), False),
                T.StructField("class_b", T.LongType(), False),
                T.StructField("weights", T.ArrayType(T.DoubleType(), False), False),
                T.StructField("intercept", T.DoubleType(), False),
                T.StructField("prob_a", T.DoubleType(), True),
                T.StructField("prob_b", T.DoubleType(), True),
            ]
        )
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("error").parquet(
            os.path.join(path, "pairs")
        )
        meta = {
            "format": FORMAT_NAME,
            "format_version": FORMAT_VERSION,
            "model_id": self.model_id,
            "feature_names": list(self.feature_names),
            "label_names": list(self.label_names),
            "classes": self.classes,
            "pairs": self.n_pairs,
            **self.extra,
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "error"
        ).text(os.path.join(path, "metadata"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OneVsOneModel":
        """Read a folder written by ``save``; a missing or empty folder is an error."""
        try:
            meta_rows = spark.read.text(os.path.join(path, "metadata")).collect()
            pairs = spark.read.parquet(os.path.join(path, "pairs"))
        except Exception as exc:  # AnalysisException for a missing path
            raise ModelNotFoundError(f"no saved model at {path}") from exc
        if not meta_rows:
            raise ModelNotFoundError(f"no model metadata at {path}")
        meta = json.loads(meta_rows[0]["value"])
        if meta.get("format") != FORMAT_NAME or int(meta.get("format_version", -1)) > FORMAT_VERSION:
            raise ValueError(f"unsupported model format at {path}: {meta.get('format')} v{meta.get('format_version')}")
        model = cls.from_pair_rows(pairs, meta.get("model_id"), meta["feature_names"], meta["label_names"])
        model.extra = {k: v for k, v in meta.items() if k not in ("format", "format_version", "model_id", "feature_names", "label_names", "classes", "pairs")}
        return model
