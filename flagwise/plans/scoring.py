"""Queries that score indicator rows with saved one-vs-one models, and their metrics."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagwise.functions.labels import flags_json, unpacked_columns
from flagwise.functions.schema import FEATURES, LABELS
from flagwise.functions.validation import quarantine_reasons
from flagwise.models.coupling import pairwise_coupling
from flagwise.models.ovo import OneVsOneModel
from flagwise.operators import metrics
from flagwise.plans.common import (
    DEFAULT_MODEL,
    PARTIAL_MODEL,
    log,
    saved_model,
    scorable_indicator_rows,
    valid_indicator_rows,
    write_text_file,
)
from flagwise.plans.splitting import indicator_split
from flagwise.session import new_work_dir
from flagwise.sources.tables import read_table


def scored_valid_rows(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Valid indicator rows with ``true_class`` and the model's ``predicted_class``."""
    model = saved_model(spark, data_dir, model_id)
    valid = valid_indicator_rows(spark, data_dir)
    return model.predict(valid, keep=["row_id", "true_class"])


def svm_predict(spark: SparkSession, data_dir: str, model_id: str = PARTIAL_MODEL) -> DataFrame:
    """Predicted class and the winner's vote count for every scorable indicator row."""
    model = saved_model(spark, data_dir, model_id)
    return model.predict(scorable_indicator_rows(spark, data_dir), keep=["row_id"])


def svm_vote_counts(spark: SparkSession, data_dir: str, model_id: str = PARTIAL_MODEL) -> DataFrame:
    """Votes per model class for every scorable indicator row."""
    model = saved_model(spark, data_dir, model_id)
    return model.vote_counts(scorable_indicator_rows(spark, data_dir), keep=["row_id"])


def svm_decision_values(spark: SparkSession, data_dir: str, model_id: str = PARTIAL_MODEL) -> DataFrame:
    """Every pairwise margin for every scorable indicator row."""
    model = saved_model(spark, data_dir, model_id)
    return model.decision_values(scorable_indicator_rows(spark, data_dir), keep=["row_id"])


def svm_predict_proba(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Class probabilities by pairwise coupling of the sigmoid-calibrated margins."""
    model = saved_model(spark, data_dir, model_id)
    return pairwise_coupling(model, scorable_indicator_rows(spark, data_dir), keep=["row_id"])


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the saved model gets all four interventions right at once."""
    return metrics.subset_accuracy(scored_valid_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows by true and predicted packed class."""
    return metrics.confusion(scored_valid_rows(spark, data_dir))


def per_class_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per packed class."""
    return metrics.per_class(metrics.confusion(scored_valid_rows(spark, data_dir)))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the saved model's packed-class predictions."""
    return metrics.weighted_f1(metrics.confusion(scored_valid_rows(spark, data_dir)))


def per_label_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each intervention's flag on its own."""
    return metrics.per_label_accuracy(scored_valid_rows(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Subset accuracy of a saved model as the established JSON report; writes evaluation.json."""
    acc = metrics.subset_accuracy(scored_valid_rows(spark, data_dir, model_id))
    out = acc.select(
        F.lit(model_id).alias("model_id"),
        "rows",
        "accuracy",
        metrics.evaluation_report_json(F.col("accuracy")).alias("report"),
    )
    row = out.collect()[0]
    out_dir = new_work_dir(spark, "evaluation")
    write_text_file(spark, os.path.join(out_dir, "evaluation.json"), row["report"])
    return spark.createDataFrame([row], out.schema)


def compare_models(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """Every saved eleven-feature model evaluated on the same valid rows and gated on accuracy."""
    models_tbl = read_table(spark, data_dir, "svm_models")
    ids = [
        r["model_id"]
        for r in models_tbl.where(F.col("feature_names") == F.array(*[F.lit(n) for n in FEATURES]))
        .select("model_id")
        .distinct()
        .collect()
    ]
    valid = valid_indicator_rows(spark, data_dir)
    preds = []
    for mid in sorted(ids):
        model = OneVsOneModel.from_table(models_tbl, mid)
        preds.append(model.predict(valid, keep=["true_class"]).select(F.lit(mid).alias("model_id"), "true_class", "predicted_class"))
    scored = preds[0]
    for p in preds[1:]:
        scored = scored.unionByName(p)
    per_model = scored.groupBy("model_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("true_class") == F.col("predicted_class")).cast("double")).alias("accuracy"),
    )
    # One row per model: the ranking window runs over a handful of rows.
    w = Window.orderBy(F.desc_nulls_last("accuracy"))
    return per_model.select(
        "model_id",
        "rows",
        "accuracy",
        metrics.gate(F.col("accuracy"), threshold).alias("passed"),
        F.rank().over(w).cast("int").alias("rank"),
    )


def recommendation_columns(cls: str = "predicted_class", flags_name: str = "flags") -> list:
    c = F.col(cls)
    return [*unpacked_columns(c, LABELS), flags_json(c).alias(flags_name)]


def recommend_table(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Four named intervention flags for every scorable indicator row.

    Rows with a missing feature are written to a quarantine table with the
    first missing cell; the recommendations are written as a table and read back.
    """
    model = saved_model(spark, data_dir, model_id)
    out_dir = new_work_dir(spark, "recommend-table")
    ind = read_table(spark, data_dir, "indicators")
    quarantine_reasons(ind, FEATURES, labels=[]).write.mode("error").parquet(os.path.join(out_dir, "quarantine"))
    pred = model.predict(scorable_indicator_rows(spark, data_dir), keep=["row_id"])
    pred.select("row_id", "predicted_class", *recommendation_columns()).write.mode("error").parquet(
        os.path.join(out_dir, "recommendations")
    )
    return spark.read.parquet(os.path.join(out_dir, "recommendations"))


def latest_learner_recommendation(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Recommendation per learner from the learner's most recent scorable record.

    The latest record is found with ``max_by`` over a struct of the ordering
    keys, which aggregates partially on the map side: a learner holding a
    large share of all rows never lands in one task as a whole group.
    """
    model = saved_model(spark, data_dir, model_id)
    rows = scorable_indicator_rows(spark, data_dir)
    order_key = F.struct("recorded_at", "loaded_at", "row_id")
    latest = rows.groupBy("learner_id").agg(
        F.max_by(F.struct("row_id", "recorded_at", *FEATURES), order_key).alias("r")
    ).select("learner_id", "r.*")
    pred = model.predict(latest, keep=["learner_id", "row_id", "recorded_at"])
    return pred.select("learner_id", "row_id", "recorded_at", "predicted_class", *recommendation_columns())


def model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per saved classifier: features, labels, classes, pair count, completeness."""
    models = read_table(spark, data_dir, "svm_models").dropDuplicates(["model_id", "class_a", "class_b"])
    per = models.groupBy("model_id").agg(
        F.first("feature_names").alias("feature_names"),
        F.first("label_names").alias("label_names"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.array("class_a", "class_b"))))).alias("classes"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum(F.when(F.col("class_a") < F.col("class_b"), 1).otherwise(0)).alias("_ordered"),
        F.max("trained_at").alias("trained_at"),
    )
    k = F.size("classes")
    return per.select(
        "model_id",
        F.size("feature_names").cast("int").alias("n_features"),
        "feature_names",
        "label_names",
        "classes",
        F.col("pairs").cast("bigint").alias("pairs"),
        "trained_at",
        ((F.col("pairs") == k * (k - 1) / 2) & (F.col("_ordered") == F.col("pairs"))).alias("complete"),
    )


def evaluate_svm_job(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score the held-out split with a saved model and write its evaluation report.

    Fails when the model is missing. The report holds subset accuracy in the
    established layout (both ``mse`` and ``accuracy`` carry the accuracy).
    """
    model = saved_model(spark, data_dir, model_id)
    _train, test, sizes = indicator_split(spark, data_dir)
    scored = model.predict(test, keep=["row_id", "true_class"]).select(
        "row_id",
        "true_class",
        "predicted_class",
        (F.col("true_class") == F.col("predicted_class")).alias("correct"),
    )
    out_dir = new_work_dir(spark, "evaluate")
    scored.write.mode("error").parquet(os.path.join(out_dir, "scored"))
    result = spark.read.parquet(os.path.join(out_dir, "scored"))
    acc = metrics.subset_accuracy(result).collect()[0]
    report = {
        "regression_metrics": {
            "mse": {"value": acc["accuracy"], "standard_deviation": "NaN"},
            "accuracy": {"value": acc["accuracy"], "standard_deviation": "NaN"},
        }
    }
    write_text_file(spark, os.path.join(out_dir, "evaluation.json"), json.dumps(report))
    log.info("evaluated %s on %d test rows: accuracy %s", model_id, sizes["n_test"], acc["accuracy"])
    return result


def save_load_model(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Write a saved model to a versioned folder, read it back and predict with the copy.

    Fails when the reloaded model differs from the stored one in names or weights.
    """
    stored = saved_model(spark, data_dir, model_id)
    path = os.path.join(new_work_dir(spark, "model-copy"), "model")
    stored.save(spark, path)
    loaded = OneVsOneModel.load(spark, path)
    if loaded.feature_names != stored.feature_names or loaded.label_names != stored.label_names:
        raise ValueError("reloaded model names differ from the stored model")
    if not (
        (loaded.class_a == stored.class_a).all()
        and (loaded.class_b == stored.class_b).all()
        and (loaded.weights == stored.weights).all()
        and (loaded.intercept == stored.intercept).all()
    ):
        raise ValueError("reloaded model weights differ from the stored model")
    return loaded.predict(scorable_indicator_rows(spark, data_dir), keep=["row_id"]).select("row_id", "predicted_class")
