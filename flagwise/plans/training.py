"""Training jobs for the one-vs-one linear classifier and the live workflow."""

from __future__ import annotations

import json
import os
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flagwise.functions.schema import FEATURES, LABEL_NAMES
from flagwise.functions.validation import quarantine_reasons, trainable
from flagwise.models.calibration import platt_fit
from flagwise.models.coupling import predict_with_probabilities
from flagwise.models.kernels import FeatureMap
from flagwise.models.ovo import OneVsOneModel
from flagwise.models.store import load_latest_model, publish_model
from flagwise.models.svm_fit import Problem, fit_cached, fit_problems, observed_classes, pair_problems, training_rows
from flagwise.operators import metrics
from flagwise.operators.splits import split_exact, stratified_folds
from flagwise.plans.common import PARTIAL_MODEL, SEED, TRAIN_FRACTION, log, saved_model, valid_indicator_rows, write_text_file
from flagwise.plans.files import csv_tree_training_rows, file_texts, guard_input_folders, input_folder_status
from flagwise.plans.registry import gate_reports
from flagwise.plans.splitting import indicator_split, write_split_folders
from flagwise.session import new_work_dir
from flagwise.sources.csv_text import typed_indicator_rows
from flagwise.sources.tables import read_table


class TooFewClassesError(ValueError):
    """Raised when training rows hold fewer than two classes."""


def fit_linear_ovo(rows: DataFrame, c: float = 1.0, features=FEATURES, model_id: str | None = None):
    """Fit one linear SVM per pair of observed classes; returns (model, fit result)."""
    data = rows.select(F.array(*[F.col(f) for f in features]).alias("x"), F.col("true_class").alias("cls"))
    classes = observed_classes(data)
    if len(classes) < 2:
        raise TooFewClassesError(f"training needs at least two classes, found {classes}")
    problems = pair_problems(classes, c)
    result = fit_problems(data, problems, [FeatureMap("linear")], dim=len(features))
    model = OneVsOneModel(
        feature_names=list(features),
        label_names=list(LABEL_NAMES),
        class_a=[p.class_a for p in problems],
        class_b=[p.class_b for p in problems],
        weights=result.weights,
        intercept=result.intercept,
        model_id=model_id,
        extra={"c": c, "kernel": "linear"},
    )
    log.info("fitted %d pairs in %d passes", len(problems), result.passes)
    return model, result


def _pair_table(spark: SparkSession, model: OneVsOneModel, objective=None) -> DataFrame:
    rows = []
    for p in range(model.n_pairs):
        row = [int(model.class_a[p]), int(model.class_b[p]), [float(v) for v in model.weights[p]], float(model.intercept[p])]
        if objective is not None:
            row.append(float(objective[p]))
        rows.append(tuple(row))
    fields = [
        T.StructField("class_a", T.LongType()),
        T.StructField("class_b", T.LongType()),
        T.StructField("weights", T.ArrayType(T.DoubleType())),
        T.StructField("intercept", T.DoubleType()),
    ]
    if objective is not None:
        fields.append(T.StructField("objective", T.DoubleType()))
    return spark.createDataFrame(rows, T.StructType(fields))


def svm_linear_fit(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Weights, intercept and hinge objective of every class pair over all valid rows."""
    model, result = fit_linear_ovo(valid_indicator_rows(spark, data_dir), c)
    return _pair_table(spark, model, result.objective)


def train_svm_job(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """Fit the linear one-vs-one classifier on the training split and save it."""
    train, _test, sizes = indicator_split(spark, data_dir)
    out_dir = new_work_dir(spark, "train-svm")
    ind = read_table(spark, data_dir, "indicators")
    quarantine_reasons(ind).write.mode("error").parquet(os.path.join(out_dir, "quarantine"))
    model, _ = fit_linear_ovo(train, c, model_id="svc-linear-trained")
    model.save(spark, os.path.join(out_dir, "model"))
    log.info("trained on %d rows", sizes["n_train"])
    return _pair_table(spark, model)


def intervention_workflow(spark: SparkSession, data_dir: str, threshold: float = 0.75, c: float = 1.0) -> DataFrame:
    """The live workflow: split the CSV tree, train, evaluate, gate and register.

    Every step writes its artifact under one run folder: the quarantined
    rows, the train/test CSV folders, the model, ``evaluation.json`` and the
    registry decision.
    """
    guard_input_folders(input_folder_status(spark, data_dir, ["indicators"]))
    files = file_texts(spark, data_dir, ["indicators"])
    out_dir = new_work_dir(spark, "workflow")
    rows = typed_indicator_rows(files)
    rows.write.mode("error").parquet(os.path.join(out_dir, "rows"))
    rows = spark.read.parquet(os.path.join(out_dir, "rows"))
    rows.where(~trainable()).select("path", "line").write.mode("error").parquet(os.path.join(out_dir, "quarantine"))
    valid = csv_tree_training_rows(rows)
    train, test, sizes = split_exact(valid, ["path", "line"], TRAIN_FRACTION, SEED)
    write_split_folders(train, test, os.path.join(out_dir, "splits"))
    model, _ = fit_linear_ovo(train, c, model_id="svc-linear-workflow")
    model.save(spark, os.path.join(out_dir, "model"))
    acc = metrics.subset_accuracy(model.predict(test, keep=["true_class"])).collect()[0]["accuracy"]
    report = {
        "regression_metrics": {
            "mse": {"value": acc, "standard_deviation": "NaN"},
            "accuracy": {"value": acc, "standard_deviation": "NaN"},
        }
    }
    write_text_file(spark, os.path.join(out_dir, "evaluation.json"), json.dumps(report))
    decision = gate_reports(
        spark.createDataFrame([(1, model.model_id, json.dumps(report))], "report_id long, model_id string, body string"),
        threshold,
    ).collect()[0]
    registry = {
        "model_id": model.model_id,
        "status": "Approved",
        "accuracy": acc,
        "deployed": bool(decision["passed"]),
    }
    write_text_file(spark, os.path.join(out_dir, "registry.json"), json.dumps(registry))
    schema = "n_valid bigint, n_train bigint, n_test bigint, accuracy double, passed boolean"
    return spark.createDataFrame(
        [(sizes["n"], sizes["n_train"], sizes["n_test"], float(acc) if acc is not None else None, bool(decision["passed"]))],
        schema,
    )


def calibration_parameters(rows: DataFrame, out_dir: str, c: float = 1.0, folds: int = 5) -> list[tuple[int, int, float, float]]:
    """``(class_a, class_b, prob_a, prob_b)`` of every pair, fitted on margins of rows that each fit left out."""
    folded = stratified_folds(rows.select("row_id", "true_class", *FEATURES), ["row_id"], "true_class", folds, SEED)
    path = os.path.join(out_dir, "calibration-rows")
    folded.select(F.array(*[F.col(f) for f in FEATURES]).alias("x"), F.col("true_class").alias("cls"), "fold").write.mode("error").parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    counts = {int(r["cls"]): int(r["n"]) for r in rows.groupBy("cls").agg(F.count(F.lit(1)).alias("n")).collect()}
    classes = sorted(counts)
    if len(classes) < 2:
        raise TooFewClassesError("calibration needs at least two classes")
    pairs = [(a, b) for i, a in enumerate(classes) for b in classes[i + 1 :]]
    problems = [Problem(a, b, c, fold=f) for f in range(folds) for a, b in pairs]
    with training_rows(rows, fold_col="fold") as data:
        fit = fit_cached(data, problems, [FeatureMap("linear")], dim=len(FEATURES))
        A, B = platt_fit(data.rows, pairs, problems, fit.weights, fit.intercept, counts)
    return [(a, b, float(pa), float(pb)) for (a, b), pa, pb in zip(pairs, A, B)]


def svm_probabilities(spark: SparkSession, data_dir: str, c: float = 1.0, folds: int = 5) -> DataFrame:
    """Platt sigmoid parameters per class pair, fitted on five-fold cross-fitted margins."""
    found = calibration_parameters(valid_indicator_rows(spark, data_dir), new_work_dir(spark, "calibration"), c, folds)
    return spark.createDataFrame(found, "class_a bigint, class_b bigint, prob_a double, prob_b double")


def recommend_probability_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, c: float = 1.0) -> DataFrame:
    """Train the linear classifier with its calibration, save both, and give the test rows the reloaded model's class probabilities."""
    train, test, _ = indicator_split(spark, data_dir)
    model_dir = model_dir or new_work_dir(spark, "probability-models")
    model, _ = fit_linear_ovo(train, c, model_id="svc-linear-calibrated")
    found = {(a, b): (pa, pb) for a, b, pa, pb in calibration_parameters(train, new_work_dir(spark, "calibration"), c)}
    sigmoids = np.array([found[int(a), int(b)] for a, b in zip(model.class_a, model.class_b)])
    publish_model(spark, replace(model, prob_a=sigmoids[:, 0], prob_b=sigmoids[:, 1]), model_dir)
    return predict_with_probabilities(load_latest_model(spark, model_dir), test, ["row_id", "true_class"], 1 << len(LABEL_NAMES))


def retrain_compare_job(spark: SparkSession, data_dir: str, model_dir: str | None = None, deployed_id: str = PARTIAL_MODEL, c: float = 1.0) -> DataFrame:
    """Retrain the linear classifier, publish it in ``model_dir``, and compare the model found there with the deployed one on the test rows."""
    model_dir = model_dir or new_work_dir(spark, "retrained-models")
    publish_model(spark, fit_linear_ovo(indicator_split(spark, data_dir)[0], c, model_id="svc-linear-retrained")[0], model_dir)
    return compare_published(spark, data_dir, model_dir, deployed_id)


def compare_published(spark: SparkSession, data_dir: str, model_dir: str, deployed_id: str = PARTIAL_MODEL) -> DataFrame:
    """Predictions of the latest model in ``model_dir`` and of the deployed one for the same test rows; writes ``evaluation.json``."""
    retrained, deployed = load_latest_model(spark, model_dir), saved_model(spark, data_dir, deployed_id)
    _, test, _ = indicator_split(spark, data_dir)
    keep = ["row_id", "true_class"]
    scored = retrained.predict(test, keep=[*keep, *FEATURES]).withColumnRenamed("predicted_class", "retrained_class").drop("votes")
    scored = deployed.predict(scored, keep=[*keep, "retrained_class"]).withColumnRenamed("predicted_class", "deployed_class").drop("votes")
    out_dir = new_work_dir(spark, "retrain-compare")
    scored.write.mode("error").parquet(os.path.join(out_dir, "scored"))
    result = spark.read.parquet(os.path.join(out_dir, "scored"))
    accuracy = metrics.subset_accuracy(result.withColumnRenamed("retrained_class", "predicted_class"))
    report = accuracy.select(metrics.evaluation_report_json(F.col("accuracy"))).first()[0]
    write_text_file(spark, os.path.join(out_dir, "evaluation.json"), report)
    return result
