"""Jobs that watch recommendations in use: changes for learners, accuracy by week, drift of inputs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.labels import class_bit
from flagwise.functions.schema import FEATURES, LABEL_NAMES
from flagwise.functions.times import utc_month, utc_week
from flagwise.models.timeline import ModelTimeline
from flagwise.operators.distance import largest_gaps, sorted_parts, value_counts
from flagwise.operators.history import with_previous
from flagwise.operators.metrics import gate
from flagwise.plans.common import DEFAULT_MODEL, saved_model, scorable_indicator_rows, valid_indicator_rows
from flagwise.session import new_work_dir
from flagwise.sources.requests import distinct_requests, parsed_rows, with_request_checks
from flagwise.sources.tables import read_table


def flipped(before: Column, after: Column, to: int) -> Column:
    """Names of the interventions whose bit became ``to``, the most significant first."""
    names = [F.when((class_bit(after, i) == to) & (class_bit(before, i) != to), F.lit(name)) for i, name in enumerate(LABEL_NAMES)]
    return F.array_compact(F.array(*names))


def recommendation_change_job(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Every record at which a learner's recommended interventions differ from those of the record before."""
    order = ["recorded_at", "loaded_at", "row_id"]
    path = os.path.join(new_work_dir(spark, "recommendation-changes"), "predictions")
    predicted = saved_model(spark, data_dir, model_id).predict(scorable_indicator_rows(spark, data_dir), keep=["learner_id", *order])
    predicted.drop("votes").write.mode("error").parquet(path)
    rows = with_previous(spark.read.parquet(path), "learner_id", order, "predicted_class", "previous_class")
    before, after = F.col("previous_class"), F.col("predicted_class")
    return rows.where(before != after).select(
        "learner_id", "row_id", "recorded_at", before, after, flipped(before, after, 1).alias("started"), flipped(before, after, 0).alias("stopped")
    )


def model_monitor_job(spark: SparkSession, data_dir: str, threshold: float = 0.75) -> DataFrame:
    """Per week and model in force: how often all four interventions were right, and whether that passes the gate."""
    timeline = ModelTimeline.from_table(read_table(spark, data_dir, "svm_models"), FEATURES)
    scored = timeline.predict(valid_indicator_rows(spark, data_dir), "recorded_at", keep=["recorded_at", "true_class"])
    right = (F.col("predicted_class") == F.col("true_class")).cast("long")
    weekly = scored.groupBy(utc_week(F.col("recorded_at")).alias("week"), "model_id").agg(F.count("*").alias("rows"), F.sum(right).alias("correct"))
    accuracy = F.col("correct") / F.col("rows")
    return weekly.select("*", accuracy.alias("accuracy"), gate(accuracy, threshold).alias("passed"))


def serving_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and indicator: how far the values sent for scoring are from those in the training rows."""
    requests = with_request_checks(distinct_requests(read_table(spark, data_dir, "score_requests")))
    sent = value_counts(parsed_rows(requests, keep=["received_at"]), FEATURES, utc_month(F.col("received_at")).alias("month"))
    trained = value_counts(valid_indicator_rows(spark, data_dir), FEATURES, F.lit(None).cast("date").alias("month"))
    path = os.path.join(new_work_dir(spark, "serving-drift"), "values")
    sorted_parts(sent.unionByName(trained)).write.mode("error").parquet(path)
    return largest_gaps(spark.read.parquet(path), "month").select(
        "month",
        "feature",
        F.col("rows").alias("request_rows"),
        F.col("mean").alias("request_mean"),
        F.col("reference_mean").alias("training_mean"),
        "distance",
    )
