"""Serving queries: scoring requests in, named intervention flags out.

The same stateless transform serves a table of requests (batch) and a stream
of them (``flagwise.streaming.recommend``): check and parse each request,
score its rows with the saved model's column expressions, and render the
four flags per row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.schema import FEATURES, LABELS
from flagwise.models.ovo import OneVsOneModel
from flagwise.plans.common import DEFAULT_MODEL, saved_model
from flagwise.plans.scoring import recommendation_columns
from flagwise.session import new_work_dir
from flagwise.sources.requests import distinct_requests, parsed_rows, rejected, with_request_checks
from flagwise.sources.tables import read_table


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feature rows of every accepted request, with request id and position."""
    checked = with_request_checks(distinct_requests(score_requests(spark, data_dir)))
    return parsed_rows(checked)


def rejected_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be answered, each with the first failing reason, written to a quarantine table."""
    checked = with_request_checks(distinct_requests(score_requests(spark, data_dir)))
    path = os.path.join(new_work_dir(spark, "quarantine"), "requests")
    rejected(checked).write.mode("error").parquet(path)
    return spark.read.parquet(path)


RECOMMENDATION_COLUMNS = ["request_id", "pos", "predicted_class", *LABELS, "response"]


def recommend_requests(model: OneVsOneModel, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(recommendations, rejections) for a DataFrame of distinct requests."""
    checked = with_request_checks(requests, model.feature_names)
    rows = parsed_rows(checked, model.feature_names)
    pred = model.predict(rows, keep=["request_id", "pos"])
    recs = pred.select("request_id", "pos", "predicted_class", *recommendation_columns(flags_name="response"))
    return recs, rejected(checked)


def recommend_batch_job(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score the request table; write recommendations and the quarantined requests."""
    model = saved_model(spark, data_dir, model_id)
    recs, rej = recommend_requests(model, distinct_requests(score_requests(spark, data_dir)))
    out_dir = new_work_dir(spark, "recommend-batch")
    rej.write.mode("error").parquet(os.path.join(out_dir, "rejected"))
    recs.write.mode("error").parquet(os.path.join(out_dir, "recommendations"))
    return spark.read.parquet(os.path.join(out_dir, "recommendations"))


def response_json(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Per accepted request: its row count and the JSON array of flag records in row order.

    A request's rows come from one body (a few hundred lines at most), so
    collecting them per request is bounded by the request size.
    """
    model = saved_model(spark, data_dir, model_id)
    recs, _rej = recommend_requests(model, distinct_requests(score_requests(spark, data_dir)))
    grouped = recs.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "response"))).alias("_rs")
    )
    return grouped.select(
        "request_id",
        F.size("_rs").cast("int").alias("rows"),
        F.concat(F.lit("["), F.array_join(F.transform("_rs", lambda r: r["response"]), ","), F.lit("]")).alias("response"),
    )


__all__ = [
    "FEATURES",
    "RECOMMENDATION_COLUMNS",
    "parse_requests",
    "recommend_batch_job",
    "recommend_requests",
    "rejected_requests",
    "response_json",
]
