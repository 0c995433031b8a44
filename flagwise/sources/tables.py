"""Parquet tables of the workload, one file or folder per table under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.session import ship_package


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<data_dir>/<name>.parquet``).

    Also makes sure this package is importable in the session's Python
    workers, which run the NumPy parts of several jobs.
    """
    ship_package(spark)
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicators")


def svm_model_rows(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    """The pair rows of one saved one-vs-one model (filter pushed to the scan)."""
    return read_table(spark, data_dir, "svm_models").where(F.col("model_id") == model_id)


def net_tensor_rows(spark: SparkSession, data_dir: str, model_id: str) -> DataFrame:
    return read_table(spark, data_dir, "net_weights").where(F.col("model_id") == model_id)
