"""Inputs shared by many queries: valid indicator rows, saved models, artifact writing."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.labels import pack_labels
from flagwise.functions.schema import FEATURES
from flagwise.functions.validation import features_valid, trainable
from flagwise.models.ovo import ModelNotFoundError, OneVsOneModel
from flagwise.sources.tables import read_table

log = logging.getLogger("flagwise")

DEFAULT_MODEL = "svc-linear-2026-02"
PARTIAL_MODEL = "svc-linear-2026-06"
WIDE_MODEL = "svc-linear-wide-2026-09"
SEED = 42
TRAIN_FRACTION = 0.8


def valid_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows fit for training, with their packed ``true_class``."""
    ind = read_table(spark, data_dir, "indicators")
    return ind.where(trainable()).withColumn("true_class", pack_labels())


def scorable_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows whose eleven features are all present and not NaN."""
    return read_table(spark, data_dir, "indicators").where(features_valid(FEATURES))


def saved_model(spark: SparkSession, data_dir: str, model_id: str) -> OneVsOneModel:
    """Load one model from the saved-model table; a missing model is an error."""
    models = read_table(spark, data_dir, "svm_models")
    try:
        return OneVsOneModel.from_table(models, model_id)
    except ModelNotFoundError as exc:
        raise ModelNotFoundError(f"saved model {model_id!r} not found") from exc


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file through the Hadoop file system of ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    return "\n".join(r["value"] for r in spark.read.text(path, wholetext=True).collect())
