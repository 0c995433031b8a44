"""A folder of saved models in which the next step always finds the latest whole one.

Every model gets a folder of its own below it, named by the time of saving. A model counts once its
metadata, which is written last, is complete. A reader so never sees half a model, and a failed save
leaves the earlier model in force.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import SparkSession

from flagwise.models.ovo import ModelNotFoundError, OneVsOneModel


def publish_model(spark: SparkSession, model: OneVsOneModel, folder: str) -> str:
    """Save ``model`` as the latest of ``folder`` and return its own path."""
    path = os.path.join(folder, f"model-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
    model.save(spark, path)
    return path


def load_latest_model(spark: SparkSession, folder: str) -> OneVsOneModel:
    """The latest whole model of ``folder``; an error if it holds none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = sorted((entry.getPath().getName() for entry in files.listStatus(root)), reverse=True) if files.exists(root) else []
    for name in names:
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, name, "metadata", "_SUCCESS"))
        if name.startswith("model-") and files.exists(done):
            return OneVsOneModel.load(spark, os.path.join(folder, name))
    raise ModelNotFoundError(f"no saved model in {folder}")
