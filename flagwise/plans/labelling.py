"""Queries over the labelled indicator table: packing, validation and profiles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagwise.functions.labels import (
    class_bits,
    class_bits_unpadded,
    flags_json,
    labels_valid,
    pack_labels,
    unpacked_columns,
)
from flagwise.functions.schema import FEATURES, LABEL_NAMES, LABELS
from flagwise.functions.validation import quarantine_reasons, trainable
from flagwise.plans.common import valid_indicator_rows
from flagwise.session import new_work_dir
from flagwise.sources.tables import read_table


def pack_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed class per indicator row whose four labels are all 0 or 1.

    Rows with a null or out-of-range label are quarantined by
    ``quarantined_label_rows`` and give no packed row.
    """
    ind = read_table(spark, data_dir, "indicators")
    out_dir = new_work_dir(spark, "pack-labels")
    quarantined_label_rows(spark, data_dir).write.mode("error").parquet(os.path.join(out_dir, "quarantine"))
    return ind.where(labels_valid()).select("row_id", pack_labels().alias("class"))


def quarantined_label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator rows whose labels cannot be packed, with the first bad label."""
    ind = read_table(spark, data_dir, "indicators").select("row_id", *LABELS)
    q = quarantine_reasons(ind, features=[], labels=LABELS)
    return q


def model_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    models = read_table(spark, data_dir, "svm_models")
    return (
        models.select(F.col("class_a").alias("class"))
        .union(models.select(F.col("class_b").alias("class")))
        .distinct()
    )


def class_bits_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class found in the saved models as padded and unpadded base-2 text."""
    c = F.col("class")
    return model_classes(spark, data_dir).select(
        c, class_bits(c, len(LABELS)).alias("bits"), class_bits_unpadded(c).alias("bits_unpadded")
    )


def unpack_labels_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class of the saved models as four integer flags and the service's JSON record."""
    c = F.col("class")
    in_range = F.when((c < 0) | (c >= 1 << len(LABELS)), F.raise_error(F.lit("class out of range")))
    return model_classes(spark, data_dir).select(
        c, *unpacked_columns(F.coalesce(in_range.cast("bigint"), c)), flags_json(c, LABEL_NAMES).alias("flags")
    )


def label_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows per packed class with the class bits and its share of valid rows."""
    valid = valid_indicator_rows(spark, data_dir)
    counts = valid.groupBy(F.col("true_class").alias("class")).agg(F.count(F.lit(1)).alias("rows"))
    # The per-class table has at most 2**labels rows, so one window over it is cheap.
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "class",
        class_bits(F.col("class")).alias("bits"),
        "rows",
        (F.col("rows") / total).alias("share"),
    )


def label_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: rows with 1, with 0, unusable cells, and the share of ones."""
    ind = read_table(spark, data_dir, "indicators")
    aggs = []
    for name in LABELS:
        aggs += [
            F.sum(F.when(F.col(name) == 1, 1).otherwise(0)).alias(f"{name}_1"),
            F.sum(F.when(F.col(name) == 0, 1).otherwise(0)).alias(f"{name}_0"),
            F.sum(F.when(F.col(name).isin(0, 1), 0).otherwise(1)).alias(f"{name}_x"),
        ]
    one = ind.agg(*aggs)
    stacked = F.array(
        *[
            F.struct(
                F.lit(display).alias("label"),
                F.col(f"{name}_1").cast("bigint").alias("ones"),
                F.col(f"{name}_0").cast("bigint").alias("zeros"),
                F.col(f"{name}_x").cast("bigint").alias("unusable"),
            )
            for name, display in zip(LABELS, LABEL_NAMES)
        ]
    )
    return one.select(F.inline(stacked)).select(
        "label",
        F.coalesce("ones", F.lit(0)).alias("ones"),
        F.coalesce("zeros", F.lit(0)).alias("zeros"),
        F.coalesce("unusable", F.lit(0)).alias("unusable"),
        F.try_divide(F.col("ones").cast("double"), (F.col("ones") + F.col("zeros")).cast("double")).alias(
            "share_ones"
        ),
    )


def validate_indicator_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: each indicator row failing a check, with the first reason and cell.

    The quarantine is written as a table and read back.
    """
    ind = read_table(spark, data_dir, "indicators")
    path = os.path.join(new_work_dir(spark, "quarantine"), "indicators")
    quarantine_reasons(ind, FEATURES, LABELS).write.mode("error").parquet(path)
    return spark.read.parquet(path)


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the training matrix: valid rows, feature width, distinct classes, invalid rows."""
    ind = read_table(spark, data_dir, "indicators")
    ok = trainable()
    cls = F.when(ok, pack_labels())
    return ind.agg(
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("rows"),
        F.lit(len(FEATURES)).cast("int").alias("features"),
        F.count_distinct(cls).cast("bigint").alias("classes"),
        F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("invalid_rows"),
    ).select(
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "features",
        "classes",
        F.coalesce("invalid_rows", F.lit(0)).cast("bigint").alias("invalid_rows"),
    )
