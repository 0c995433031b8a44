"""Queries over trees of uploaded indicator CSV files.

The upload trees are given as a table of file texts (``csv_files``: ``tree``,
``path``, ``body``). Every query here is also available for a real folder of
files through ``flagwise.sources.csv_text.read_file_texts``, which yields the
same ``(path, body)`` shape.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.labels import pack_labels
from flagwise.functions.schema import FEATURES, LABEL_COLUMN, LABEL_NAMES, LABELS, WIDE_FEATURES
from flagwise.functions.validation import trainable
from flagwise.operators import metrics
from flagwise.operators.ranks import global_rank
from flagwise.operators.splits import split_column
from flagwise.plans.common import DEFAULT_MODEL, SEED, TRAIN_FRACTION, WIDE_MODEL, log, saved_model
from flagwise.session import new_work_dir
from flagwise.sources.csv_text import (
    EmptyInputError,
    csv_named,
    data_rows,
    file_lines,
    header_text,
    leading_split,
    scorable_mask,
    trailing_split,
    typed_indicator_rows,
    under_folder,
)
from flagwise.sources.tables import read_table
from flagwise.plans.scoring import recommendation_columns


def file_texts(spark: SparkSession, data_dir: str, trees: Sequence[str] = ("indicators",), csv_only: bool = True) -> DataFrame:
    """Files of the given upload trees as ``(tree, path, body)``."""
    files = read_table(spark, data_dir, "csv_files").where(F.col("tree").isin(*trees))
    if csv_only:
        files = files.where(csv_named(F.col("path")))
    return files.select("tree", "path", "body")


def require_files(files: DataFrame, folder: str) -> None:
    """Fail with an error naming ``folder`` when it holds no file."""
    if files.limit(1).count() == 0:
        raise EmptyInputError(f"no input files under folder {folder!r}")


def scan_csv_tree(spark: SparkSession, data_dir: str, tree: str = "indicators") -> DataFrame:
    """Every CSV data line of the tree, columns aligned by header name."""
    files = file_texts(spark, data_dir, [tree])
    require_files(files, tree)
    return typed_indicator_rows(files)


def scan_all_files(spark: SparkSession, data_dir: str, tree: str = "indicators") -> DataFrame:
    """Every file of the tree read as headed CSV, whatever its extension."""
    files = file_texts(spark, data_dir, [tree], csv_only=False)
    require_files(files, tree)
    return typed_indicator_rows(files)


def scan_csv_file(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One named CSV file with declared types (nothing inferred).

    Without ``path``, the CSV file of the indicator tree with the smallest
    ``file_id`` is read.
    """
    table = read_table(spark, data_dir, "csv_files")
    if path is None:
        first = (
            table.where((F.col("tree") == "indicators") & csv_named(F.col("path")))
            .agg(F.min_by("path", "file_id").alias("path"))
            .collect()
        )
        path = first[0]["path"] if first else None
        if path is None:
            raise EmptyInputError("no CSV file in the indicator tree")
    files = table.where(F.col("path") == path).select("path", "body")
    if files.limit(1).count() == 0:
        raise FileNotFoundError(f"CSV file not found: {path}")
    return typed_indicator_rows(files).drop("path")


def columns_leading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: the first eleven header names as features, the rest as labels."""
    files = file_lines(file_texts(spark, data_dir, ["indicators"]))
    feats, labels = leading_split(F.col("header"), len(FEATURES))
    return files.select("path", feats.alias("feature_names"), labels.alias("label_names"))


def columns_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file of both trees: the last four header names as labels, the rest as features."""
    files = file_lines(file_texts(spark, data_dir, ["indicators", "indicators_wide"]))
    feats, labels = trailing_split(F.col("header"), len(LABELS))
    return files.select(
        "path", feats.alias("feature_names"), labels.alias("label_names"), F.size(feats).cast("int").alias("n_features")
    )


def header_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files grouped by (tree, header) with their counts of files and data lines."""
    files = file_lines(file_texts(spark, data_dir, ["indicators", "indicators_wide"]))
    return files.groupBy("tree", header_text(F.col("header")).alias("header")).agg(
        F.count(F.lit(1)).alias("files"), F.sum(F.size("data")).cast("bigint").alias("data_lines")
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of both trees by column name; absent columns are null, duplicates kept."""
    files = file_texts(spark, data_dir, ["indicators", "indicators_wide"])
    return typed_indicator_rows(files, WIDE_FEATURES)


def content_key(columns: Sequence[str]) -> F.Column:
    """A digest of the row's values, equal for equal rows (nulls equal)."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def csv_row_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stable key per data line: content digest plus occurrence among equal rows.

    Occurrences are numbered in (path, line) order. Equal rows may be very
    many (a re-uploaded file, a repeated line), so the numbering is split by
    file: the per-(content, file) counts give offsets, and rows are numbered
    only within their own file.
    """
    rows = typed_indicator_rows(file_texts(spark, data_dir, ["indicators"]))
    cols = FEATURES + LABELS
    keyed = rows.withColumn("_ck", content_key(cols))
    ranked = global_rank(keyed, F.col("path"), [F.col("line")], partition=["_ck"], name="_r", broadcast_offsets=False)
    occ = (F.col("_r") + 1).cast("int")
    return ranked.select(
        "path",
        "line",
        occ.alias("occurrence"),
        F.concat(F.col("_ck"), F.lit("#"), occ.cast("string")).alias("row_key"),
    )


GUARD_FOLDERS = ("indicators", "indicators_wide", "indicators/1999-01")


def input_folder_status(spark: SparkSession, data_dir: str, folders: Sequence[str] = GUARD_FOLDERS) -> DataFrame:
    """Per folder: the number of CSV files under it and 'ok' or 'error'."""
    files = read_table(spark, data_dir, "csv_files").where(csv_named(F.col("path")))
    counts = files.agg(
        *[F.sum(F.when(under_folder(F.col("path"), f), 1).otherwise(0)).alias(f"_c{i}") for i, f in enumerate(folders)]
    )
    stacked = F.array(
        *[F.struct(F.lit(f).alias("folder"), F.coalesce(F.col(f"_c{i}"), F.lit(0)).cast("bigint").alias("csv_files")) for i, f in enumerate(folders)]
    )
    return counts.select(F.inline(stacked)).select(
        "folder", "csv_files", F.when(F.col("csv_files") > 0, "ok").otherwise("error").alias("status")
    )


def guard_input_folders(status: DataFrame) -> None:
    """Raise one error naming every folder that holds no CSV file."""
    empty = [r["folder"] for r in status.where(F.col("status") == "error").collect()]
    if empty:
        raise EmptyInputError(f"no CSV files under folder(s): {', '.join(empty)}")


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status of each checked folder (jobs raise through ``guard_input_folders``)."""
    return input_folder_status(spark, data_dir)


def _csv_columns() -> list:
    return [F.col(n) for n in FEATURES] + [F.col(c).alias(n) for c, n in zip(LABELS, LABEL_NAMES)]


def preprocess_split_job(spark: SparkSession, data_dir: str, tree: str = "indicators") -> DataFrame:
    """Read the CSV tree, check it is not empty, write a seeded 80/20 split as headed CSV folders."""
    guard_input_folders(input_folder_status(spark, data_dir, [tree]))
    rows = typed_indicator_rows(file_texts(spark, data_dir, [tree]))
    out_dir = new_work_dir(spark, "preprocess")
    # Cut the lineage of the parse: the split makes several passes.
    rows.write.mode("error").parquet(os.path.join(out_dir, "rows"))
    rows = spark.read.parquet(os.path.join(out_dir, "rows"))
    split, sizes = split_column(rows, ["path", "line"], TRAIN_FRACTION, SEED)
    log.info("read %d data rows from %s", sizes["n"], tree)
    split.write.mode("error").parquet(os.path.join(out_dir, "split"))
    result = spark.read.parquet(os.path.join(out_dir, "split"))
    for name in ("train", "test"):
        result.where(F.col("split") == name).select(*_csv_columns()).write.mode("error").option(
            "header", True
        ).csv(os.path.join(out_dir, name))
    return result.select("path", "line", "split", *FEATURES, *LABELS)


def batch_transform_files(spark: SparkSession, data_dir: str, model_id: str = DEFAULT_MODEL) -> DataFrame:
    """Score every data line of the indicator CSV files; unscorable lines are quarantined."""
    guard_input_folders(input_folder_status(spark, data_dir, ["indicators"]))
    model = saved_model(spark, data_dir, model_id)
    raw = data_rows(file_texts(spark, data_dir, ["indicators"]), model.feature_names)
    ok = scorable_mask(model.feature_names)
    out_dir = new_work_dir(spark, "batch-transform")
    raw.where(~ok).select("path", "line", F.lit("unscorable_features").alias("reason")).write.mode("error").parquet(
        os.path.join(out_dir, "quarantine")
    )
    typed = raw.where(ok).select("path", "line", *[F.col(f"`{n}`").cast("double").alias(n) for n in model.feature_names])
    pred = model.predict(typed, keep=["path", "line"])
    result = pred.select("path", "line", "predicted_class", *recommendation_columns())
    result.write.mode("error").partitionBy("path").parquet(os.path.join(out_dir, "recommendations"))
    # The schema is given, as no file is written when no line can be scored.
    return spark.read.schema(result.schema).parquet(os.path.join(out_dir, "recommendations")).select(
        "path", "line", "predicted_class", *LABELS, "flags"
    )


def evaluate_wide_model(spark: SparkSession, data_dir: str, model_id: str = WIDE_MODEL) -> DataFrame:
    """Subset accuracy of the thirteen-feature model on the wide CSV tree, labels by name."""
    guard_input_folders(input_folder_status(spark, data_dir, ["indicators_wide"]))
    model = saved_model(spark, data_dir, model_id)
    raw = data_rows(file_texts(spark, data_dir, ["indicators_wide"]), list(model.feature_names) + LABEL_NAMES)
    labels_ok = F.lit(True)
    for n in LABEL_NAMES:
        labels_ok = labels_ok & F.coalesce(F.col(f"`{n}`").isin("0", "1"), F.lit(False))
    valid = raw.where(scorable_mask(model.feature_names) & labels_ok).select(
        *[F.col(f"`{n}`").cast("double").alias(n) for n in model.feature_names],
        *[F.col(f"`{n}`").cast("int").alias(LABEL_COLUMN[n]) for n in LABEL_NAMES],
    )
    scored = model.predict(valid.withColumn("true_class", pack_labels()), keep=["true_class"])
    return metrics.subset_accuracy(scored)


def csv_tree_training_rows(rows: DataFrame) -> DataFrame:
    """Valid data lines of a CSV tree, with their packed class."""
    return rows.where(trainable()).withColumn("true_class", pack_labels())
