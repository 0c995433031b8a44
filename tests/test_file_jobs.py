"""Upload-tree queries and jobs on a few files written by hand."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from flagwise.functions.schema import FEATURES, LABEL_NAMES, LABELS, WIDE_FEATURES
from flagwise.plans import files
from flagwise.plans.files import EmptyInputError

LINE = ",".join(["0.5"] * 11)
HEADER = ",".join(FEATURES + LABEL_NAMES)
WIDE_HEADER = ",".join(WIDE_FEATURES + LABEL_NAMES)


@pytest.fixture(scope="module")
def uploads(spark, tmp_path_factory):
    """Two CSV files and a text file in one tree, one CSV file in the wide tree."""
    folder = str(tmp_path_factory.mktemp("uploads"))
    day = datetime.datetime(2026, 1, 1)
    rows = [
        (2, "indicators", "indicators/b/two.csv", day, f"{HEADER}\n{LINE},0,0,0,1\n"),
        (1, "indicators", "indicators/a/one.CSV", day, f"{HEADER}\n{LINE},1,0,0,0\n{LINE},1,1,0,0\n"),
        (0, "indicators", "indicators/a/notes.txt", day, f"{HEADER}\n{LINE},0,1,1,1\n"),
        (3, "indicators_wide", "indicators_wide/w.csv", day, f"{WIDE_HEADER}\n{LINE},7,8,0,0,1,0\n"),
    ]
    schema = "file_id long, tree string, path string, modified_at timestamp, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/csv_files.parquet")
    return folder


def flags(df):
    return sorted("".join(str(r[c]) for c in LABELS) for r in df.collect())


def test_tree_scan_leaves_out_other_files(spark, uploads):
    assert flags(files.scan_csv_tree(spark, uploads)) == ["0001", "1000", "1100"]


def test_scan_of_all_files_ignores_the_extension(spark, uploads):
    assert flags(files.scan_all_files(spark, uploads)) == ["0001", "0111", "1000", "1100"]


def test_named_file_scan(spark, uploads):
    assert flags(files.scan_csv_file(spark, uploads)) == ["1000", "1100"]
    assert flags(files.scan_csv_file(spark, uploads, "indicators/b/two.csv")) == ["0001"]
    with pytest.raises(FileNotFoundError, match="indicators/none.csv"):
        files.scan_csv_file(spark, uploads, "indicators/none.csv")


def test_leading_and_trailing_columns(spark, uploads):
    leading = files.columns_leading(spark, uploads).collect()
    assert len(leading) == 2
    assert all(r["feature_names"] == FEATURES and r["label_names"] == LABEL_NAMES for r in leading)
    trailing = {r["path"]: r for r in files.columns_trailing(spark, uploads).collect()}
    assert trailing["indicators_wide/w.csv"]["feature_names"] == WIDE_FEATURES
    assert {r["n_features"] for r in trailing.values()} == {11, 13}
    assert all(r["label_names"] == LABEL_NAMES for r in trailing.values())


def test_split_job_keeps_every_line(spark, uploads):
    split = files.preprocess_split_job(spark, uploads)
    assert flags(split) == ["0001", "1000", "1100"]
    assert {r["split"]: r["count"] for r in split.groupBy("split").count().collect()} == {"train": 2, "test": 1}


def test_jobs_name_the_empty_folder(spark, uploads, tmp_path):
    table = spark.read.parquet(f"{uploads}/csv_files.parquet").where(F.col("path").endswith(".txt"))
    table.write.parquet(f"{tmp_path}/csv_files.parquet")
    with pytest.raises(EmptyInputError, match="indicators"):
        files.preprocess_split_job(spark, str(tmp_path))
    with pytest.raises(EmptyInputError, match="indicators"):
        files.batch_transform_files(spark, str(tmp_path))
    with pytest.raises(EmptyInputError, match="indicators_wide"):
        files.evaluate_wide_model(spark, str(tmp_path))
