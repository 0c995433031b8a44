"""Exact seeded splits, stratified folds and epoch batches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flagwise.operators.splits import epoch_batches, split_exact, stratified_folds


@pytest.mark.parametrize("n,expected", [(1, 1), (2, 2), (3, 2), (7, 6), (10, 8), (101, 81)])
def test_train_size_is_exact(spark, n, expected):
    df = spark.range(n).select(F.col("id").alias("row_id"))
    train, test, sizes = split_exact(df, ["row_id"])
    assert train.count() == expected == sizes["n_train"]
    assert test.count() == n - expected
    assert set(r[0] for r in train.collect()).isdisjoint(r[0] for r in test.collect())


def test_identical_rows_stay_apart(spark):
    # Ten rows with the same content under different keys.
    df = spark.createDataFrame([(i, 0.5, 1) for i in range(10)], "row_id long, v double, c int")
    train, test, _ = split_exact(df, ["row_id"])
    assert (train.count(), test.count()) == (8, 2)


def test_split_does_not_depend_on_partitioning(spark):
    df = spark.range(2000).select(F.col("id").alias("row_id"))
    a = {r[0] for r in split_exact(df.repartition(1), ["row_id"])[0].collect()}
    b = {r[0] for r in split_exact(df.repartition(7), ["row_id"])[0].collect()}
    assert a == b and len(a) == 1600


def test_folds_balanced_within_class(spark):
    rows = [(i, i % 3 if i % 11 else 7) for i in range(503)]
    df = spark.createDataFrame(rows, "row_id long, cls long")
    folded = stratified_folds(df, ["row_id"], "cls", k=5)
    counts = folded.groupBy("cls", "fold").count().collect()
    per_class = {}
    for r in counts:
        per_class.setdefault(r["cls"], []).append(r["count"])
    sizes = dict(df.groupBy("cls").count().collect())
    for c, got in per_class.items():
        m = sizes[c]
        assert sorted(set(got)) <= sorted({m // 5, -(-m // 5)})
        assert sum(got) == m


def test_epoch_batches(spark):
    train = spark.range(70).select(F.col("id").alias("sample_id"))
    test = spark.createDataFrame([(100 + i, f"s{i % 2}", i) for i in range(40)], "sample_id long, shard string, position int")
    out = epoch_batches(train, test.select("sample_id", "shard", "position"), "sample_id", ["shard", "position"], 32, 3, 1)
    rows = out.collect()
    tr = [r for r in rows if r.split == "train"]
    assert len(tr) == 210
    for e in (1, 2, 3):
        ep = [r for r in tr if r.epoch == e]
        assert sorted(r.sample_id for r in ep) == list(range(70))
        assert sorted((r.batch, r.slot) for r in ep) == sorted((i // 32, i % 32) for i in range(70))
    order1 = [r.sample_id for r in sorted((r for r in tr if r.epoch == 1), key=lambda r: (r.batch, r.slot))]
    order2 = [r.sample_id for r in sorted((r for r in tr if r.epoch == 2), key=lambda r: (r.batch, r.slot))]
    assert order1 != order2
    te = sorted((r for r in rows if r.split == "test"), key=lambda r: (r.batch, r.slot))
    expected = [100 + i for i in sorted(range(40), key=lambda i: (f"s{i % 2}", i))]
    assert [r.sample_id for r in te] == expected
