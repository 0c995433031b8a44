"""Seeded train/test splits, stratified folds and per-epoch mini-batches.

All assignments derive from a seeded hash of each row's key, so they do not
change with partitioning, file order or reruns:

``h = first 15 hex digits of md5('<seed>:<key>')`` as a 60-bit integer.

* ``split_exact`` puts exactly ``round(fraction * n)`` rows (halves up) in the
  training split: those with the smallest ``(h, key)``. The cutoff row is
  found by ``rank_cutoffs``; the split itself is a filter, and the test split
  is its negation, so duplicated content under different keys stays apart.
* ``stratified_folds`` cuts each class, in hash order, into ``k`` contiguous
  runs whose sizes differ by at most one (cutoffs again, then a ``CASE``).
* ``epoch_batches`` numbers rows per epoch by a fresh seeded hash and cuts
  them into batches; test rows keep their stored order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.operators.ranks import first_k_filter, global_rank, lex_less, rank_cutoffs


def seeded_hash(seed: int | str, keys: Sequence[str | Column]) -> Column:
    """60-bit hash of ``'<seed>:<key1>:<key2>...'``; equal to the SQL form below.

    Spark: ``CAST(conv(substr(md5(concat('42:', row_id)), 1, 15), 16, 10) AS BIGINT)``.
    """
    parts: list[Column] = [F.lit(f"{seed}:")]
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(":"))
        col = F.col(k) if isinstance(k, str) else k
        parts.append(col.cast("string"))
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 15), 16, 10).cast("bigint")


def train_size(n: int, fraction: float) -> int:
    """``round(fraction * n)`` with halves rounded up."""
    return int(math.floor(fraction * n + 0.5))


def split_exact(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.8,
    seed: int = 42,
    n: int | None = None,
) -> tuple[DataFrame, DataFrame, dict]:
    """Split ``df`` into (train, test) with exactly ``round(fraction * n)`` train rows.

    ``key`` must be unique per row. Returns the two DataFrames (without the
    hash column) and a dict with ``n``, ``n_train`` and ``n_test``.
    """
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    if n is None:
        n = hashed.count()
    k = train_size(n, fraction)
    cutoff = None
    if k < n:
        cutoff = rank_cutoffs(hashed, "_h", key, {0: [k]})[(0, k)]
    is_train = first_k_filter("_h", key, cutoff)
    train = hashed.where(is_train).drop("_h")
    test = hashed.where(~is_train).drop("_h")
    return train, test, {"n": n, "n_train": k, "n_test": n - k}


def split_column(
    df: DataFrame,
    key: Sequence[str],
    fraction: float = 0.8,
    seed: int = 42,
    n: int | None = None,
    name: str = "split",
) -> tuple[DataFrame, dict]:
    """Like ``split_exact`` but one DataFrame with a ``split`` column of 'train'/'test'."""
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    if n is None:
        n = hashed.count()
    k = train_size(n, fraction)
    cutoff = None
    if k < n:
        cutoff = rank_cutoffs(hashed, "_h", key, {0: [k]})[(0, k)]
    is_train = first_k_filter("_h", key, cutoff)
    out = hashed.withColumn(name, F.when(is_train, F.lit("train")).otherwise(F.lit("test"))).drop("_h")
    return out, {"n": n, "n_train": k, "n_test": n - k}


def stratified_folds(
    df: DataFrame,
    key: Sequence[str],
    label: str,
    k: int = 5,
    seed: int = 42,
    name: str = "fold",
) -> DataFrame:
    """Add ``fold`` in ``0..k-1``: within each class, fold sizes differ by at most one.

    The class sizes come from one small aggregation; the fold boundaries from
    ``rank_cutoffs``; the assignment is a per-row ``CASE`` with no shuffle.
    """
    hashed = df.withColumn("_fh", seeded_hash(f"fold-{seed}", key))
    sizes = {r[label]: r["n"] for r in hashed.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    targets = {c: sorted({(f * m) // k for f in range(1, k)} - {0}) for c, m in sizes.items()}
    targets = {c: t for c, t in targets.items() if t}
    cuts = rank_cutoffs(hashed, "_fh", key, targets, group=label) if targets else {}
    order_cols = [F.col("_fh"), *[F.col(c) for c in key]]
    # fold = number of the class's cut points at or below the row, in (hash, key) order.
    # Cut points whose hash is unique are looked up from literal maps; the rare
    # ones that need the key as a tie-break get their own comparison.
    fold = F.lit(0)
    for f in range(1, k):
        simple = {}
        tied = []
        for c, m in sizes.items():
            r = (f * m) // k
            if r == 0:
                simple[c] = None
                continue
            cut = cuts[(c, r)]
            if len(cut) == 1:
                simple[c] = cut[0]
            else:
                tied.append((c, cut))
        zero_cut = [c for c, v in simple.items() if v is None]
        hashed_cut = {c: v for c, v in simple.items() if v is not None}
        term = F.lit(0)
        if hashed_cut:
            cut_map = F.create_map(*[x for c, v in hashed_cut.items() for x in (F.lit(c), F.lit(v))])
            term = F.coalesce((F.col("_fh") >= F.element_at(cut_map, F.col(label))).cast("int"), F.lit(0))
        for c in zero_cut:
            term = F.when(F.col(label) == F.lit(c), F.lit(1)).otherwise(term)
        for c, cut in tied:
            ge = F.when(lex_less(order_cols, cut), F.lit(0)).otherwise(F.lit(1))
            term = F.when(F.col(label) == F.lit(c), ge).otherwise(term)
        fold = fold + term
    return hashed.withColumn(name, fold.cast("int")).drop("_fh")


def _bucket_of(h: Column, bits: int) -> Column:
    return F.shiftright(h, 60 - bits)


def bucket_bits_for(n: int, target_rows: int = 1_000_000) -> int:
    """Hash-bucket bits so that one bucket holds about ``target_rows`` rows."""
    return max(1, min(20, math.ceil(math.log2(max(n, 1) / target_rows + 1)) + 1))


def epoch_batches(
    train: DataFrame,
    test: DataFrame,
    key: str,
    test_order: Sequence[str],
    batch_size: int = 32,
    epochs: int = 10,
    seed: int = 42,
) -> DataFrame:
    """Rows ``(split, epoch, key, batch, slot)`` for a mini-batch training schedule.

    Training rows appear once per epoch ``1..epochs`` in a seeded shuffle that
    changes every epoch; test rows appear once with epoch 0 in ``test_order``.
    Batches hold ``batch_size`` rows except the last, which holds the rest.
    """
    n_train = train.count()
    bits = bucket_bits_for(n_train)
    ep = train.select(F.col(key), F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    ep = ep.withColumn("_eh", seeded_hash(seed, [F.col("epoch"), F.col(key)]))
    ranked = global_rank(ep, _bucket_of(F.col("_eh"), bits), [F.col("_eh"), F.col(key)], partition=["epoch"])
    train_rows = ranked.select(
        F.lit("train").alias("split"),
        F.col("epoch").cast("int"),
        F.col(key),
        F.floor(F.col("rank") / batch_size).cast("int").alias("batch"),
        (F.col("rank") % batch_size).cast("int").alias("slot"),
    )
    first = test_order[0]
    rest = [F.col(c) for c in test_order[1:]]
    ranked_t = global_rank(test.select(key, *test_order), F.col(first), rest + [F.col(key)])
    test_rows = ranked_t.select(
        F.lit("test").alias("split"),
        F.lit(0).cast("int").alias("epoch"),
        F.col(key),
        F.floor(F.col("rank") / batch_size).cast("int").alias("batch"),
        (F.col("rank") % batch_size).cast("int").alias("slot"),
    )
    return train_rows.unionByName(test_rows)
