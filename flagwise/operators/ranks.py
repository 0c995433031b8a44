"""Exact ranks over a hash order without a global sort.

Two tools, both exact and independent of partitioning:

* ``rank_cutoffs`` finds the row that sits at given ranks of the order
  ``(h, *tie)`` inside each group. It narrows down with histogram passes
  (a ``groupBy`` over hash buckets, whose result is bounded by
  groups x buckets) and only collects the few rows of the final bucket.
  A filter on the returned cutoffs then selects "the first k rows" in one
  narrow pass, with no shuffle of the data.
* ``global_rank`` numbers every row by an order whose leading part is a
  bucket: bucket sizes are counted, turned into offsets (a small table that
  is broadcast), and a window numbers rows inside each bucket only.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60  # split hashes are 60-bit non-negative integers
BUCKET_BITS = 12
COLLECT_LIMIT = 50_000  # rows of one target bucket that may be collected


def lex_less(cols: Sequence[Column], values: Sequence) -> Column:
    """Lexicographic ``tuple(cols) < tuple(values)``; a shorter ``values`` compares its prefix."""
    cols = list(cols)[: len(values)]
    expr = F.lit(False)
    for i in reversed(range(len(cols))):
        lt = cols[i] < F.lit(values[i])
        if i == len(cols) - 1:
            expr = lt
        else:
            expr = lt | ((cols[i] == F.lit(values[i])) & expr)
    return expr


def rank_cutoffs(
    df: DataFrame,
    h: str,
    tie: Sequence[str],
    targets: dict[Hashable, Sequence[int]],
    group: str | None = None,
) -> dict[tuple[Hashable, int], tuple]:
    """For each ``(group value, rank)`` the ``(h, *tie)`` of the row at that 0-based rank.

    When no row before it shares its hash, the cutoff is shortened to ``(h,)``
    so that filters compare one integer.

    ``h`` must be a non-negative integer column below ``2**HASH_BITS``. Ranks
    at or beyond a group's size are left out of the result.
    """
    # The narrow (group, hash, tie) projection is persisted for the passes: it
    # keeps the hash from being recomputed, and keeps filters from being
    # pushed into (and duplicating) the hash expression.
    narrow = df.select(
        (F.col(group) if group else F.lit(0)).alias("_g"), F.col(h).alias("_h"), *[F.col(t) for t in tie]
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _rank_cutoffs(narrow, "_h", tie, targets, "_g")
    finally:
        narrow.unpersist()


def _rank_cutoffs(df, h, tie, targets, group):
    gcol = F.col(group)
    # state per target: (group, rank) -> (lo, width_bits, residual rank)
    pending = {(g, r): (0, HASH_BITS, r) for g, ranks in targets.items() for r in ranks}
    result: dict[tuple[Hashable, int], tuple] = {}
    while pending:
        # one histogram pass per distinct interval
        intervals = {(g, lo, bits) for (g, _r), (lo, bits, _res) in pending.items()}
        step = {iv: max(iv[2] - BUCKET_BITS, 0) for iv in intervals}
        conds = []
        for g, lo, bits in intervals:
            c = (gcol == F.lit(g)) & (F.col(h) >= F.lit(lo)) & (F.col(h) < F.lit(lo + (1 << bits)))
            conds.append(
                F.when(c, F.struct(F.lit(lo).alias("lo"), F.lit(bits).alias("bits")))
            )
        iv_col = F.coalesce(*conds) if len(conds) > 1 else conds[0]
        # bucket-level counts
        bucketed = (
            df.select(gcol.alias("g"), F.col(h).alias("h"), iv_col.alias("iv"))
            .where(F.col("iv").isNotNull())
            .select(
                "g",
                F.col("iv.lo").alias("lo"),
                F.col("iv.bits").alias("bits"),
                F.expr(f"shiftright(h - iv.lo, greatest(iv.bits - {BUCKET_BITS}, 0))").alias("b"),
            )
            .groupBy("g", "lo", "bits", "b")
            .count()
            .collect()
        )
        hist: dict[tuple, list[tuple[int, int]]] = defaultdict(list)
        for row in bucketed:
            hist[(row["g"], row["lo"], row["bits"])].append((row["b"], row["count"]))
        to_collect: dict[tuple[Hashable, int], tuple[int, int, int]] = {}
        next_pending = {}
        for (g, r), (lo, bits, res) in pending.items():
            buckets = sorted(hist.get((g, lo, bits), []))
            shift = step[(g, lo, bits)]
            before = 0
            found = None
            for b, n in buckets:
                if before + n > res:
                    found = (b, n)
                    break
                before += n
            if found is None:
                continue  # rank beyond the group's size
            b, n = found
            new_lo = lo + (b << shift)
            new_res = res - before
            if n <= COLLECT_LIMIT or shift == 0:
                to_collect[(g, r)] = (new_lo, shift, new_res)
            else:
                next_pending[(g, r)] = (new_lo, shift, new_res)
        if to_collect:
            ranges = {(g, lo, bits) for (g, _r), (lo, bits, _res) in to_collect.items()}
            cond = F.lit(False)
            for g, lo, bits in ranges:
                cond = cond | (
                    (gcol == F.lit(g)) & (F.col(h) >= F.lit(lo)) & (F.col(h) < F.lit(lo + (1 << bits)))
                )
            rows = df.where(cond).select(gcol.alias("g"), F.col(h), *[F.col(t) for t in tie]).collect()
            by_range: dict[tuple, list[tuple]] = defaultdict(list)
            for row in rows:
                hv = row[1]
                for g, lo, bits in ranges:
                    if row[0] == g and lo <= hv < lo + (1 << bits):
                        by_range[(g, lo, bits)].append(tuple(row[1:]))
            for key in by_range:
                by_range[key].sort()
            for (g, r), (lo, bits, res) in to_collect.items():
                ordered = by_range[(g, lo, bits)]
                cut = ordered[res]
                # The hash alone separates the rows when no earlier row shares it.
                if res == 0 or ordered[res - 1][0] != cut[0]:
                    cut = cut[:1]
                result[(g, r)] = cut
        pending = next_pending
    return result


def first_k_filter(h: str, tie: Sequence[str], cutoff: tuple | None) -> Column:
    """True for rows ordered strictly before ``cutoff``; all rows when it is None."""
    if cutoff is None:
        return F.lit(True)
    return lex_less([F.col(h), *[F.col(t) for t in tie]], cutoff)


def global_rank(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    partition: Sequence[str] = (),
    name: str = "rank",
    broadcast_offsets: bool = True,
) -> DataFrame:
    """Add a 0-based rank of each row within ``partition``, ordered by ``(bucket, *order)``.

    Bucket sizes are counted per partition key; their offsets form a table of
    (partition keys x buckets) rows that is broadcast back. Rows are then
    numbered inside each bucket, so no single task sorts a whole partition.
    With ``broadcast_offsets=False`` the offsets are joined back by a shuffle
    join instead, for bucketings whose number of buckets grows with the data.
    """
    part_cols = [F.col(p) for p in partition]
    with_b = df.withColumn("_bucket", bucket)
    counts = with_b.groupBy(*partition, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_off = Window.partitionBy(*part_cols).orderBy("_bucket") if partition else Window.orderBy("_bucket")
    offsets = counts.select(
        *partition,
        "_bucket",
        (F.sum("_n").over(w_off.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"),
    )
    joined = with_b.join(F.broadcast(offsets) if broadcast_offsets else offsets, [*partition, "_bucket"])
    w_in = Window.partitionBy(*part_cols, F.col("_bucket")).orderBy(*order)
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(w_in) - 1).cast("bigint")).drop(
        "_bucket", "_offset"
    )
