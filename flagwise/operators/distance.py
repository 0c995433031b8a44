"""Exact distance between two distributions: the largest gap between their shares of values up to a point.

Values are counted first, so that a frequent one is a single row, and sorted over range partitions.
Running sums are made inside each partition and raised by the totals of the partitions before it.
No task sees all values of a feature.

Between two neighbouring values of a sample its share doesn't change while that of the reference
only grows. The largest gap therefore lies at a value of the sample or just before one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(rows: DataFrame, features: list[str], *by: Column) -> DataFrame:
    """How often each feature has each value: ``by``, ``feature``, ``value``, ``n``."""
    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), (F.col(f) + 0.0).alias("value")) for f in features]))
    melted = rows.select(*by, cells.alias("_cell"))
    melted = melted.select(*melted.columns[:-1], "_cell.*")
    return melted.groupBy(*melted.columns).agg(F.count("*").alias("n"))


def sorted_parts(counts: DataFrame) -> DataFrame:
    """Deal value counts to range partitions and number these in ``part``; write the result before reading it twice."""
    return counts.repartitionByRange("feature", "value").withColumn("part", F.spark_partition_id())


def largest_gaps(counts: DataFrame, sample: str) -> DataFrame:
    """Per ``sample`` and feature: ``rows``, ``mean``, ``reference_mean`` and ``distance``.

    ``counts`` is a table that :func:`sorted_parts` made of ``sample``, ``feature``, ``value`` and
    ``n``; rows whose ``sample`` is null are the reference.
    """
    reference = F.when(F.col(sample).isNull(), F.col("n")).otherwise(0)
    totals = counts.groupBy("part", "feature", sample).agg(F.sum("n").alias("own"), F.sum(F.col("n") * F.col("value")).alias("weight"))
    # One row for each partition, feature and sample: small enough for windows over a feature.
    parts = totals.groupBy("feature", "part").agg(F.sum(F.when(F.col(sample).isNull(), F.col("own")).otherwise(0)).alias("own"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reference_before = parts.select("feature", "part", F.coalesce(F.sum("own").over(earlier("feature")), F.lit(0)).alias("reference_before"))
    sample_before = totals.where(F.col(sample).isNotNull()).select(
        "feature", "part", sample, F.coalesce(F.sum("own").over(earlier("feature", sample)), F.lit(0)).alias("sample_before")
    )
    by_value = Window.partitionBy("part", "feature").orderBy("value")
    up_to = by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        "*", F.sum(reference).over(up_to).alias("reference_up_to"), F.sum(reference).over(by_value.rangeBetween(Window.currentRow, Window.currentRow)).alias("reference_at")
    ).where(F.col(sample).isNotNull())
    own = Window.partitionBy("part", "feature", sample).orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranked.withColumn("sample_up_to", F.sum("n").over(own))
    whole = totals.groupBy("feature", sample).agg(F.sum("own").alias("rows"), (F.sum("weight") / F.sum("own")).alias("mean"))
    known = whole.where(F.col(sample).isNull()).select("feature", F.col("rows").alias("reference_rows"), F.col("mean").alias("reference_mean"))
    sizes = whole.where(F.col(sample).isNotNull()).join(known, "feature", "left")
    placed = ranked.join(reference_before, ["feature", "part"]).join(sample_before, ["feature", "part", sample]).join(sizes, ["feature", sample])
    of_reference = lambda extra: (F.col("reference_before") + F.col("reference_up_to") - extra) / F.col("reference_rows")
    of_sample = lambda extra: (F.col("sample_before") + F.col("sample_up_to") - extra) / F.col("rows")
    gap = F.greatest(F.abs(of_sample(0) - of_reference(0)), F.abs(of_sample(F.col("n")) - of_reference(F.col("reference_at"))))
    return placed.groupBy(sample, "feature", "rows", "mean", "reference_mean").agg(F.max(gap).alias("distance"))
