"""Row checks for indicator records: which rows can be trained on or scored.

A row can be scored when all of its features are present and not NaN. It can
be trained on when, in addition, every label is 0 or 1. Rows that fail are
quarantined with the first failing check, never silently dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.functions.labels import labels_valid
from flagwise.functions.schema import FEATURES, LABELS


def feature_ok(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(F.col(name))


def features_valid(features: Sequence[str] = FEATURES) -> Column:
    """True when every feature is non-null and not NaN."""
    cond = F.lit(True)
    for name in features:
        cond = cond & F.coalesce(feature_ok(name), F.lit(False))
    return cond


def trainable(features: Sequence[str] = FEATURES, labels: Sequence[str] = LABELS) -> Column:
    """True for rows with usable features and 0/1 labels."""
    return features_valid(features) & labels_valid(labels)


def _first_failing(names: Sequence[str], ok) -> Column:
    expr = F.lit(None).cast("string")
    for name in reversed(names):
        expr = F.when(~F.coalesce(ok(name), F.lit(False)), F.lit(name)).otherwise(expr)
    return expr


def quarantine_reasons(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    labels: Sequence[str] = LABELS,
    key: str = "row_id",
) -> DataFrame:
    """One row per failing record: key, reason, column (the first failing cell).

    Checks in order: ``missing_feature`` (null or NaN feature), ``missing_label``
    (null label), ``bad_label`` (a label other than 0 or 1).
    """
    missing_feature = _first_failing(features, feature_ok)
    missing_label = _first_failing(labels, lambda n: F.col(n).isNotNull())
    bad_label = _first_failing(labels, lambda n: F.col(n).isin(0, 1))
    reason = (
        F.when(missing_feature.isNotNull(), F.lit("missing_feature"))
        .when(missing_label.isNotNull(), F.lit("missing_label"))
        .when(bad_label.isNotNull(), F.lit("bad_label"))
    )
    column = F.coalesce(missing_feature, missing_label, bad_label)
    return (
        df.select(F.col(key), reason.alias("reason"), column.alias("column"))
        .where(F.col("reason").isNotNull())
    )
