"""Scoring requests: CSV text bodies with a header and one line per row to score.

A request is answered only when its content type is exactly ``text/csv``,
its first non-blank line names the model's features once each (in any
order), at least one data line follows, and every data line has exactly one
finite decimal cell per feature. Anything else is rejected whole with the
first failing reason, so one bad request never stops a job.

All checks and the parsing are column expressions over each request row
(higher-order functions over its lines); no shuffle is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagwise.functions.numbers import DECIMAL_PATTERN
from flagwise.functions.schema import FEATURES

CSV_CONTENT_TYPE = "text/csv"


def request_lines(body: Column) -> Column:
    """Lines of a body split at LF or CRLF, blank lines dropped."""
    lines = F.transform(F.split(body, "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    return F.filter(lines, lambda l: F.trim(l) != "")


def _cells(line: Column) -> Column:
    return F.transform(F.split(line, ","), lambda c: F.trim(c))


def with_request_checks(requests: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``_lines``, ``_header`` and ``reason`` (null for an accepted request)."""
    width = len(features)
    expected = F.array(*[F.lit(n) for n in sorted(features)])
    lines = F.when(F.col("body").isNotNull(), request_lines(F.col("body")))
    df = requests.withColumn("_lines", lines)
    header = _cells(F.element_at(F.col("_lines"), 1))
    df = df.withColumn("_header", F.when(F.size("_lines") >= 1, header))
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(1)))
    bad_line = F.exists(
        data,
        lambda l: ~(
            (F.size(F.split(l, ",")) == width)
            & F.forall(_cells(l), lambda c: c.rlike(DECIMAL_PATTERN))
        ),
    )
    reason = (
        F.when(~F.coalesce(F.col("content_type") == F.lit(CSV_CONTENT_TYPE), F.lit(False)), F.lit("unsupported_content_type"))
        .when(F.col("_lines").isNull() | (F.size("_lines") < 2), F.lit("no_data"))
        .when(~F.coalesce(F.array_sort(F.col("_header")) == expected, F.lit(False)), F.lit("bad_header"))
        .when(bad_line, F.lit("bad_row"))
    )
    return df.withColumn("reason", reason)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Collapse repeated deliveries: copies share their ``request_id`` and content."""
    return requests.dropDuplicates(["request_id"])


def rejected(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select("request_id", "reason")


def parsed_rows(checked: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """One row per data line of accepted requests: request_id, pos and typed features."""
    ok = checked.where(F.col("reason").isNull())
    data = F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(1)))
    exploded = ok.select("request_id", *keep, "_header", F.posexplode(data).alias("_p", "_line"))
    cells = _cells(F.col("_line"))
    values = [
        F.element_at(cells, F.array_position(F.col("_header"), F.lit(n)).cast("int")).cast("double").alias(n)
        for n in features
    ]
    return exploded.select("request_id", *keep, (F.col("_p") + 1).cast("int").alias("pos"), *values)
