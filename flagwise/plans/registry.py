"""Quality gate over stored evaluation reports, and the register/deploy decision.

Each report is JSON text ``{"regression_metrics": {"mse": {...}, "accuracy": {...}}}``.
A metric counts only when its ``value`` is a JSON number (the bare token
``NaN`` reads as NaN); a missing entry, ``null`` or a string gives null. The
default gate is ``accuracy >= threshold``; the established direction,
``mse <= threshold`` on a field that holds accuracy, is reported alongside.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from flagwise.session import new_work_dir
from flagwise.sources.tables import read_table

_NAN_MARK = "__flagwise_nan__"


def _without_bare_nan(body: Column) -> Column:
    """Replace bare ``NaN`` value tokens (not valid JSON) by a marker string."""
    return F.regexp_replace(body, r"(:\s*)NaN(?=\s*[,}\]])", f'$1"{_NAN_MARK}"')


def metric_value(body: Column, metric: str) -> Column:
    """``regression_metrics.<metric>.value`` as a double when it is a JSON number."""
    clean = _without_bare_nan(body)
    entry = F.get_json_object(clean, f"$.regression_metrics.{metric}")
    value = F.get_json_object(clean, f"$.regression_metrics.{metric}.value")
    is_string = entry.rlike(r'"value":"')
    return (
        F.when(is_string & (value == F.lit(_NAN_MARK)), F.lit(float("nan")))
        .when(is_string, F.lit(None).cast("double"))
        .otherwise(value.try_cast("double"))
    )
