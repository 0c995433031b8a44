"""Parsing numeric text cells from CSV files and request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), no exponent, no NaN or infinity words.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def is_decimal(cell: Column) -> Column:
    """True when the (already trimmed) cell is a finite decimal number."""
    return cell.rlike(DECIMAL_PATTERN)


def parse_double(cell: Column) -> Column:
    """Cell text as a double: empty, 'NaN' and anything unparsable give null."""
    value = cell.try_cast("double")
    return F.when(F.isnan(value), F.lit(None).cast("double")).otherwise(value)


def parse_int(cell: Column) -> Column:
    """Cell text as an int; empty or unparsable cells give null."""
    return F.when(cell.rlike(r"^[+-]?[0-9]+$"), cell.try_cast("int"))
