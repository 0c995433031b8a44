"""Headed CSV files held as text: header groups, by-name cell access, typed rows.

The input is a table of file texts ``(path, body)`` -- either a table that
stores uploaded files, or a folder read with ``read_file_texts``. Parsing is
plain Spark SQL over each file's text, so it runs on executors, one file per
row, with no Python:

* lines split at LF, a trailing CR removed (so LF and CRLF both work);
* the first line is the header, its names trimmed;
* data lines are the later lines that are not blank after trimming, numbered
  ``1..`` in file order;
* a cell is found by its column's position in that file's header, so files
  with reordered or missing columns line up by name (a multi-file
  ``spark.read.csv`` would bind by position instead).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagwise.functions.numbers import is_decimal, parse_double, parse_int
from flagwise.functions.schema import FEATURES, LABEL_COLUMN, LABEL_NAMES, LABELS, WIDE_FEATURES

CSV_SUFFIX = r"(?i)\.csv$"


class EmptyInputError(FileNotFoundError):
    """Raised when an input folder holds no usable file."""


def read_file_texts(spark: SparkSession, folder: str, pattern: str | None = "*.[cC][sS][vV]") -> DataFrame:
    """Every file under ``folder`` (recursively) as ``(path, body)``.

    ``pattern`` filters file names (any case of ``.csv`` by default); pass
    ``None`` to read every file. Spark skips names starting with ``_`` or ``.``.
    """
    reader = spark.read.option("wholetext", True).option("recursiveFileLookup", True)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.text(folder)
    return df.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("body"))


def under_folder(path: Column, folder: str) -> Column:
    """True for paths inside ``folder`` (the folder name followed by '/')."""
    prefix = folder.rstrip("/") + "/"
    return F.substring(path, 1, len(prefix)) == F.lit(prefix)


def csv_named(path: Column) -> Column:
    """True for paths whose name ends in ``.csv`` in any letter case."""
    return path.rlike(CSV_SUFFIX)


def file_lines(files: DataFrame) -> DataFrame:
    """Add ``header`` (trimmed names) and ``data`` (non-blank data lines) arrays per file."""
    lines = F.transform(F.split(F.coalesce(F.col("body"), F.lit("")), "\n"), lambda l: F.regexp_replace(l, "\r$", ""))
    return files.withColumn("_lines", lines).select(
        "*",
        F.transform(F.split(F.element_at(F.col("_lines"), 1), ","), lambda x: F.trim(x)).alias("header"),
        F.filter(
            F.slice(F.col("_lines"), 2, F.greatest(F.size("_lines") - 1, F.lit(0))),
            lambda l: F.trim(l) != "",
        ).alias("data"),
    ).drop("_lines")


def header_text(header: Column) -> Column:
    return F.array_join(header, ",")


def data_rows(files: DataFrame, columns: Sequence[str], keep: Sequence[str] = ("path",)) -> DataFrame:
    """One row per data line: ``keep`` columns, ``line`` and the raw (trimmed) cell of each column.

    ``columns`` are header names; a name absent from a file's header, or a
    line too short to reach it, gives null.
    """
    parsed = file_lines(files)
    exploded = parsed.select(
        *keep, "header", F.posexplode("data").alias("_pos", "_text")
    )
    cells = F.split(F.col("_text"), ",")
    out = [F.col(k) for k in keep] + [(F.col("_pos") + 1).cast("int").alias("line")]
    for name in columns:
        pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
        raw = F.when(pos > 0, F.trim(F.try_element_at(cells, pos)))
        out.append(raw.alias(name))
    out.append(F.size(cells).alias("_cells"))
    return exploded.select(*out)


def typed_indicator_rows(
    files: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ("path",)
) -> DataFrame:
    """Data lines as ``keep``, ``line``, features as double and the four labels as int.

    An absent column, an empty cell, a NaN or a cell that does not parse gives null.
    Label columns are read from the header names ``Peer-Work`` .. ``Reminders``.
    """
    raw = data_rows(files, list(features) + LABEL_NAMES, keep)
    return raw.select(
        *keep,
        "line",
        *[parse_double(F.col(f"`{f}`")).alias(f) for f in features],
        *[parse_int(F.col(f"`{n}`")).alias(LABEL_COLUMN[n]) for n in LABEL_NAMES],
    )


def scorable_mask(names: Sequence[str]) -> Column:
    """True when every named raw cell is a finite decimal number."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.coalesce(is_decimal(F.col(f"`{n}`")), F.lit(False))
    return cond


def leading_split(header: Column, n: int = 11) -> tuple[Column, Column]:
    """(first ``n`` names, all later names) of a header array."""
    size = F.size(header)
    first = F.slice(header, 1, F.least(size, F.lit(n)))
    rest = F.when(size > n, F.slice(header, n + 1, F.greatest(size - n, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    return first, rest


def trailing_split(header: Column, n: int = 4) -> tuple[Column, Column]:
    """(all names but the last ``n``, the last ``n``) of a header array."""
    size = F.size(header)
    feats = F.when(size > n, F.slice(header, 1, F.greatest(size - n, F.lit(1)))).otherwise(
        F.array().cast("array<string>")
    )
    labels = F.slice(header, F.greatest(size - n + 1, F.lit(1)), F.least(size, F.lit(n)))
    return feats, labels


__all__ = [
    "EmptyInputError",
    "FEATURES",
    "LABELS",
    "WIDE_FEATURES",
    "csv_named",
    "data_rows",
    "file_lines",
    "header_text",
    "leading_split",
    "read_file_texts",
    "scorable_mask",
    "trailing_split",
    "typed_indicator_rows",
    "under_folder",
]
