"""Text expressions shared by the corpus operators; all run inside the JVM."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def text_of(text: str | Column) -> Column:
    """The text, with null as empty."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: str | Column) -> Column:
    """Lower-case A-Z and leave every other character alone; null becomes empty.

    ``lower`` is much faster than ``translate`` and does the same to pure ASCII.
    """
    t = text_of(text)
    upper = string.ascii_uppercase
    return F.when(F.length(t) == F.octet_length(t), F.lower(t)).otherwise(F.translate(t, upper, upper.lower()))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Columns that find a row again in another scan of the same table: its id and a hash of its text."""
    return [F.col(id_col).alias("_id"), F.xxhash64(text_of(text_col)).alias("_text")]


def join_by_key(docs: DataFrame, found: DataFrame, how: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join ``docs`` with a table that has the columns of :func:`row_key`; null ids match each other."""
    match = docs[id_col].eqNullSafe(found["_id"]) & (F.xxhash64(text_of(docs[text_col])) == found["_text"])
    return docs.join(found, match, how)
