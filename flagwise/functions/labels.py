"""Pack yes/no labels into one class number and turn classes back into flags.

The packing is the label-powerset transform: with labels ``l_0 .. l_{k-1}``
the class is ``sum(l_i << (k - 1 - i))``, so the first label is the most
significant bit. Everything here is a plain column expression, evaluated
inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagwise.functions.schema import LABEL_NAMES, LABELS


def labels_valid(labels: Sequence[str] = LABELS) -> Column:
    """True when every label cell is exactly 0 or 1 (null counts as invalid)."""
    cond = F.lit(True)
    for name in labels:
        cond = cond & F.coalesce(F.col(name).isin(0, 1), F.lit(False))
    return cond


def pack_labels(labels: Sequence[str] = LABELS) -> Column:
    """Packed class as a bigint; only meaningful where ``labels_valid`` holds."""
    if not 0 < len(labels) <= 63:
        raise ValueError("between 1 and 63 labels can be packed into a bigint")
    width = len(labels)
    total = F.lit(0).cast("bigint")
    for i, name in enumerate(labels):
        total = total + F.shiftleft(F.col(name).cast("bigint"), width - 1 - i)
    return total


def pack_labels_strict(labels: Sequence[str] = LABELS) -> Column:
    """Packed class that raises on a null label or one other than 0 or 1."""
    bad = ~labels_valid(labels)
    return F.when(bad, F.raise_error(F.lit("label cell is not 0 or 1"))).otherwise(
        pack_labels(labels)
    )


def class_bit(cls: Column, index: int, width: int = len(LABELS)) -> Column:
    """Bit of label ``index`` (0 is the most significant label) as an int."""
    return F.shiftright(cls, width - 1 - index).bitwiseAND(F.lit(1)).cast("int")


def class_bits(cls: Column, width: int = len(LABELS)) -> Column:
    """Base-2 text of a class, left-padded to ``width``; out-of-range raises.

    ``lpad`` truncates longer strings, so the range is checked first.
    """
    out_of_range = (cls < 0) | (cls >= F.lit(1 << width))
    return F.when(
        out_of_range, F.raise_error(F.concat(F.lit("class out of range: "), cls.cast("string")))
    ).otherwise(F.lpad(F.bin(cls), width, "0"))


def class_bits_unpadded(cls: Column) -> Column:
    """Base-2 text without leading zeros; 0 is '0'."""
    return F.when(cls < 0, F.raise_error(F.lit("negative class"))).otherwise(F.bin(cls))


def flags_json(cls: Column, names: Sequence[str] = LABEL_NAMES) -> Column:
    """The service's JSON record: each label name mapped to the string '0' or '1'.

    Built by concatenation so key order and spacing are fixed.
    """
    width = len(names)
    parts: list[Column] = [F.lit("{")]
    for i, name in enumerate(names):
        if i:
            parts.append(F.lit(","))
        parts.append(F.lit(f'"{name}":"'))
        parts.append(class_bit(cls, i, width).cast("string"))
        parts.append(F.lit('"'))
    parts.append(F.lit("}"))
    return F.concat(*parts)


def unpacked_columns(cls: Column, labels: Sequence[str] = LABELS) -> list[Column]:
    """The label columns recovered from a packed class, as ints named by ``labels``."""
    width = len(labels)
    return [class_bit(cls, i, width).alias(name) for i, name in enumerate(labels)]
