"""Label packing, bit rendering and the flag record."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flagwise.functions.labels import class_bits, class_bits_unpadded, flags_json, pack_labels, pack_labels_strict, unpacked_columns
from flagwise.functions.schema import LABELS


def test_pack_hand_cases(spark):
    df = spark.createDataFrame([(0, 0, 0, 0), (0, 1, 0, 1), (1, 0, 1, 0), (1, 1, 1, 1)], LABELS)
    assert [r[0] for r in df.select(pack_labels()).collect()] == [0, 5, 10, 15]


@pytest.mark.parametrize("bad", [None, 2, 10])
def test_pack_strict_rejects_bad_cells(spark, bad):
    df = spark.createDataFrame([(1, bad, 0, 0)], "peer_work int, reflection int, additional_resources int, reminders int")
    with pytest.raises(Exception):
        df.select(pack_labels_strict()).collect()


def test_unpack_inverts_pack(spark):
    df = spark.range(16).select(F.col("id").alias("cls"))
    back = df.select("cls", *unpacked_columns(F.col("cls"))).select("cls", pack_labels().alias("again"))
    assert all(r["cls"] == r["again"] for r in back.collect())


def test_bits(spark):
    df = spark.createDataFrame([(5,), (0,)], "c long")
    rows = df.select(class_bits(F.col("c")).alias("b"), class_bits_unpadded(F.col("c")).alias("u")).collect()
    assert [(r.b, r.u) for r in rows] == [("0101", "101"), ("0000", "0")]


def test_bits_out_of_range_is_an_error(spark):
    with pytest.raises(Exception):
        spark.createDataFrame([(16,)], "c long").select(class_bits(F.col("c"))).collect()


def test_flags_record(spark):
    got = spark.createDataFrame([(10,)], "c long").select(flags_json(F.col("c"))).collect()[0][0]
    assert got == '{"Peer-Work":"1","Reflection":"0","Additional-Resources":"1","Reminders":"0"}'
