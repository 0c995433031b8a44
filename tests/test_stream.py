"""The recommendation stream answers every request once, however late it comes. All requests are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from flagwise.functions.schema import FEATURES
from flagwise.plans.common import DEFAULT_MODEL, saved_model
from flagwise.streaming.recommend import REQUEST_SCHEMA, read_sink, start_recommend_stream, write_requests

NOON = datetime(2026, 3, 2, 12)
BODY = ",".join(FEATURES) + "\n" + ",".join(["0.5"] * len(FEATURES)) + "\n"


def request(number: int, hours: int = 0, body: str = BODY) -> tuple:
    at = NOON + timedelta(hours=hours)
    return (number, "realtime", at, at, "text/csv", body)


@pytest.fixture
def model(spark, sf_small):
    return saved_model(spark, sf_small, DEFAULT_MODEL)


def test_late_requests_and_late_copies(spark, model, tmp_path):
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    files = [[request(1)], [request(2, 1)], [request(3, 2), request(5, 2, "")], [request(4, -17), request(1)], [request(5, 2, ""), request(6, 3)]]
    for rows in files:
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    start_recommend_stream(spark, model, source, sink, str(tmp_path / "state"), files_per_batch=1).awaitTermination()
    assert sorted(r.request_id for r in read_sink(spark, sink).collect()) == [1, 2, 3, 4, 6]
    assert [r.request_id for r in spark.read.parquet(os.path.join(sink, "rejected")).collect()] == [5]


def test_replay_of_a_half_written_batch(spark, model, tmp_path):
    sink = str(tmp_path / "out")
    os.makedirs(os.path.join(sink, "handled"))
    first, second = (spark.createDataFrame(rows, REQUEST_SCHEMA) for rows in ([request(1)], [request(1), request(2), request(3, 0, "")]))
    write_requests(model, first, 0, sink)
    for _ in range(2):
        write_requests(model, second, 1, sink)
    assert sorted(r.request_id for r in read_sink(spark, sink).collect()) == [1, 2]
    assert spark.read.parquet(os.path.join(sink, "rejected")).count() == 1


def test_a_batch_of_many_dates_leaves_few_files(spark, model, tmp_path):
    source, sink = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([request(day, 24 * day) for day in range(40)], REQUEST_SCHEMA).coalesce(1).write.parquet(source)
    start_recommend_stream(spark, model, source, sink, str(tmp_path / "state")).awaitTermination()
    assert read_sink(spark, sink).count() == 40
    assert len(list((tmp_path / "out").rglob("*.parquet"))) <= 6
