"""The ingestion stream keeps each uploaded text once, whatever the order of files and wherever it stops. All files are made up."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from flagwise.functions.schema import FEATURES, LABEL_NAMES
from flagwise.streaming import ingest

HEADER = [*FEATURES, *LABEL_NAMES]
START = datetime(2026, 3, 2)


def body(*first_cells: str, header: list[str] = HEADER, end: str = "\n") -> str:
    """A file whose lines differ in the first indicator only."""
    cells = lambda first: {name: first if name == FEATURES[0] else "1" for name in HEADER}
    return end.join([",".join(header), *(",".join(cells(c)[name] for name in header) for c in first_cells)]) + end


def upload(number: int, text: str | None, day: int, path: str = "indicators/f{}.CSV", tree: str = "indicators") -> tuple:
    return (number, tree, path.format(number), START + timedelta(days=day), text)


FILES = [
    [upload(1, body("0.1", "0.1", "", "0.2"), 5), upload(2, body("0.3"), 1)],
    [upload(3, body("0.1", "0.1", "", "0.2"), 6), upload(4, None, 2), upload(5, body("9"), 2, "indicators/notes.txt"), upload(6, body("9"), 2, tree="indicators_wide")],
    # Arrives late: changed before file 1, so this one counts from now on.
    [upload(7, body("0.1", "0.1", "", "0.2"), 3), upload(8, body("0.4", "nan", "1e3", header=HEADER[::-1], end="\r\n"), 4), upload(2, body("0.3"), 1)],
    [upload(9, body("0.5", header=HEADER[:-1]), 7), upload(10, body(), 7), upload(12, body("0.6"), 8), upload(11, body("0.6"), 8)],
]
ROWS = [(2, 1, 0.3), (7, 1, 0.1), (7, 2, 0.1), (7, 4, 0.2), (8, 1, 0.4), (11, 1, 0.6)]
FAULTS = [(7, 3, "ind_01 is not a number"), (8, 2, "ind_01 is not a number"), (8, 3, "ind_01 is not a number"), (9, 1, "Reminders is not 0 or 1")]
REUPLOADS = [(1, 7), (3, 7), (12, 11)]


def check(spark, table: str) -> None:
    assert sorted((r.file_id, r.line, r.ind_01) for r in ingest.read_ingested(spark, table).collect()) == ROWS
    assert sorted((r.file_id, r.line, r.reason) for r in ingest.read_quarantine(spark, table).collect()) == FAULTS
    assert sorted({(r.file_id, r.same_as) for r in ingest.read_reuploads(spark, table).collect()}) == REUPLOADS


def test_restarted_stream(spark, tmp_path):
    source, table, state = (str(tmp_path / name) for name in ("in", "table", "state"))
    for number, files in enumerate(FILES):
        spark.createDataFrame(files, ingest.UPLOAD_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if number != 1:
            ingest.start_ingest_stream(spark, source, table, state, files_per_batch=1).awaitTermination()
    check(spark, table)


def test_replayed_batches(spark, tmp_path):
    table = str(tmp_path / "table")
    os.makedirs(os.path.join(table, "ledger"))
    for number, files in enumerate(FILES):
        batch = spark.createDataFrame(files, ingest.UPLOAD_SCHEMA).where("tree = 'indicators' and lower(path) like '%.csv'")
        for _ in range(2):
            ingest.ingest_batch(batch, number, table)
    check(spark, table)
