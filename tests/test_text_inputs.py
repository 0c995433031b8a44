"""CSV file texts and scoring requests, with odd rows."""

from __future__ import annotations

from flagwise.functions.schema import FEATURES
from flagwise.sources.csv_text import typed_indicator_rows
from flagwise.sources.requests import parsed_rows, rejected, with_request_checks

HEADER = ",".join(FEATURES + ["Peer-Work", "Reflection", "Additional-Resources", "Reminders"])
ROW = ",".join(["0.5"] * 11 + ["1", "0", "1", "0"])


def test_union_by_name_and_line_numbers(spark):
    # File texts made up for the test.
    reordered = "b,a\r\n20,10\r\n\r\n"
    files = spark.createDataFrame(
        [("f1.csv", "a,b\n1,2\n"), ("f2.csv", reordered), ("f3.csv", "a,b")], "path string, body string"
    )
    from flagwise.sources.csv_text import data_rows

    got = sorted((r.path, r.line, r.a, r.b) for r in data_rows(files, ["a", "b"]).collect())
    assert got == [("f1.csv", 1, "1", "2"), ("f2.csv", 1, "10", "20")]


def test_typed_rows_nulls_and_labels(spark):
    # A made-up upload file with a blank line, empty and NaN cells and bad labels.
    body = HEADER + "\n" + ROW + "\n\n" + ",".join(["", "NaN"] + ["0.1"] * 9 + ["2", "", "1", "10"]) + "\n"
    files = spark.createDataFrame([("t/x.CSV", body)], "path string, body string")
    rows = sorted(typed_indicator_rows(files).collect(), key=lambda r: r.line)
    assert [r.line for r in rows] == [1, 2]
    assert rows[0].ind_01 == 0.5 and rows[0].peer_work == 1 and rows[0].reminders == 0
    assert rows[1].ind_01 is None and rows[1].ind_02 is None and rows[1].peer_work == 2 and rows[1].reflection is None


def test_request_reasons(spark):
    good_header = ",".join(reversed(FEATURES))
    line = ",".join(["0.25"] * 11)
    # Scoring requests made up for the test, one per rejection reason.
    reqs = [
        (1, "text/csv", good_header + "\r\n" + line + "\r\n\r\n" + line),
        (2, "application/json", "[]"),
        (3, None, good_header + "\n" + line),
        (4, "text/csv", good_header),
        (5, "text/csv", line + "\n" + line),
        (6, "text/csv", good_header + "\n" + ",".join(["0.25"] * 10 + ["n/a"])),
        (7, "text/csv", None),
        (8, "TEXT/CSV", good_header + "\n" + line),
    ]
    df = spark.createDataFrame(reqs, "request_id long, content_type string, body string")
    checked = with_request_checks(df)
    reasons = dict(rejected(checked).collect())
    assert reasons == {
        2: "unsupported_content_type", 3: "unsupported_content_type", 4: "no_data", 5: "bad_header",
        6: "bad_row", 7: "no_data", 8: "unsupported_content_type",
    }
    rows = parsed_rows(checked).collect()
    assert sorted((r.request_id, r.pos) for r in rows) == [(1, 1), (1, 2)]
    assert all(r.ind_01 == 0.25 for r in rows)
