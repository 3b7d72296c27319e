"""CSV uploads read with Spark agree with Python's csv module on every upload."""

import csv
import io
import os

import pytest

from strata.sources import csv_text as C
from tests.conftest import data_dir, expected_name

# Made-up uploads for the test: odd layouts, quoting and broken headers.
ODD_UPLOADS = [
    (1, "ok.csv", "﻿a b,a-c,Qty\r\n1,\"x, y\",3\r\n2,\"say \"\"hi\"\"\",4\r\n"),
    (2, "multi.CSV", "id,note\r\n1,\"line one\r\nline two\"\r\n\r\n2,plain\r\n3\r\n4,too,many\r\n"),
    (3, "dup.csv", "a b,a-b,c\n1,2,3\n"),
    (4, "blank.csv", "a,,c\n1,2,3\n"),
    (5, "header_only.csv", "a,b\r\n"),
    (6, "empty.csv", ""),
    (7, "notes.txt", "a,b\n1,2\n"),
    (8, "blank_lines.csv", "\n\nx,y\n\n1,2\n"),
    (9, "spaces.csv", "x, \t\n1,2\n"),
    (10, "long_note.csv", "id,note,n\r\n1,\"" + "a, b " * 5000 + "\"\"q\"\"\",2\r\n"),
]


def python_records(content: str):
    """Plain-Python reading: BOM dropped, csv.reader, blank records skipped."""
    if content.startswith("﻿"):
        content = content[1:]
    return [r for r in csv.reader(io.StringIO(content, newline="")) if r != []]


def expected_check(upload_id, name, content):
    if not name.lower().endswith(".csv"):
        return (upload_id, name, False, "not_csv", None)
    if content == "":
        return (upload_id, name, False, "empty", None)
    recs = python_records(content)
    if not recs:
        return (upload_id, name, False, "no_header", None)
    head = recs[0]
    if any(h.strip() == "" for h in head):
        return (upload_id, name, False, "blank_header", None)
    norm = [expected_name(h) for h in head]
    dups = sorted({n for n in norm if norm.count(n) > 1})
    if dups:
        return (upload_id, name, False, "duplicate_columns",
                ",".join(dups))
    if len(recs) < 2:
        return (upload_id, name, False, "no_rows", None)
    return (upload_id, name, True, None, None)


def _uploads(spark, rows):
    return spark.createDataFrame(rows, "upload_id bigint, file_name string, content string")


def test_records_match_python_csv_on_odd_files(spark):
    df = _uploads(spark, ODD_UPLOADS)
    got = {}
    for r in C.records(df).collect():
        got.setdefault(r.upload_id, {})[r.record_index] = list(r.fields)
    for uid, _, content in ODD_UPLOADS:
        want = python_records(content)
        have = [got.get(uid, {})[i] for i in range(len(got.get(uid, {})))]
        assert have == want, uid


def test_header_check_on_odd_files(spark):
    got = sorted(tuple(r) for r in C.header_check(_uploads(spark, ODD_UPLOADS)).collect())
    want = sorted(expected_check(*u) for u in ODD_UPLOADS)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_records_match_python_csv_on_given_uploads(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    uploads = spark.read.parquet(f"{base}/csv_uploads.parquet")
    got = {}
    for r in C.records(uploads).collect():
        got.setdefault(r.upload_id, {})[r.record_index] = list(r.fields)
    for u in uploads.collect():
        want = python_records(u.content)
        recs = got.get(u.upload_id, {})
        assert [recs[i] for i in range(len(recs))] == want, u.file_name


def test_identifier_normalize_laws(spark, sf001):
    from strata.plans.ingest import identifier_normalize
    rows = identifier_normalize(spark, sf001).collect()
    assert rows
    for r in rows:
        assert expected_name(r.column_name) == r.column_name
        assert expected_name(r.header.lower()) == r.column_name
