import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions.dates import DMY_FIRST, ISO_FIRST, parse_date, parse_timestamp
from strata.functions.identifiers import normalize_identifier

DATE_CASES = [
    ("31-12-2024", dt.date(2024, 12, 31)), ("2024-01-05", dt.date(2024, 1, 5)), ("2024-1-5", dt.date(2024, 1, 5)),
    ("2024-01-05 10:11:12", dt.date(2024, 1, 5)), ("2024-13-01", None), ("2024-02-30", None),
    ("31-02-2025", None), ("", None), (None, None), ("n/a", None), ("03/15/2024", None), ("5-3-2024", None),
    (" 2024-01-05", None), ("2024-01-05 25:00:00", None),
]
from tests.conftest import expected_name


def test_parse_date_layouts(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = dict((r.s, r.d) for r in df.select("s", parse_date("s").alias("d")).collect())
    for s, want in DATE_CASES:
        assert got[s] == want, s


def test_timestamp_layout_order(spark):
    rows = ["2024-03-05 10:11:12", "05-03-2024 10:11:12", "05-03-2024", "2024-03-05", "2024-3-5 1:2:3",
            "2024-3-5", "", None, "2024-02-30 00:00:00"]
    df = spark.createDataFrame([(s,) for s in rows], "s string")
    out = {r.s: (r.iso, r.dmy) for r in df.select(
        "s", parse_timestamp("s", ISO_FIRST).alias("iso"), parse_timestamp("s", DMY_FIRST).alias("dmy")).collect()}
    assert out["2024-03-05 10:11:12"] == (dt.datetime(2024, 3, 5, 10, 11, 12),) * 2
    assert out["05-03-2024 10:11:12"] == (None, dt.datetime(2024, 3, 5, 10, 11, 12))
    assert out["05-03-2024"] == (dt.datetime(2024, 3, 5), None)
    assert out["2024-3-5 1:2:3"] == (dt.datetime(2024, 3, 5, 1, 2, 3),) * 2
    assert out["2024-3-5"] == (dt.datetime(2024, 3, 5),) * 2
    assert out[""] == (None, None) and out[None] == (None, None)
    assert out["2024-02-30 00:00:00"] == (None, None)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_identifier_column_matches_python_and_is_idempotent(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.c for r in df.select(normalize_identifier("n").alias("c")).collect()]
    assert got == [expected_name(n) for n in names]
    for c in got:
        assert expected_name(c) == c
        assert all(ch.isascii() and (ch.isalnum() or ch == "_") for ch in c) and c == c.upper()


def test_identifier_examples(spark):
    names = {"  Return Id ": "RETURN_ID", "shipment-id": "SHIPMENT_ID", "Audit#": "AUDIT", "": "CSV_TABLE", "__": "CSV_TABLE",
             "a__b": "A__B", None: "CSV_TABLE"}
    rows = spark.createDataFrame([(n,) for n in names], "n string").select("n", normalize_identifier("n").alias("c")).collect()
    assert {r.n: r.c for r in rows} == names


def test_sixtieth_second_is_no_time(spark):
    row = spark.createDataFrame([("2024-01-05 10:10:60",)], "s string").select(parse_timestamp("s").alias("t")).first()
    assert row.t is None
