"""CSV files on storage give the same records wherever they are cut into pieces."""

import time

import pytest

from strata.operators.warehouse import Warehouse
from strata.plans.landing import land_csv_files
from strata.sources import csv_files as CF
from strata.sources import csv_text as C
from tests.test_csv_text import python_records

# A made-up file with a BOM, line breaks, quotes and commas in quotes, blank lines and short rows.
CONTENT = '﻿id,note\r\n1,"a\r\n\r\n""b"", c\n"\r\n\r\n,\n2,\n"",é\r\n3,"\n"\n4,"open\nend'


@pytest.fixture
def piece_size(spark):
    def use(size):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield use
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def _read(spark, path):
    rows = CF.records(CF.file_lines(spark, str(path))).collect()
    return [list(r.fields) for r in sorted(rows, key=lambda r: r.record_index)], rows


def test_records_stay_the_same_at_every_cut(spark, tmp_path, piece_size):
    path = tmp_path / "odd name+1.csv"
    path.write_bytes(CONTENT.encode())
    want = python_records(CONTENT)
    # pieces of one byte cut the file at every byte, pieces of n bytes at n, 2n, ...
    for size in range(1, len(CONTENT.encode()) + 1, 4):
        piece_size(size)
        assert _read(spark, path)[0] == want, size
    _, rows = _read(spark, path)
    assert {(r.file_name, r.n_records, r.accepted, tuple(r.header)) for r in rows} == {("odd name+1.csv", len(want), True, ("id", "note"))}


def test_files_land_in_typed_tables(spark, tmp_path, piece_size):
    # made-up files for the test, one with bytes that are not UTF-8 and one without a header name
    (tmp_path / "stock.csv").write_bytes(b"sku,qty,note\r\n" + b'7,2.5,"x\ny"\r\n' * 500)
    (tmp_path / "bad.csv").write_bytes(b"a,b\r\n2,\xff\xfe\r\n")
    (tmp_path / "blank.csv").write_bytes(b"a,\r\n2,3\r\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    piece_size(1000)
    assert CF.file_lines(spark, f"{tmp_path}/*.csv").select("piece").distinct().count() > 5
    wh = Warehouse(spark)
    for _ in range(2):  # a file that lands again replaces its own rows
        report = {r.raw_table: r.rows_landed for r in land_csv_files(wh, f"{tmp_path}/*.csv").collect()}
    assert report == {"CSV_STOCK": 500, "CSV_BAD": 1}
    stock = wh.read(wh.name("raw", "CSV_STOCK"))
    assert dict(stock.dtypes) == {"SKU": "decimal(38,0)", "QTY": "double", "NOTE": "string"} and stock.distinct().collect() == [(7, 2.5, "x\ny")]
    assert wh.read(wh.name("raw", "CSV_BAD")).first().B == "��"


def test_long_fields_take_linear_time(spark):
    # a made-up field of 10 MB with a million commas, and one with as many doubled quotes
    content = 'id,note,q\n1,"' + "a, b 1234," * 1_000_000 + '","' + '""' * 1_000_000 + '"\n'
    df = spark.createDataFrame([(1, "long.csv", content)], "upload_id bigint, file_name string, content string")
    C.records(df.limit(0)).collect()
    start = time.monotonic()
    row = C.records(df).filter("record_index = 1").selectExpr("size(fields) AS n", "length(fields[1]) AS a", "length(fields[2]) AS b").first()
    assert (row.n, row.a, row.b) == (3, 10_000_000, 1_000_000) and time.monotonic() - start < 20
