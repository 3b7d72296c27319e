"""Landing keeps every value and every upload; jobs find the tables of earlier runs."""

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from strata.operators.staging import StagingLoader
from strata.operators.warehouse import Warehouse
from strata.plans import landing, refresh, schema
from strata.sources import json_payloads as J
from strata.sources.tables import RawZone

UPLOAD_SCHEMA = "upload_id bigint, file_name string, content string"


def test_no_landed_value_is_lost(spark, sf0001):
    """Every non-blank cell of the accepted files comes back as a value of its column's type."""
    cells = landing.csv_raw_tables(spark, sf0001)
    values = [c for c in cells.columns if c.endswith("_value")]
    got = {(r.source, r.upload_id, r.row_number, r.column_name): r for r in cells.collect()}
    uploads = landing.all_uploads(RawZone(spark, sf0001)).collect()
    landed = {(s, u) for s, u, _, _ in got}
    checked = 0
    for up in uploads:
        if (up.source, up.upload_id) in landed:
            header, *records = [r for r in csv.reader(io.StringIO(up.content.removeprefix("\ufeff"), newline="")) if r]
            checked += sum(1 for record in records for v in record[:len(header)] if v.strip())
    present = sum(1 for r in got.values() if any(r[v] is not None and str(r[v]).strip() != "" for v in values))
    assert present == checked > 0


def test_uploads_of_one_name_share_a_table(spark):
    wh = Warehouse(spark)
    # made-up uploads for the test
    first = spark.createDataFrame([(1, "prices.csv", "sku,price\n7,2.5\n8,3\n")], UPLOAD_SCHEMA)
    later = spark.createDataFrame([(2, "Prices.CSV", "sku,note\nA17,\n" + "9" * 40 + ",x\n")], UPLOAD_SCHEMA)
    for batch in (first, later, later):  # an upload that lands again replaces its own rows
        landing.land_csv_uploads(wh, batch)
    table = wh.read(wh.name("raw", "CSV_PRICES"))
    assert sorted(r.SKU for r in table.collect()) == sorted(["7", "8", "A17", "9" * 40])
    assert dict(table.dtypes) == {"SKU": "string", "PRICE": "double", "NOTE": "string"}


def test_tables_from_elsewhere_stay(spark):
    wh = Warehouse(spark)
    wh.create(wh.name("raw", "CSV_PRICES"), spark.range(3))
    up = spark.createDataFrame([(1, "prices.csv", "sku,price\n7,2.5\n")], UPLOAD_SCHEMA)  # made up for the test
    assert landing.land_csv_uploads(wh, up).count() == 0
    assert wh.read(wh.name("raw", "CSV_PRICES")).count() == 3


def test_landing_plan(spark):
    t = dt.datetime
    # made-up uploads and listings for the test
    uploads = spark.createDataFrame([
        ("a", 1, "x.csv", t(2024, 1, 2), "k\n1\n"), ("b", 1, "X.CSV", t(2024, 1, 1), "k\n1\n"),
        ("a", 2, "y.csv", t(2024, 1, 1), "k\n1\n"), ("a", 3, "y.csv", t(2024, 1, 3), "k\n"),
        ("a", 4, "z.txt", t(2024, 1, 3), "k\n1\n"), ("a", 5, "old.csv", t(2024, 1, 3), "k\n1\n")],
        "source string, upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string")
    listings = spark.createDataFrame([(" csv_y ", t(2023, 1, 1)), ("CSV_X", t(2024, 1, 1))],
                                     "table_name string, taken_at timestamp_ntz")
    got = {(r.source, r.upload_id): (r.raw_table, r.action)
           for r in landing.landing_plan(uploads, listings, {"old.csv": " new name"}).collect()}
    assert got == {("a", 1): ("CSV_X", "append"), ("b", 1): ("CSV_X", "create"), ("a", 2): ("CSV_Y", "collision"),
                   ("a", 3): ("CSV_Y", "reject"), ("a", 4): (None, "reject"), ("a", 5): ("CSV_NEW_NAME", "create")}


def test_json_bodies_python_accepts(spark):
    # made-up bodies for the test
    bodies = {1: '\n{"a":1,"a":2}\r\n', 2: '[{"a":1,"a":2}]', 3: '{"data":[{"a":"' + "x" * 21_000_000 + '"}]}',
              4: '{"a":1', 5: '{"a":1} {"b":2}', 6: '{"a":1}],[{"b":2}', 7: '{"a":1},"b":{"c":2}', 8: ""}
    df = spark.createDataFrame([(i, "e", dt.datetime(2024, 1, 1), 200, b) for i, b in bodies.items()],
                               "payload_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string")
    assert {r.payload_id for r in J.extract_records(df).select("payload_id").collect()} == {1, 2, 3}


def test_columns_stand_where_first_seen(spark):
    rows = [(1, 0, dt.datetime(2024, 1, 1), '{"a b":1,"c":' + "1" * 25 + ',"a-b":3}')]
    recs = spark.createDataFrame(rows, "payload_id bigint, record_index int, fetched_at timestamp_ntz, record string") \
        .withColumn("endpoint", F.lit("e"))
    cols = J.infer_columns(recs, ["endpoint"]).orderBy("position").collect()
    assert [c.column_name for c in cols] == ["A_B", "C"]
    row = J.with_members(recs).select(J.typed(J.value_of("A_B"), "NUMBER"),
                                      J.typed(J.value_of("C"), "NUMBER", "decimal(38,0)")).first()
    assert (row[0], int(row[1])) == (3, int("1" * 25))


def test_named_warehouse_outlives_a_session(spark, sf0001, tmp_path):
    lines = RawZone(spark, sf0001).order_lines
    staged = []
    for _ in range(2):
        session = spark.newSession()
        session.conf.set("spark.strata.warehouse.root", str(tmp_path / "wh"))
        session.conf.set("spark.strata.warehouse.prefix", "kept")
        zone = RawZone(session, sf0001)
        staged.append(StagingLoader(Warehouse(session)).incremental("ORDERS", zone.order_lines, "loaded_at").count())
    assert staged == [lines.count(), 0]


def test_failed_refresh_keeps_the_mark(spark, sf0001, monkeypatch):
    wh, zone = Warehouse(spark), RawZone(spark, sf0001)
    with monkeypatch.context() as m:
        m.setattr(refresh.B, "pair_averages", lambda groups: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.refresh_layers(wh, zone)
    assert StagingLoader(wh).control().count() == 0
    assert refresh.refresh_layers(wh, zone).count() > 0
    assert StagingLoader(wh).control().count() == 1


def test_accepted_listing_drifts_no_more(spark, sf0001):
    wh, snapshots = Warehouse(spark), RawZone(spark, sf0001).schema_snapshots
    live = {"ORDERS": spark.createDataFrame([], "id bigint, note string")}
    assert schema.accept_live_listing(wh, live, snapshots, dt.datetime(2026, 1, 1)).count() > 0
    assert schema.accept_live_listing(wh, live, snapshots, dt.datetime(2026, 1, 1)).count() == 0
