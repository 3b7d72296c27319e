"""Sources named by database, changed source columns, and runs that fail midway."""

import datetime as dt
import glob
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strata.operators import drift as D
from strata.operators.dedup import latest_by_key
from strata.operators.journal import RunJournal
from strata.operators.staging import StagingLoader
from strata.operators.warehouse import Warehouse
from strata.plans import databases, refresh, rollback, staging
from strata.session import checkpoint_root
from strata.sources import json_payloads as J
from strata.sources.names import MissingSources, SourceTable
from strata.sources.tables import RawZone


def test_full_names():
    named = SourceTable.parse(' "Erp ""East""".raw.`or.ders` ')
    assert (named.database, named.schema, named.table) == ('Erp "East"', "raw", "or.ders")
    assert SourceTable.parse("a.b.c").staging.name == "a.stg.STG_c" and SourceTable.parse("a.b.stg_c").staging.table == "stg_c"
    for wrong in ("a.b", "a.b.c.d", "a..c", "a.b c.d", ""):
        with pytest.raises(ValueError):
            SourceTable.parse(wrong)


def _source(spark, name, rows, schema, folder):
    source = SourceTable.parse(name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {source.namespace(spark)} LOCATION '{folder}/{source.database}_{source.schema}'")
    spark.createDataFrame(rows, schema).write.mode("overwrite").saveAsTable(source.identifier(spark))
    return source


T1, T2, T3 = (dt.datetime(2024, 1, d) for d in (1, 2, 3))
EAST = ("sales_order_no string, productid string, supplierid string, order_date string, sales_quantity bigint, final_price double, "
        "customer_segment string, loaded_at timestamp_ntz")
WEST = EAST.replace("customer_segment string, ", "region string, ").replace("quantity bigint", "quantity string")


def test_namesakes_of_two_databases(spark, tmp_path):
    # made-up order lines for the test
    east = _source(spark, "one.raw.ORDERS", [("1", "p", "s", "01-02-2024", 5, 1.0, "B2B", T1), (None, "p", "s", "x", None, None, None, T1)], EAST, tmp_path)
    west = _source(spark, "two.raw.ORDERS", [("1", "p", "s", "2024-02-01", " 7 ", 1.0, "north", T2), ("2", "p", "s", None, "many", 2.0, None, T3)], WEST, tmp_path)
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    with pytest.raises(MissingSources, match="three.raw.ORDERS, two.raw.NONE"):
        databases.merge_order_sources(wh, [east.name, "three.raw.ORDERS", "two.raw.NONE"])
    assert not east.staging.exists(spark), "nothing is staged when a source is missing"
    for order in ([east.name, west.name], [west.name, east.name]):
        found = databases.merge_order_sources(wh, order)
        assert {(r.sales_order_no, r.source, r.sales_quantity, r.customer_segment) for r in found.collect()} == {
            ("1", west.name, 7, None), ("2", west.name, None, None), (None, east.name, None, None)}
    assert east.staging.read(spark).count() == west.staging.read(spark).count() == 2
    report = {(r.source_name, r.column_name, r.only_in) for r in wh.read(wh.name("stg", "unshared_columns")).collect()}
    assert report == {(west.name, "region", "source"), (west.name, "customer_segment", "target")}

    loader = StagingLoader(wh)
    assert [loader.incremental(s.name, None, "loaded_at").count() for s in (east, west, east)] == [2, 2, 0]
    assert loader.staging_name(east.name) != loader.staging_name(west.name)


def test_refresh_reports_changed_columns_and_rewrites_little(spark, sf0001):
    wh, zone = Warehouse(spark), RawZone(spark, sf0001)
    cut = F.lit("2025-12-20").cast("timestamp_ntz")
    early, late = zone.order_lines.filter(F.col("loaded_at") < cut), zone.order_lines.filter(F.col("loaded_at") >= cut)
    refresh.refresh_layers(wh, zone, early)
    files = set(wh.read(wh.name("wi", "order_current")).inputFiles())
    one = late.orderBy("loaded_at", "sales_order_no").limit(1)
    refresh.refresh_layers(wh, zone, one.drop("customer_segment").withColumn("channel", F.lit("web")))
    after = set(wh.read(wh.name("wi", "order_current")).inputFiles())
    assert len(files - after) <= 1 and len(files & after) >= len(files) - 1
    report = {(r.column_name, r.only_in) for r in wh.read(wh.name("stg", "unshared_columns")).filter("table_name LIKE '%order_current'").collect()}
    assert {("channel", "source"), ("customer_segment", "target")} <= report


def test_failed_run_leaves_no_trace(spark, tmp_path):
    # made-up order lines for the test
    lines = spark.createDataFrame([("1", "p", "s", "01-02-2024", 5, 1.0, "a", T1), ("1", "p", "s", "02-02-2024", 6, 1.0, "a", T2),
                                   ("2", None, "s", None, 7, None, "a", T3)], EAST)
    load = rollback.LayeredLoad(Warehouse(spark, root=str(tmp_path)))

    def fail():
        raise rollback.RunStopped("no power")

    load.run(lines, T1, "empty")
    load.run(lines, T2, "first")
    before, files = load.state(), set(glob.glob(f"{tmp_path}/merge/**/*.parquet", recursive=True))
    readers = load.fact.read(), load.summary.read()
    load.run(lines, dt.datetime(2024, 1, 9), "second", fail)
    assert load.state() == before == (T1, 1, 1, 5) and set(glob.glob(f"{tmp_path}/merge/**/*.parquet", recursive=True)) == files
    assert [r.count() for r in readers] == [1, 1] and load.staging.read().count() == 1
    load.run(lines, dt.datetime(2024, 1, 9), "third")
    assert load.state() == (T3, 2, 2, 13)
    runs = {r.run: (r.staged_rows, r.committed, r.reason) for r in load.journal.runs("ORDERS").collect()}
    assert runs == {"empty": (0, True, None), "first": (1, True, None), "second": (2, False, "RunStopped: no power"), "third": (2, True, None)}


def test_replayed_runs_keep_their_marks(spark):
    # made-up landing times for the test
    lines = spark.createDataFrame([(T1,), (T1,), (T3,)], "loaded_at timestamp_ntz")
    journal = RunJournal(Warehouse(spark))
    journal.record_all(staging.replayed_runs(lines).selectExpr("'S' AS source", "string(run_date) AS run", "staged_rows", "true AS committed",
                                                               "mark_after AS mark", "CAST(NULL AS string) AS reason"))
    assert [(r.staged_rows, r.mark) for r in journal.runs("S").orderBy("run").collect()] == [(2, T1), (0, T1), (1, T3)]
    journal.record("S", "late", 4, dt.datetime(2030, 1, 1), reason="lost")
    assert journal.mark("S", T1) == T3 and journal.mark("other", T1) == T1


def test_types_in_listings_and_long_numbers(spark):
    zoned = spark.createDataFrame([], "t timestamp, n timestamp_ntz")
    assert {r.data_type for r in D.snapshot_tables(spark, {"x": zoned}, "DB", 1, T1).collect()} == {"TIMESTAMP_NTZ"}
    record = spark.createDataFrame([(1, 0, T1, '{"n":' + "1" * 39 + "}", "e")],
                                   "payload_id bigint, record_index int, fetched_at timestamp_ntz, record string, endpoint string")
    assert [J.infer_columns(record, ["endpoint"], fits_number=f).first().data_type for f in (False, True)] == ["NUMBER", "VARCHAR"]


def test_latest_rows_with_nulls_first(spark):
    """Databases whose descending order starts with NULL take the undated row."""
    rows = spark.createDataFrame([("k", T1), ("k", None), ("k", T2)], "k string, t timestamp_ntz")
    assert latest_by_key(rows, ["k"], [F.col("t").desc_nulls_first()], ["t"]).first().t is None
    assert latest_by_key(rows, ["k"], [F.col("t").desc_nulls_last()], ["t"]).first().t == T2


def test_a_local_cluster_needs_a_shared_folder():
    """Its executors are processes of their own, so no scratch folder of Spark's driver will do."""
    def session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
        return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)

    with pytest.raises(RuntimeError):
        checkpoint_root(session("local-cluster[2,1,1024]"))
    assert checkpoint_root(session("local[4]"))
