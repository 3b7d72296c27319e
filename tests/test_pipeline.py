import datetime as dt

from pyspark.sql import functions as F

from strata.operators.staging import StagingLoader
from strata.operators.warehouse import Warehouse
from strata.plans import pipeline
from strata.plans.staging import DEFAULT_AS_OF, raw_sources
from strata.sources.tables import RawZone
from tests.conftest import assert_same_rows


def test_full_refresh_rerun_gives_the_same_staging_tables(spark, sf0001):
    zone = RawZone(spark, sf0001)
    loader = StagingLoader(Warehouse(spark))
    loader.init_control(zone.load_control)
    first = loader.full_refresh(raw_sources(zone), DEFAULT_AS_OF).collect()
    copies = {s: loader.wh.read(loader.staging_name(s)).collect() for s in raw_sources(zone)}
    second = loader.full_refresh(raw_sources(zone), DEFAULT_AS_OF).collect()
    assert sorted(map(tuple, first), key=str) == sorted(map(tuple, second), key=str)
    for name, df in raw_sources(zone).items():
        again = loader.wh.read(loader.staging_name(name)).collect()
        assert_same_rows(again, copies[name], name)
        assert_same_rows(again, df.collect(), name)  # repeats kept


def test_layer_run_stops_at_first_failure(spark, sf0001, tmp_path):
    ok = pipeline.run_layers(spark, sf0001)
    assert [r[2] for r in ok] == ["SUCCESS", "SUCCESS", "SUCCESS"]
    # a landing folder without the order lines makes the staging layer fail
    broken = str(tmp_path)
    for t in ["inventory_snapshots", "product_master", "supplier_master", "customer_master", "load_control"]:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{broken}/{t}.parquet")
    report = pipeline.run_layers(spark, broken)
    assert [r[2] for r in report] == ["FAILED", "SKIPPED", "SKIPPED"]
    assert report[0][5]


def test_layer_report_frame(spark, sf0001):
    df = pipeline.layer_run_report(spark, sf0001)
    assert [r.layer for r in df.orderBy("step").collect()] == ["staging", "transform", "business"]
    assert df.filter(F.col("status") != "SUCCESS").count() == 0
