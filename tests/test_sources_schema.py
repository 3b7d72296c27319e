import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from strata.operators import drift as D
from strata.operators.warehouse import Warehouse
from strata.plans.landing import RawTableExists, land_csv_uploads


def test_landing_collision_rule(spark):
    wh = Warehouse(spark)
    # made-up upload for the test
    up = spark.createDataFrame([(1, "prices.csv", "sku,price\n1,2.5\n")], "upload_id bigint, file_name string, content string")
    report = land_csv_uploads(wh, up).collect()
    assert report[0].raw_table == "CSV_PRICES" and report[0].rows_landed == 1
    assert dict(wh.read(wh.name("raw", "CSV_PRICES")).dtypes) == {"SKU": "boolean", "PRICE": "double"}
    with pytest.raises(RawTableExists):
        land_csv_uploads(wh, up, if_exists="error")
    land_csv_uploads(wh, up, if_exists="skip")


def test_snapshot_of_live_tables_and_drift(spark):
    v1 = spark.createDataFrame([(1, "a")], "id bigint, name string")
    v2 = spark.createDataFrame([(1, 2.0, "x")], "id string, price double, Name string")
    s1 = D.snapshot_tables(spark, {"items": v1}, "DB", 1, dt.datetime(2024, 1, 1))
    s2 = D.snapshot_tables(spark, {"items": v2}, "DB", 2, dt.datetime(2024, 2, 1))
    drift = {(r.change, r.column_name, r.old_type, r.new_type) for r in D.detect_drift(s1.unionByName(s2)).collect()}
    assert drift == {("modified", "id", "NUMBER", "VARCHAR"), ("added", "price", None, "FLOAT")}
    assert D.detect_drift(s1.unionByName(s1.withColumn("snapshot_id", F.lit(3).cast("bigint")))).count() == 0


def test_reconcile_to_schema(spark):
    target = StructType([StructField("ID", LongType()), StructField("AMOUNT", DoubleType()),
                         StructField("NOTE", StringType())])
    df = spark.createDataFrame([("7", "x", "extra"), ("oops", "2.5", "e")], "id string, amount string, new string")
    out = D.reconcile_to_schema(df, target)
    assert out.columns == ["ID", "AMOUNT", "NOTE", "new"]
    assert [tuple(r) for r in out.collect()] == [(7, None, None, "extra"), (None, 2.5, None, "e")]
    assert D.reconcile_to_schema(df, target, on_new="drop").columns == ["ID", "AMOUNT", "NOTE"]
