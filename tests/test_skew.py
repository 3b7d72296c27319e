"""Skewed landing data through the sort-merge path: same results as the reference SQL."""

import datetime as dt
import random

import pytest

from strata.plans import reports, transform
from strata.plans.oracle import oracle_queries
from tests.conftest import assert_same_rows, duck

TABLES = ["inventory_snapshots", "product_master", "supplier_master", "customer_master"]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory, sf0001):
    """Made-up order lines: one supplier holds a third of the rows, one grain has 300 versions."""
    rnd = random.Random(7)
    base = str(tmp_path_factory.mktemp("skewed"))
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    cols = lines.columns
    rows = [r.asDict() for r in lines.collect()]
    out = []
    for i in range(6000):
        r = dict(rnd.choice(rows))
        r["sales_order_no"] = f"SO{i % 1500:06d}"
        if i % 3 == 0:
            r["supplierid"] = "SUP-0000001"
        if i % 20 == 0:  # one hot grain, many versions and some exact ties
            r["sales_order_no"], r["productid"], r["supplierid"] = "SO-HOT", "PRD-HOT", "SUP-0000001"
            r["loaded_at"] = dt.datetime(2024, 1, 1) + dt.timedelta(hours=i % 7)
        out.append(tuple(r[c] for c in cols))
    spark.createDataFrame(out, lines.schema).write.parquet(f"{base}/order_lines.parquet")
    for t in TABLES + ["load_control", "schema_snapshots", "csv_uploads", "api_payloads"]:
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(f"{base}/{t}.parquet")
    return base


@pytest.mark.parametrize("name,fn", [
    ("order_latest_version", transform.order_latest_version),
    ("order_kpis", transform.order_kpis),
    ("customer_segment_sales", reports.customer_segment_sales),
    ("supplier_scorecard", reports.supplier_scorecard),
])
def test_skewed_keys_without_broadcast(spark, skewed, name, fn):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = fn(spark, skewed)
        assert "SortMergeJoin" in df._jdf.queryExecution().executedPlan().toString() or name == "order_latest_version"
        got = [tuple(r) for r in df.collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert_same_rows(got, duck(skewed).execute(oracle_queries()[name]).fetchall(), name)
