import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from strata.plans import reports, transform


def test_distinct_customers_estimate_is_within_bounds(spark, sf001):
    got = {r.supplierid: r.customers for r in reports.distinct_customers_per_supplier_approx(spark, sf001).collect()}
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").filter(F.col("supplierid").isNotNull())
    exact = {r.supplierid: r.n for r in lines.groupBy("supplierid").agg(
        F.count_distinct("customerid").alias("n")).collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[s] - n) <= 0.05 * n for s, n in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(got[s] == n for s, n in exact.items() if n < 100)


def test_delay_quantiles_are_values_near_the_exact_rank(spark, sf001):
    got = {r.mode: (r.p50, r.p90, r.p99) for r in reports.delivery_delay_quantiles_approx(spark, sf001).collect()}
    cur = transform.current_versions(spark.read.parquet(f"{sf001}/order_lines.parquet"))
    mode = F.upper(F.trim("mode_of_shipping"))
    delays = (cur.select(F.when(mode.isNull() | (mode == ""), "UNKNOWN").otherwise(mode).alias("mode"),
                         F.datediff("actual_delivery_date", "expected_delivery_date").alias("d"))
              .filter(F.col("d").isNotNull()).toPandas())
    for m, grp in delays.groupby("mode"):
        values = sorted(grp["d"].tolist())
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), got[m]):
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1), (m, q)
