"""Laws checked on generated rows (NULLs and repeats included)."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.drift import detect_drift
from strata.operators.merge import merge_upsert
from strata.plans.transform import CURRENT_VERSION_COLUMNS, current_versions

keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.integers(0, 3)), max_size=8)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if x is None else str(x) for x in t))


@settings(max_examples=12, deadline=None)
@given(rows, rows)
def test_merge_is_idempotent(spark, target_rows, source_rows):
    source_rows = list({k: (k, v) for k, v in source_rows if k is not None}.values())  # one row per key
    t = spark.createDataFrame(target_rows, "k string, v int")
    s = spark.createDataFrame(source_rows, "k string, v int")
    once = merge_upsert(t, s, ["k"])
    twice = merge_upsert(once, s, ["k"])
    assert _sorted(once) == _sorted(twice)


dates = st.sampled_from(["01-02-2024", "2024-02-03", "2024-2-4 10:00:00", "31-02-2024", "", None])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["SO1", "SO2"]), st.sampled_from(["P1", None]), dates,
                          st.integers(0, 2), st.sampled_from([1.0, 2.0, None])), min_size=1, max_size=8))
def test_current_versions_are_idempotent(spark, lines):
    data = [(so, p, "S1", "C1", d, None, None, q, None, None, None, None, None, price, None,
             dt.datetime(2024, 1, 1, q)) for so, p, d, q, price in lines]
    schema = ("sales_order_no string, productid string, supplierid string, customerid string, order_date string, "
              "expected_delivery_date string, actual_delivery_date string, sales_quantity bigint, "
              "accurate_order boolean, return_flag boolean, on_time_delivery boolean, mode_of_shipping string, "
              "shipping_cost double, final_price double, customer_segment string, loaded_at timestamp_ntz")
    df = spark.createDataFrame(data, schema).select(*CURRENT_VERSION_COLUMNS)
    once = current_versions(df)
    # feeding the result back (dates already parsed, written as ISO text) returns it unchanged
    again = current_versions(once.withColumns({c: F.date_format(c, "yyyy-MM-dd") for c in
                                               ["order_date", "expected_delivery_date", "actual_delivery_date"]}))
    assert _sorted(once) == _sorted(again)
    assert once.count() == df.select("sales_order_no", "productid", "supplierid").distinct().count()


listing = st.lists(st.tuples(st.sampled_from(["T1", "t1 ", "T2"]), st.sampled_from(["a", "A", "b", " c"]),
                             st.sampled_from(["VARCHAR", "number", "FLOAT"])), min_size=1, max_size=6)


@settings(max_examples=10, deadline=None)
@given(listing, listing)
def test_drift_swaps_added_and_removed(spark, old, new):
    def rows_of(items, sid, day):
        return [(sid, dt.datetime(2024, 1, day), "DB", "RAW", t, i, c, ty) for i, (t, c, ty) in enumerate(items, 1)]

    schema = ("snapshot_id bigint, taken_at timestamp_ntz, database_name string, schema_name string, "
              "table_name string, ordinal int, column_name string, data_type string")
    forward = spark.createDataFrame(rows_of(old, 1, 1) + rows_of(new, 2, 2), schema)
    backward = spark.createDataFrame(rows_of(new, 1, 1) + rows_of(old, 2, 2), schema)
    same = spark.createDataFrame(rows_of(old, 1, 1) + rows_of(old, 2, 2), schema)
    swap = {"added": "removed", "removed": "added", "modified": "modified"}
    f = {(r.table_name, r.column_name, r.change, r.old_type, r.new_type) for r in detect_drift(forward).collect()}
    b = {(r.table_name, r.column_name, swap[r.change], r.new_type, r.old_type)
         for r in detect_drift(backward).collect()}
    assert f == b
    assert detect_drift(same).count() == 0


def test_enrichment_keeps_one_row_per_current_grain(spark, odd):
    from strata.plans import transform
    enriched = transform.orders_enriched(spark, odd)
    current = transform.order_latest_version(spark, odd)
    grain = ["sales_order_no", "productid", "supplierid"]
    assert enriched.count() == current.count() == enriched.select(*grain).distinct().count()
