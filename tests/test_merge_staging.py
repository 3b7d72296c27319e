import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.merge import AmbiguousMergeError, merge_upsert
from strata.operators.mergetable import write_or_merge
from strata.operators.staging import StagingLoader, seed_control, stamp_control
from strata.operators.warehouse import Warehouse

SCHEMA = "k string, k2 string, v int, w string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if x is None else str(x) for x in t))


def test_full_row_merge(spark):
    t = spark.createDataFrame([("a", "x", 1, "t"), ("b", "x", 2, "t"), (None, "x", 3, "t")], SCHEMA)
    s = spark.createDataFrame([("a", "x", 10, None), ("c", "x", 30, "s"), (None, "x", 40, "s")], SCHEMA)
    out = rows(merge_upsert(t, s, ["k", "k2"]))
    assert out == rows(spark.createDataFrame(
        [("a", "x", 10, None), ("b", "x", 2, "t"), ("c", "x", 30, "s"), (None, "x", 3, "t"), (None, "x", 40, "s")],
        SCHEMA))
    # NULL-safe: the NULL key matches and is replaced
    safe = rows(merge_upsert(t, s, ["k", "k2"], null_safe=True))
    assert (None, "x", 3, "t") not in safe and (None, "x", 40, "s") in safe


def test_partial_update_keeps_other_columns_and_null_overwrites(spark):
    t = spark.createDataFrame([("a", "x", 1, "keep"), ("b", "x", 2, "keep")], SCHEMA)
    s = spark.createDataFrame([("a", "x", None, "new"), ("c", "x", 3, "ins")], SCHEMA)
    out = rows(merge_upsert(t, s, ["k", "k2"], update_cols=["v"]))
    assert out == [("a", "x", None, "keep"), ("b", "x", 2, "keep"), ("c", "x", 3, "ins")]


def test_duplicate_source_key_is_rejected(spark):
    t = spark.createDataFrame([("a", "x", 1, "t")], SCHEMA)
    s = spark.createDataFrame([("a", "x", 1, "s"), ("a", "x", 2, "s")], SCHEMA)
    with pytest.raises(AmbiguousMergeError):
        merge_upsert(t, s, ["k", "k2"])
    # NULL key parts never match, so repeats of them are not ambiguous under plain equality
    s2 = spark.createDataFrame([(None, "x", 1, "s"), (None, "x", 2, "s")], SCHEMA)
    assert len(merge_upsert(t, s2, ["k", "k2"]).collect()) == 3


def test_empty_source_and_empty_target(spark):
    t = spark.createDataFrame([("a", "x", 1, "t")], SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    assert rows(merge_upsert(t, empty, ["k"])) == rows(t)
    assert rows(merge_upsert(empty, t, ["k"])) == rows(t)


def test_write_or_merge_rerun_is_unchanged(spark):
    wh = Warehouse(spark)
    table = wh.name("wi", "t")
    src = spark.createDataFrame([("a", "x", 1, "t"), (None, "y", 2, "t")], SCHEMA)
    first = rows(write_or_merge(wh, table, src, ["k", "k2"], null_safe=True))
    second = rows(write_or_merge(wh, table, src, ["k", "k2"], null_safe=True))
    assert first == second == rows(src)


def test_typed_target(spark):
    wh = Warehouse(spark)
    table = wh.name("br", "typed")
    src = spark.createDataFrame([("a", 1.23456)], "k string, x double")
    out = write_or_merge(wh, table, src, ["k"], types={"x": "decimal(18,2)"})
    assert dict(out.dtypes)["x"] == "decimal(18,2)"


def _control(spark):
    return spark.createDataFrame(
        [("ORDERS", dt.datetime(2024, 1, 1)), (" Customer ", None), ("ORDERS", dt.datetime(2023, 1, 1))],
        "table_name string, last_load_date timestamp_ntz")


def test_seed_and_stamp_control(spark):
    seeded = seed_control(_control(spark), ["ORDERS", "CUSTOMER"])
    assert sorted(r.table_name for r in seeded.collect()) == sorted(["ORDERS", "ORDERS", " Customer ", "CUSTOMER"])
    stamped = {(r.table_name, r.last_load_date) for r in stamp_control(seeded, ["ORDERS", "CUSTOMER"],
                                                                       dt.datetime(2026, 1, 1)).collect()}
    assert (" Customer ", None) in stamped
    assert ("CUSTOMER", dt.datetime(2026, 1, 1)) in stamped and ("ORDERS", dt.datetime(2026, 1, 1)) in stamped


def _lines(spark):
    return spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 9)), ("b", dt.datetime(2024, 1, 1, 17)), ("c", dt.datetime(2024, 1, 3, 8)),
         ("c", dt.datetime(2024, 1, 3, 8)), ("d", dt.datetime(2024, 1, 5, 23, 59, 59))],
        "id string, loaded_at timestamp_ntz")


def test_incremental_stage_moves_mark_and_second_run_is_empty(spark):
    loader = StagingLoader(Warehouse(spark))
    loader.init_control(_control(spark))
    first = loader.incremental("ORDERS", _lines(spark), "loaded_at")
    assert first.count() == 5  # mark 2024-01-01 00:00 < every row
    assert loader.incremental("ORDERS", _lines(spark), "loaded_at").count() == 0
    marks = [r.last_load_date for r in loader.control().filter(F.col("table_name") == "ORDERS").collect()]
    assert marks == [dt.datetime(2024, 1, 5, 23, 59, 59)] * 2


def test_daily_replay_report_equals_running_the_stager_each_day(spark, tmp_path):
    from strata.plans import staging
    lines = _lines(spark)
    base = str(tmp_path)
    lines.withColumnRenamed("id", "sales_order_no").write.parquet(f"{base}/order_lines.parquet")
    report = {r.run_date: (r.staged_rows, r.mark_after) for r in staging.incremental_mark_replay(spark, base).collect()}
    loader = StagingLoader(Warehouse(spark))
    day = dt.date(2024, 1, 1)
    while day <= dt.date(2024, 1, 5):
        upper = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        staged = loader.incremental("ORDERS", lines, "loaded_at", upper=upper).count()
        mark = loader.control().filter(F.col("table_name") == "ORDERS").collect()[0].last_load_date
        assert report[day] == (staged, mark), day
        day += dt.timedelta(days=1)
    assert sum(v[0] for v in report.values()) == lines.count()


def test_failed_incremental_run_leaves_the_mark_and_restages(spark):
    loader = StagingLoader(Warehouse(spark))
    loader.init_control(_control(spark))
    before = sorted(r.last_load_date for r in loader.control().filter(F.col("table_name") == "ORDERS").collect())
    # a column that fails while the stage is written, as a lost source or a bad cast would
    broken = _lines(spark).withColumn("id", F.when(F.col("id") == "c", F.raise_error(F.lit("boom")))
                                      .otherwise(F.col("id")))
    with pytest.raises(Exception):
        loader.incremental("ORDERS", broken, "loaded_at")
    after = sorted(r.last_load_date for r in loader.control().filter(F.col("table_name") == "ORDERS").collect())
    assert after == before
    assert loader.incremental("ORDERS", _lines(spark), "loaded_at").count() == 5


def test_existing_target_keeps_its_columns_and_types(spark):
    wh = Warehouse(spark)
    table = wh.name("br", "fixed")
    spark.createDataFrame([("a", 1)], "k string, v bigint").write.saveAsTable(table)
    src = spark.createDataFrame([("a", 2, "x"), ("b", 3, "y")], "k string, v int, extra string")
    out = write_or_merge(wh, table, src, ["k"], create=False)
    assert out.dtypes == [("k", "string"), ("v", "bigint")]
    assert rows(out) == [("a", 2), ("b", 3)]
    with pytest.raises(ValueError):
        write_or_merge(wh, wh.name("br", "absent"), src, ["k"], create=False)


def test_mode_summary_merge_keeps_one_row_per_key_on_reruns(spark, odd):
    from strata.operators.merge import merge_upsert
    from strata.plans import business

    merged = business.merge_null_mode_key(spark, odd).checkpoint()
    keys = business.MODE_SUMMARY_KEYS
    assert merged.count() == merged.select(*keys).distinct().count()
    again = merge_upsert(merged, merged, keys, null_safe=True)
    assert again.count() == merged.count()
