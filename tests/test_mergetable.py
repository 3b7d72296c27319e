"""Merges leave the files of untouched rows as they were."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from strata.operators import mergetable
from strata.operators.merge import AmbiguousMergeError, merge_upsert
from strata.operators.mergetable import MergeTable, write_or_merge
from strata.operators.warehouse import Warehouse


def _table(spark, rows=20_000, **kwargs):
    wh = Warehouse(spark)
    table = MergeTable(wh, wh.name("wi", "lines"), ["id", "part"], **kwargs)
    df = spark.range(rows).select("id", F.when(F.col("id") % 7 > 0, F.col("id") % 5).alias("part"), F.lit("old").alias("note"))
    table.write(df)
    return table, df


def _files(df):
    return set(df.inputFiles())


def test_ten_rows_leave_the_other_files(spark):
    table, df = _table(spark, null_safe=True)
    before, stored = _files(table.read()), set(glob.glob(f"{table.folder}/**/*.parquet", recursive=True))
    change = df.filter("id < 10000 AND id % 5000 = 3 OR id = 21").withColumn("note", F.lit("new"))
    table.merge(change)
    after = _files(table.read())
    assert len(before & after) >= len(before) - 3 and len(after - before) <= 3
    assert stored < set(glob.glob(f"{table.folder}/**/*.parquet", recursive=True)), "old files stay for readers of the old version"
    want = merge_upsert(df, change, ["id", "part"], null_safe=True)
    assert table.read().exceptAll(want).isEmpty() and want.exceptAll(table.read()).isEmpty()


def test_the_same_rows_write_nothing(spark):
    table, df = _table(spark, null_safe=True)
    table.merge(df)
    assert table.versions() == [1]
    plain, df = _table(spark, 70)
    plain.merge(df)
    assert plain.read().count() == 80, "a key with a NULL part matches nothing without null_safe"


def test_earlier_versions_can_be_restored(spark):
    table, df = _table(spark, 100, null_safe=True)
    table.merge(df.filter("id = 5").withColumn("note", F.lit("new")))
    assert (table.version(), table.read().filter("note = 'new'").count()) == (2, 1)
    table.publish(1)
    assert table.version() == 1 and table.read().filter("note = 'new'").isEmpty()
    table.merge(df.filter("id = 6").withColumn("note", F.lit("newer")))
    assert table.versions() == [1, 2, 3] and [r.note for r in table.read().filter("note != 'old'").collect()] == ["newer"]


def test_partial_updates_other_columns_and_types(spark):
    table, _ = _table(spark, 50, null_safe=True)
    change = spark.createDataFrame([(1, 1, "x"), (100, None, "y")], "id int, part int, extra string")
    table.merge(change, update_cols=[])
    found = {r.id: r for r in table.read().filter("id IN (1, 100)").collect()}
    assert (found[1].note, found[100].note) == ("old", None)
    report = table.wh.read(table.wh.name("stg", "unshared_columns")).collect()
    assert {(r.column_name, r.only_in) for r in report} == {("extra", "source"), ("note", "target")}
    with pytest.raises(AmbiguousMergeError):
        table.merge(change.unionByName(change))


def test_empty_tables_and_hidden_buckets(spark):
    wh = Warehouse(spark)
    empty = spark.createDataFrame([], "k string, v int")
    assert write_or_merge(wh, wh.name("br", "e"), empty, ["k"]).columns == ["k", "v"]
    assert write_or_merge(wh, wh.name("br", "e"), empty, ["k"]).count() == 0
    row = spark.createDataFrame([("a", 1)], "k string, v int")
    assert write_or_merge(wh, wh.name("br", "e"), row, ["k"]).collect() == [("a", 1)]
    assert os.path.isdir(MergeTable(wh, wh.name("br", "e"), ["k"]).folder)


def test_prepared_versions_stay_unseen_and_old_ones_are_cleaned(spark):
    table, df = _table(spark, 100, null_safe=True)
    prepared = table.prepare_merge(df.filter("id < 3").withColumn("note", F.lit("new")))
    assert table.read().filter("note = 'new'").isEmpty() and table.read(prepared).filter("note = 'new'").count() == 3
    table.discard(prepared)
    assert table.versions() == [1]
    for i in range(5):
        reader = table.read()
        table.write(df.withColumn("note", F.lit(str(i))))
    table.clean(keep=2)
    assert len(table.versions()) == 2 and reader.count() == 100 == table.read().filter("note = '4'").count()
    assert len(os.listdir(table.folder)) - os.path.exists(f"{table.folder}/_SUCCESS") - os.path.exists(f"{table.folder}/._SUCCESS.crc") == 2


def test_rows_that_match_a_part_of_the_key(spark):
    table, df = _table(spark, 100, null_safe=True, bucket_by=["part"])
    wanted = spark.createDataFrame([(None,), (3,), (3,)], "part long")
    assert table.matching(wanted, ["part"]).count() == df.filter("part IS NULL OR part = 3").count()


def test_latest_rows_are_chosen_and_written_in_one_pass(spark, monkeypatch):
    monkeypatch.setattr(mergetable, "ROWS_PER_BUCKET", 100)
    wh = Warehouse(spark)
    table = MergeTable(wh, wh.name("wi", "latest"), ["id", "part"], ["part"], null_safe=True)
    rows = spark.range(3000).selectExpr("id % 1000 AS id", "CAST(NULL AS string) AS part", "id AS at")
    table.publish(table.prepare_latest(rows, ["at"]))
    assert table.read().agg(F.count("*"), F.min("at")).first() == (1000, 2000)
    assert len(_files(table.read())) > 1, "several tasks share a bucket that holds all rows"
    late = spark.createDataFrame([(1, None, 5), (2, None, 9000), (2, None, 8000), (-1, "x", None)], "id long, part string, at long")
    assert table.read(table.prepare_latest(late, ["at"])).filter("id < 3").orderBy("id").collect() == [
        (-1, "x", None), (0, None, 2000), (1, None, 2001), (2, None, 9000)]
    assert table.read().count() == 1000 and table.prepare_latest(late.limit(0), ["at"]) == table.version()
    table.publish(table.prepare_latest(late.filter("at = 5")))
    assert table.read().filter("id = 1").collect() == [(1, None, 5)], "without an order the new row wins"


def test_merges_compare_rows_without_shuffling_their_columns(spark):
    table, df = _table(spark, 100, null_safe=True)
    stored = table._stored(1)
    changes = df.withColumn(mergetable.BUCKET, table._bucket(8)).withColumn("note", F.when(F.col("id") != 8, F.lit("old")))
    found = table._changed(changes, stored, None)
    assert found.columns == [mergetable.BUCKET] and found.count() == 1, "a value that became NULL is a change"
    assert table._changed(changes, stored, []).isEmpty(), "columns that aren't updated don't count"
