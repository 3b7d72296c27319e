"""Landing uploaded CSV files and API records as raw tables.

Accepted CSV uploads land in ``CSV_<normalised file stem>``; uploads with the
same name share one table, whose columns are the union of theirs.  API records
land per endpoint in ``API_<normalised last path segment>``.  A column's type
fits every value that it holds, so landing loses none.

The records of CSV uploads are kept as text in one store, partitioned by table
and upload.  Landing an upload again replaces its own partition, and each
table that got new records is built anew from its part of the store, since a
new value may change a column's type.  The only data brought to the driver is
schema metadata: one row per column of those tables.
"""

from __future__ import annotations

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import inference as I
from strata.functions.identifiers import normalize_identifier
from strata.operators.warehouse import Warehouse
from strata.sources import csv_files as CF
from strata.sources import csv_text as C
from strata.sources import json_payloads as J
from strata.sources.tables import CSV_REUPLOADS, CSV_UPLOADS, RawZone

TABLES_AT_ONCE = 8
CSV_STORE = "csv_upload_records"
CSV_FILES = "files"  # the source of uploads that were read from storage
UPLOAD = ["raw_table", "source", "upload_id"]
COLUMN_SCHEMA = "raw_table string, column_name string, rule string"


class RawTableExists(ValueError):
    """A raw table of that name exists and may not be changed."""


def _may_write(wh: Warehouse, name: str, if_exists: str, ours: bool) -> bool:
    """Whether to write a raw table: one from elsewhere is never changed, one of ours by ``if_exists``."""
    if not wh.exists(wh.name("raw", name)):
        return True
    if if_exists == "error":
        raise RawTableExists(f"raw table {wh.name('raw', name)} exists")
    return ours and if_exists != "skip"


def upload_records(uploads: DataFrame) -> DataFrame:
    """Data records of accepted uploads: source, upload_id, file_name, row_number (from 1), names, fields, raw_table.

    ``uploads`` has a column ``source``; ids need to be unique only within one.
    """
    return _data_records(C.records(uploads.select(F.struct("source", "upload_id").alias("upload_id"), "file_name", "content")))


def _data_records(recs: DataFrame) -> DataFrame:
    return recs.filter("accepted AND record_index > 0").select(
        "file_name", F.col("record_index").cast("bigint").alias("row_number"),
        F.transform("header", lambda h: normalize_identifier(h)).alias("names"), "fields",
        C.raw_table_name(F.col("file_name")).alias("raw_table"), "upload_id.source",
        F.col("upload_id.upload_id").alias("upload_id"))


def table_columns(recs: DataFrame) -> DataFrame:
    """Columns of each raw table with the type rule that all their non-blank values fit."""
    cells = recs.select("raw_table", F.posexplode("names").alias("pos", "column_name"), "fields").select(
        "raw_table", "pos", "column_name",
        C.strip_value(F.try_element_at("fields", F.col("pos") + 1)).alias("v"))
    present = F.col("v") != ""  # NULL where a short row ends early
    tested = cells.select("raw_table", "pos", "column_name", present.alias("_present"),
                          (present & F.col("v").rlike(I.TOO_LONG)).alias("_long"),
                          *[F.when(present, t).alias(I.flag_name(r)) for r, t in I.rule_tests(F.col("v")).items()])
    folded = tested.groupBy("raw_table", "column_name").agg(
        F.min("pos").alias("pos"), F.count_if("_present").alias("_n"), F.bool_or("_long").alias("_long"),
        *[F.bool_and(I.flag_name(r)).alias(I.flag_name(r)) for r in I.RULES])
    rule = F.when(F.col("_long"), F.lit("VARCHAR")).otherwise(I.choose_rule(F.col("_n")))
    return folded.select("raw_table", "column_name", "pos", rule.alias("rule"))


def _field(name: Column) -> Column:
    """The text that a record holds for a column; NULL if its upload or the row lacks it."""
    position = F.array_position("names", name).cast("int")
    return F.when(position > 0, F.try_element_at("fields", F.greatest(position, F.lit(1))))


def _store_records(wh: Warehouse, recs: DataFrame) -> DataFrame:
    """Keep the records of each upload as its own partition; the whole store."""
    store = wh.name("raw", CSV_STORE)
    if not wh.exists(store):
        wh.create_partitioned(store, recs, UPLOAD)
    else:
        (recs.select(*wh.read(store).columns).write.option("partitionOverwriteMode", "dynamic")
         .insertInto(store, overwrite=True))
    return wh.read(store)


def _land_csv(wh: Warehouse, recs: DataFrame, if_exists: str) -> tuple[DataFrame, DataFrame]:
    """Land data records; what landed, and the columns of the tables written."""
    spark = wh.spark
    recs = recs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store = wh.name("raw", CSV_STORE)
        ours = {r.raw_table for r in wh.read(store).select("raw_table").distinct().collect()} if wh.exists(store) else set()
        found = [r.raw_table for r in recs.select("raw_table").distinct().collect()]
        tables = [t for t in found if _may_write(wh, t, if_exists, t in ours)]
        landing = recs.filter(F.col("raw_table").isin(tables))
        stored = _store_records(wh, landing).filter(F.col("raw_table").isin(tables))
        report = landing.groupBy(*UPLOAD, "file_name").agg(
            F.max(F.size("names")).cast("bigint").alias("columns"), F.count(F.lit(1)).alias("rows_landed")).select(
            "raw_table", F.col("upload_id").alias("source_id"), F.col("file_name").alias("source"),
            "columns", "rows_landed").checkpoint()
    finally:
        recs.unpersist()
    columns = table_columns(stored).orderBy("raw_table", "pos", "column_name").collect()
    by_table = defaultdict(list)
    for c in columns:
        by_table[c.raw_table].append(c)

    def write_table(table: str) -> None:
        rows = stored.filter(F.col("raw_table") == table)
        typed = [(_field(F.lit(c.column_name)) if c.rule == "VARCHAR"
                  else I.cast_by_rule(C.strip_value(_field(F.lit(c.column_name))), c.rule)).alias(c.column_name)
                 for c in by_table[table]]
        rows.select(*typed).write.format("parquet").mode("overwrite").saveAsTable(wh.name("raw", table))

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:  # each table is a small Spark job of its own
        list(pool.map(write_table, by_table))
    return report, spark.createDataFrame([(c.raw_table, c.column_name, c.rule) for c in columns], COLUMN_SCHEMA)


def land_csv_uploads(wh: Warehouse, uploads: DataFrame, if_exists: str = "append") -> DataFrame:
    """Land every accepted upload; one report row per landed upload.

    ``if_exists`` says what happens to a table that earlier uploads made: ``append`` adds to it,
    ``skip`` leaves it, ``error`` raises.  A table that came from elsewhere is never changed; its
    uploads don't land and aren't reported.
    """
    if "source" not in uploads.columns:
        uploads = uploads.withColumn("source", F.lit(CSV_UPLOADS))
    return _land_csv(wh, upload_records(uploads), if_exists)[0]


def land_csv_files(wh: Warehouse, path: str, if_exists: str = "append") -> DataFrame:
    """Land the CSV files at ``path``, as :func:`land_csv_uploads` does for uploads.

    Files may have any size: large ones are read in pieces by many tasks.  A file that lands again
    replaces its own rows.
    """
    recs = CF.records(CF.file_lines(wh.spark, path))
    return _land_csv(wh, _data_records(recs.withColumn("upload_id", F.struct(F.lit(CSV_FILES).alias("source"), "upload_id"))), if_exists)[0]


TYPES = ["VARCHAR", "BOOLEAN", "NUMBER", "FLOAT", "DATE", "TIMESTAMP_NTZ"]


def typed_cells(recs: DataFrame, columns: DataFrame) -> DataFrame:
    """One row per record and column of its table, the value in the column named for its type."""
    of_table = columns.groupBy("raw_table").agg(F.collect_list(F.struct("column_name", "rule")).alias("_columns"))
    cells = recs.join(of_table, "raw_table").select(
        *UPLOAD, "row_number", "names", "fields", F.explode("_columns").alias("_c")).select(
        *UPLOAD, "row_number", "_c.column_name", "_c.rule", _field(F.col("_c.column_name")).alias("text"))
    cells = cells.withColumn("_v", C.strip_value(F.col("text")))

    def value(data_type: str) -> Column:
        rules = [r for r in I.RULES if I.base_type_of(r) == data_type]
        typed = F.coalesce(*[F.when(F.col("rule") == r, I.cast_by_rule(F.col("_v"), r)) for r in rules]) \
            if rules else F.when(F.col("rule") == "VARCHAR", F.col("text"))
        return typed.cast(I.SPARK_TYPES[data_type]).alias(data_type.removesuffix("_NTZ").lower() + "_value")

    return cells.select(*UPLOAD, "row_number", "column_name", I.base_type(F.col("rule")).alias("data_type"),
                        *[value(t) for t in TYPES])


def all_uploads(zone: RawZone) -> DataFrame:
    """Uploads of both upload tables, with the table that holds them as ``source``."""
    first, again = (zone.table(t).withColumn("source", F.lit(t)) for t in (CSV_UPLOADS, CSV_REUPLOADS))
    return first.unionByName(again)


def csv_raw_tables(spark: SparkSession, base: str) -> DataFrame:
    """Land the files of both upload tables; every landed cell with its type."""
    wh = Warehouse(spark)
    _, columns = _land_csv(wh, upload_records(all_uploads(RawZone(spark, base))), "append")
    return typed_cells(wh.read(wh.name("raw", CSV_STORE)), columns)


def landing_plan(uploads: DataFrame, listings: DataFrame, custom_names: dict[str, str]) -> DataFrame:
    """What landing each upload does: reject, collision, create or append.

    A raw table collides if any catalog listing had it before its first accepted upload: then it
    came from elsewhere.  ``custom_names`` maps file names to names that replace their stems.
    """
    keyed = uploads.select(F.struct("source", "upload_id").alias("upload_id"), "file_name", "uploaded_at", "content")
    stem = C.file_stem(F.col("file_name"))
    for file_name, name in custom_names.items():
        stem = F.when(F.col("file_name") == file_name, F.lit(name)).otherwise(stem)
    named = keyed.select("upload_id", "uploaded_at", F.when(
        F.lower("file_name").endswith(".csv"), C.table_name(stem)).alias("raw_table"))
    checked = C.header_check(keyed).select("upload_id", "file_name", "accepted").join(named, "upload_id")
    # one row per raw table: its first accepted upload
    first = checked.filter("accepted").groupBy("raw_table").agg(
        F.min(F.struct("uploaded_at", "upload_id")).alias("_first"))
    listed = listings.groupBy(F.upper(C.strip_value(F.col("table_name"))).alias("raw_table")).agg(
        F.min("taken_at").alias("_listed"))
    planned = checked.join(first.join(listed, "raw_table", "left"), "raw_table", "left")
    action = (F.when(~F.col("accepted"), F.lit("reject"))
              .when(F.col("_listed") < F.col("_first.uploaded_at"), F.lit("collision"))
              .when(F.col("upload_id") == F.col("_first.upload_id"), F.lit("create")).otherwise(F.lit("append")))
    return planned.select("upload_id.source", F.col("upload_id.upload_id").alias("upload_id"), "file_name",
                          "raw_table", action.alias("action"))


def csv_landing_plan(spark: SparkSession, base: str, custom_names: dict[str, str] | None = None) -> DataFrame:
    """What landing each file of both upload tables does; price lists go to a table of their own name."""
    zone = RawZone(spark, base)
    names = {"price_list.csv": " Current prices"} if custom_names is None else custom_names
    return landing_plan(all_uploads(zone), zone.schema_snapshots, names)


def land_api_records(wh: Warehouse, payloads: DataFrame, if_exists: str = "replace") -> DataFrame:
    """Land the records of every endpoint; one report row per table written.

    ``if_exists``: ``replace`` overwrites a table, ``skip`` keeps it, ``error`` raises.
    """
    recs = J.extract_records(payloads).withColumn("endpoint", J.endpoint_base()) \
        .withColumn("raw_table", J.api_table_name(F.col("endpoint"))).persist()
    try:
        return _land_api(wh, recs, if_exists)
    finally:
        recs.unpersist()


def _land_api(wh: Warehouse, recs: DataFrame, if_exists: str) -> DataFrame:
    cols = J.infer_columns(recs, ["raw_table"], sample=None, fits_number=True)
    by_table: dict[str, list] = defaultdict(list)
    for r in cols.orderBy("raw_table", "position").collect():
        by_table[r.raw_table].append((r.column_name, r.data_type))
    by_table = {t: c for t, c in by_table.items() if _may_write(wh, t, if_exists, True)}
    for table, columns in by_table.items():
        data = J.with_members(recs.filter(F.col("raw_table") == table))
        exprs = [J.typed(J.value_of(c), t, I.SPARK_TYPES["NUMBER"]).cast(I.SPARK_TYPES[t]).alias(c) for c, t in columns]
        data.select(*exprs).write.format("parquet").mode("overwrite").saveAsTable(wh.name("raw", table))
    counts = recs.filter(F.col("raw_table").isin(list(by_table))).groupBy("raw_table").agg(F.count(F.lit(1)).alias("rows_landed"),
                                           F.min("endpoint").alias("source"))
    ncols = cols.groupBy("raw_table").agg(F.count(F.lit(1)).alias("columns"))
    report = counts.join(ncols, "raw_table").select(
        "raw_table", F.lit(None).cast("bigint").alias("source_id"), "source",
        F.col("columns").cast("bigint"), F.col("rows_landed").cast("bigint"))
    # the report is small: materialise it before the records are released
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


def csv_raw_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land the uploaded CSV files of the landing zone as raw tables; the landing report."""
    return land_csv_uploads(Warehouse(spark), RawZone(spark, base).csv_uploads)


def api_raw_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land the stored API records as one raw table per endpoint; the landing report."""
    return land_api_records(Warehouse(spark), RawZone(spark, base).api_payloads)
