"""Streaming jobs end where the batch views are, across restarts and any batch split."""

import os
from pyspark.sql import functions as F

from strata.operators.warehouse import Warehouse
from strata.plans import ingest, schema, transform
from strata.streaming import order_stream as OS
from strata.streaming import payload_stream as PS
from tests.conftest import assert_same_rows


def _land(df, folder, chunk, chunks):
    keyed = df.withColumn("_c", chunk)
    for c in chunks:
        keyed.filter(F.col("_c") == c).drop("_c").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema_):
    return spark.readStream.schema(schema_).option("maxFilesPerTrigger", 1).parquet(folder)


def test_order_stream_restart_equals_batch_view(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    # newest rows first, so versions land late; stop and restart half way
    chunk = F.pmod(F.abs(F.hash("sales_order_no", "loaded_at")), F.lit(6))
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    table = wh.name("wi", "current")
    _land(lines, landing, chunk, [5, 4, 3])
    OS.keep_current_versions(_stream(spark, landing, lines.schema), wh, table, ckpt).awaitTermination()
    _land(lines, landing, chunk, [2, 1, 0])
    OS.keep_current_versions(_stream(spark, landing, lines.schema), wh, table, ckpt).awaitTermination()
    got = wh.read(table).select(*OS.FACT_COLUMNS)
    want = transform.order_latest_version(spark, sf0001).select(*OS.FACT_COLUMNS)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "order stream")


def test_daily_volume_stream_counts_late_rows(spark, sf0001, tmp_path):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    chunk = F.pmod(F.abs(F.hash("loaded_at")), F.lit(4))
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    table = wh.name("wi", "volume")
    _land(lines, landing, chunk, [3, 2])
    OS.daily_volume(_stream(spark, landing, lines.schema), wh, table, ckpt).awaitTermination()
    _land(lines, landing, chunk, [1, 0])
    OS.daily_volume(_stream(spark, landing, lines.schema), wh, table, ckpt).awaitTermination()
    parsed = transform.parse_order_dates(lines).filter(F.col("order_date").isNotNull())
    want = parsed.groupBy("order_date").agg(F.count(F.lit(1)), F.sum(F.coalesce("sales_quantity", F.lit(0))))
    got = wh.read(table).select("order_date", "landed_rows", "quantity")
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "volume")


def test_payload_stream_counts_each_fetch_once(spark, sf001, tmp_path):
    payloads = spark.read.parquet(f"{sf001}/api_payloads.parquet")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    twice = payloads.unionByName(payloads)  # every fetch stored twice, in different files
    chunk = F.pmod(F.abs(F.hash("fetched_at", F.rand(7))), F.lit(4))
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    recs, bad = wh.name("raw", "recs"), wh.name("raw", "bad")
    _land(twice, landing, chunk, [0, 1])
    PS.extract_payload_stream(_stream(spark, landing, payloads.schema), wh, recs, bad, ckpt).awaitTermination()
    _land(twice, landing, chunk, [2, 3])
    PS.extract_payload_stream(_stream(spark, landing, payloads.schema), wh, recs, bad, ckpt).awaitTermination()
    got = wh.read(recs).select("payload_id", "record_index", "record")
    want = ingest.json_records_extract(spark, sf001)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "payloads")


def test_upload_stream_lands_each_upload_once(spark, sf001, tmp_path):
    from strata.plans.landing import land_csv_uploads
    uploads = spark.read.parquet(f"{sf001}/csv_uploads.parquet")
    landing, ckpt = str(tmp_path / "landing"), str(tmp_path / "ckpt")
    chunk = F.pmod(F.col("upload_id"), F.lit(3))
    wh = Warehouse(spark, root=str(tmp_path / "wh"))
    report = wh.name("raw", "report")
    _land(uploads, landing, chunk, [0, 1])
    PS.land_upload_stream(_stream(spark, landing, uploads.schema), wh, report, ckpt).awaitTermination()
    _land(uploads, landing, chunk, [2])
    PS.land_upload_stream(_stream(spark, landing, uploads.schema), wh, report, ckpt).awaitTermination()
    got = wh.read(report).select("raw_table", "source_id", "source", "columns", "rows_landed")
    want = land_csv_uploads(Warehouse(spark, root=str(tmp_path / "wh2")), uploads)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()], "uploads")
