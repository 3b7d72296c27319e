"""Raw ingestion of uploaded CSV files and stored API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import drift as D
from strata.sources import csv_text as C
from strata.sources import json_payloads as J
from strata.sources.tables import RawZone


def csv_header_check(spark: SparkSession, base: str) -> DataFrame:
    """Accept or reject every upload by the upload rules, with the reason."""
    return C.header_check(RawZone(spark, base).csv_uploads)


def identifier_normalize(spark: SparkSession, base: str) -> DataFrame:
    """Every header field of every upload with its normalised column name."""
    return C.header_fields(C.records(RawZone(spark, base).csv_uploads))


def raw_table_naming(spark: SparkSession, base: str) -> DataFrame:
    """The raw table each .csv upload lands in."""
    return C.raw_table_names(RawZone(spark, base).csv_uploads)


def csv_type_inference(spark: SparkSession, base: str) -> DataFrame:
    """Column types of every accepted upload from its first 200 data records."""
    prof = C.column_profile(C.accepted_records(RawZone(spark, base).csv_uploads))
    return prof.select("upload_id", "position", "column_name", "data_type")


def csv_cast_loss(spark: SparkSession, base: str) -> DataFrame:
    """Non-blank values per upload column that do not fit the type inferred from the first 200 rows."""
    prof = C.column_profile(C.accepted_records(RawZone(spark, base).csv_uploads))
    return prof.select("upload_id", "column_name", "data_rows", "non_blank", "lost")


# ---------------------------------------------------------------- API payloads



def json_records_extract(spark: SparkSession, base: str) -> DataFrame:
    """The records of every stored API response, by the payload shape rules."""
    return J.extract_records(RawZone(spark, base).api_payloads).select(
        "payload_id", "record_index", "record")


def _api_records(spark: SparkSession, base: str) -> DataFrame:
    return J.extract_records(RawZone(spark, base).api_payloads).withColumn("endpoint", J.endpoint_base())


def json_column_infer(spark: SparkSession, base: str) -> DataFrame:
    """Raw table columns and types of every endpoint, from its records."""
    return J.infer_columns(_api_records(spark, base), ["endpoint"])


def payload_batch_drift(spark: SparkSession, base: str) -> DataFrame:
    """Schema drift between monthly batches of API records per endpoint."""
    recs = _api_records(spark, base).withColumn("month", F.trunc(F.col("fetched_at").cast("date"), "month"))
    cols = J.infer_columns(recs, ["endpoint", "month"])
    batches = cols.select("endpoint", "month").distinct()
    w = Window.partitionBy("endpoint").orderBy("month")
    pairs = batches.select("endpoint", "month", F.lag("month").over(w).alias("prev_month")) \
        .filter(F.col("prev_month").isNotNull())
    listing = cols.select("endpoint", "month", F.lit("").alias("table_key"), "column_name", "data_type")
    new = listing.join(pairs.select("endpoint", "month"), ["endpoint", "month"])
    old = (listing.join(pairs.select("endpoint", F.col("prev_month").alias("month"), F.col("month").alias("_new")),
                        ["endpoint", "month"])
           .select("endpoint", F.col("_new").alias("month"), "table_key", "column_name", "data_type"))
    return D.compare_listings(old, new, ["endpoint", "month"]).select(
        "endpoint", "month", "change", "column_name", "old_type", "new_type")


# Fixed target schema of the orders endpoint, by normalised key.
ORDERS_ENDPOINT = "https://orders.market-gw.example/v1/orders/recent"
ORDERS_TARGET = [("ID", "NUMBER"), ("REFERENCE", "VARCHAR"), ("QUANTITY", "NUMBER"), ("AMOUNT", "FLOAT"),
                 ("STATUS", "VARCHAR"), ("UPDATED", "VARCHAR"), ("PRIORITY", "BOOLEAN")]


def reconcile_records(records: DataFrame, target: list[tuple[str, str]]) -> DataFrame:
    """Align records to a fixed target schema: absent keys NULL, retyped values cast or NULL, others dropped."""
    cols = [J.typed(J.value_of(name), t).alias(name.lower()) for name, t in target]
    return J.with_members(records).select("payload_id", "record_index", *cols)


def payload_reconcile(spark: SparkSession, base: str) -> DataFrame:
    recs = _api_records(spark, base).filter(F.col("endpoint") == ORDERS_ENDPOINT)
    return reconcile_records(recs, ORDERS_TARGET)
