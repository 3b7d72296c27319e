"""Schema snapshot reports over the catalog listing history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import ntz_literal
from strata.operators import drift as D
from strata.operators.warehouse import Warehouse
from strata.sources.tables import CUSTOMERS, INVENTORY, ORDER_LINES, PRODUCTS, SUPPLIERS, RawZone, table_path


def schema_latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The latest normalised listing of every database."""
    return D.latest_listing(RawZone(spark, base).schema_snapshots)


def schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """Column drift of every listing against the previous listing of its database."""
    return D.detect_drift(RawZone(spark, base).schema_snapshots)


def drift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Added, removed and modified column counts per drifted table and listing."""
    return D.drift_summary(D.detect_drift(RawZone(spark, base).schema_snapshots))


def missing_tables(spark: SparkSession, base: str) -> DataFrame:
    """Control-table sources absent from a database's latest listing."""
    zone = RawZone(spark, base)
    return D.missing_tables(zone.load_control, zone.schema_snapshots)


def column_lifecycle(spark: SparkSession, base: str) -> DataFrame:
    """When each column was listed, how often retyped, whether still present."""
    return D.column_lifecycle(RawZone(spark, base).schema_snapshots)


# The source columns in the formula of each order metric.
METRIC_INPUTS = {
    "otif_flag": ["ORDERS.ON_TIME_DELIVERY", "ORDERS.ACCURATE_ORDER"],
    "landed_cost_per_unit": ["PRODUCT.UNIT_PRICE", "ORDERS.SHIPPING_COST", "INVENTORY.INVENTORY_SERVICE_COSTS", "INVENTORY.STORAGE_COST"],
    "dsi_estimate": ["INVENTORY.INVENTORY_UNITS", "ORDERS.SALES_QUANTITY"],
    "return_to_sales_ratio": ["ORDERS.RETURN", "ORDERS.SALES_QUANTITY"],
    "last_mile_efficiency": ["ORDERS.SHIPPING_COST", "ORDERS.SALES_QUANTITY"],
    "stockout_risk_score": ["INVENTORY.NO_OF_DAYS_OUT_OF_STOCK", "ORDERS.SALES_QUANTITY"],
    "carbon_footprint_est": ["ORDERS.SALES_QUANTITY", "ORDERS.MODE_OF_SHIPPING", "SUPPLIER.ROAD_TRANSPORT_COST",
                             "SUPPLIER.SEA_TRANSPORT_COST", "SUPPLIER.AIR_TRANSPORT_COST"],
    "order_to_cash_cycle_days": ["ORDERS.DATE", "ORDERS.ACTUAL_DELIVERY_DATE"],
    "carrier_lead_time_variance": ["ORDERS.EXPECTED_DELIVERY_DATE", "ORDERS.ACTUAL_DELIVERY_DATE"],
    "gmroi": ["ORDERS.FINAL_PRICE", "ORDERS.SALES_QUANTITY", "PRODUCT.UNIT_PRICE", "INVENTORY.INVENTORY_UNITS"],
}
# The columns by which a table's row is found; those of the orders count for every metric.
ROW_INPUTS = {
    "ORDERS": ["SALES_ORDER_NO", "PRODUCTID", "SUPPLIERID", "DATE"],
    "INVENTORY": ["PRODUCT_ID", "SUPPLIER_ID", "INVENTORY_UPDATE_DATE"],
    "PRODUCT": ["PRODUCT_ID", "EOL_DATE"],
    "SUPPLIER": ["SUPPLIER_ID", "SUPPLIER_NAME"],
}


def metric_inputs(metric: str) -> list[str]:
    """All source columns on which a metric depends, as TABLE.COLUMN."""
    formula = METRIC_INPUTS[metric]
    tables = {"ORDERS", *(c.split(".")[0] for c in formula)}
    return sorted({*formula, *(f"{t}.{c}" for t in tables for c in ROW_INPUTS[t])})


def affected_metrics(drift: DataFrame) -> DataFrame:
    """Per database and listing, the order metrics whose source columns drifted, and which of them did."""
    column = F.upper(F.concat_ws(".", "table_name", "column_name"))
    metrics = F.array(*[F.when(column.isin(metric_inputs(m)), F.lit(m)) for m in METRIC_INPUTS])
    return drift.select("database_name", "snapshot_id", column.alias("column"), F.explode(F.array_compact(metrics)).alias("metric")).groupBy(
        "database_name", "snapshot_id", "metric").agg(F.array_sort(F.collect_set("column")).alias("changed_columns"))


def drift_impact(spark: SparkSession, base: str) -> DataFrame:
    """The order metrics that each schema drift affects."""
    return affected_metrics(D.detect_drift(RawZone(spark, base).schema_snapshots))


# Names under which catalog listings show the raw tables.
LIVE_TABLES = {"ORDERS": ORDER_LINES, "INVENTORY": INVENTORY, "PRODUCT": PRODUCTS, "SUPPLIER": SUPPLIERS,
               "CUSTOMER": CUSTOMERS}


def accept_live_listing(wh: Warehouse, live: dict[str, DataFrame], snapshots: DataFrame, taken_at: dt.datetime) -> DataFrame:
    """Drift of live tables from the listing accepted for each database; then accept theirs.

    ``snapshots`` is the history to start from; the warehouse keeps it, with every accepted
    listing, for later runs.  Tables that aren't live are carried over into the new listing.
    """
    table = wh.name("raw", "accepted_listings")
    history = wh.read(table) if wh.exists(table) else snapshots
    columns = D.snapshot_tables(wh.spark, live, "", 0, taken_at).collect()  # metadata, a row per column
    listed = F.array(*[F.struct(F.lit(c.table_name).alias("table_name"), F.lit(c.ordinal).alias("ordinal"),
                                F.lit(c.column_name).alias("column_name"), F.lit(c.data_type).alias("data_type"))
                       for c in columns])
    accepted = D.latest_listing(history)
    is_live = F.col("table_name").isin([name.upper() for name in live])
    now = accepted.select("database_name").distinct().select("database_name", F.inline(listed))

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.select("database_name", F.lower("table_name").alias("table_key"),
                           F.lower("column_name").alias("column_name"), "data_type")

    drift = D.compare_listings(keyed(accepted.filter(is_live)), keyed(now), ["database_name"]).checkpoint()
    last_id, last_taken = history.agg(F.max("snapshot_id")).scalar(), history.agg(F.max("taken_at")).scalar()
    listing = accepted.filter(~is_live).select(*now.columns).unionByName(now).select(
        (last_id + 1).alias("snapshot_id"),
        F.greatest(ntz_literal(taken_at), last_taken + F.expr("interval 1 second")).alias("taken_at"),
        "database_name", F.lit("RAW").alias("schema_name"), "table_name", "ordinal", "column_name", "data_type")
    wh.replace(table, history.select(*listing.columns).unionByName(listing))
    return drift


def live_schema_drift(spark: SparkSession, base: str, taken_at: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Drift of the raw tables as they are from every database's accepted listing."""
    # read without the declared schemas, which would hide a drift
    live = {name: spark.read.parquet(table_path(base, table)) for name, table in LIVE_TABLES.items()}
    return accept_live_listing(Warehouse(spark), live, RawZone(spark, base).schema_snapshots, taken_at)
