"""Business layer: grouped KPIs merged into typed targets.

Aggregations use built-in ``sum``/``avg`` and are combined map-side.  Targets
declare warehouse types (``decimal(p,s)``); a run creates the target when
absent, else merges the new aggregates on the group key, so reruns leave it
unchanged.  The query functions return the aggregates as computed (double),
the typed target is the persisted copy.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import metrics as M
from strata.functions.dates import ntz_literal, parse_date
from strata.operators.merge import merge_upsert
from strata.operators.mergetable import write_or_merge
from strata.operators.placement import placed
from strata.operators.warehouse import Warehouse
from strata.plans import ordersums as S
from strata.plans import transform as T
from strata.sources.tables import ORDER_GRAIN, RawZone

MODE_SUMMARY_KEYS = ["supplierid", "productid", "mode_of_shipping"]
MODE_SUMMARY_TYPES = {
    "total_sales_quantity": "decimal(38,0)",
    "avg_landed_cost_per_unit": "decimal(38,4)", "avg_last_mile_efficiency": "decimal(38,4)",
    "avg_stockout_risk_score": "decimal(38,4)", "avg_order_to_cash_cycle_days": "decimal(38,4)",
    "total_carbon_footprint_est": "decimal(38,4)", "otif_rate": "decimal(38,4)",
}


def mode_summary(kpis: DataFrame) -> DataFrame:
    """Per supplier, product and shipping mode as stored (NULL and each spelling a group)."""
    return kpis.groupBy(*placed(kpis), "supplierid", "supplier_name", "productid", "product_name", "mode_of_shipping").agg(
        F.sum(F.coalesce("sales_quantity", F.lit(0))).cast("bigint").alias("total_sales_quantity"),
        F.avg("landed_cost_per_unit").alias("avg_landed_cost_per_unit"),
        F.avg("last_mile_efficiency").alias("avg_last_mile_efficiency"),
        F.avg("stockout_risk_score").alias("avg_stockout_risk_score"),
        F.avg("order_to_cash_cycle_days").alias("avg_order_to_cash_cycle_days"),
        F.sum(F.coalesce("carbon_footprint_est", F.lit(0.0))).alias("total_carbon_footprint_est"),
        F.avg(F.col("otif_flag").cast("double")).alias("otif_rate"))


def group_metrics(zone: RawZone, keys=S.PAIR, order_lines: DataFrame | None = None, two_keys: bool = False) -> DataFrame:
    """Metrics per group of current order lines, summed before the masters are joined."""
    lines = (T.current_versions_two_keys if two_keys else T.current_versions)(
        zone.order_lines if order_lines is None else order_lines, T.CURRENT_VERSION_COLUMNS)
    return S.with_group_metrics(S.line_sums(lines, keys), T.inventory_latest(zone.inventory), T.product_latest_by_eol(zone.products),
                                T.supplier_dedup(zone.suppliers))


def mode_summary_frame(zone: RawZone, order_lines: DataFrame | None = None) -> DataFrame:
    """The mode summary, computed from sums per group; equal to :func:`mode_summary` of the row metrics."""
    quantity = F.coalesce("quantity", F.lit(0)).cast("bigint")
    return group_metrics(zone, MODE_SUMMARY_KEYS, order_lines).select(
        "supplierid", "supplier_name", "productid", "product_name", "mode_of_shipping", quantity.alias("total_sales_quantity"),
        F.col("landed_cost").alias("avg_landed_cost_per_unit"), F.col("last_mile_efficiency").alias("avg_last_mile_efficiency"),
        F.col("stockout_risk").alias("avg_stockout_risk_score"), F.col("cycle").alias("avg_order_to_cash_cycle_days"),
        (quantity.cast("double") * M.ship_factor_supplier_cost()).alias("total_carbon_footprint_est"), "otif_rate")


def mode_summary_query(spark: SparkSession, base: str) -> DataFrame:
    """The mode summary as computed, without writing a target."""
    return mode_summary_frame(RawZone(spark, base))


def supplier_product_mode_summary(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark)
    # computed once: the checkpoint feeds the key check, both merges and the result
    summary = mode_summary_frame(RawZone(spark, base)).checkpoint()
    table = wh.name("br", "br_supplier_product_summary")
    for _ in range(2):  # the second run shows the rerun leaves the target unchanged
        write_or_merge(wh, table, summary, MODE_SUMMARY_KEYS, null_safe=True,
                       types=MODE_SUMMARY_TYPES)
    return summary


def merge_null_mode_key(spark: SparkSession, base: str, cut: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Merge the mode summary of all rows into the one of rows landed before ``cut``.

    In all three keys NULL equals NULL and an empty text stays distinct, so
    merging the same rows again changes nothing.
    """
    zone = RawZone(spark, base)
    cols = ["supplierid", "productid", "mode_of_shipping", "total_sales_quantity", "otif_rate"]
    early_lines = zone.order_lines.filter(F.col("loaded_at") < ntz_literal(cut))
    target = mode_summary_frame(zone, early_lines).select(*cols)
    source = mode_summary_frame(zone).select(*cols)
    return merge_upsert(target, source, MODE_SUMMARY_KEYS, null_safe=True)


AVG_TYPES = {c: "decimal(38,6)" for c in [
    "avg_inventory_units", "avg_landed_cost_per_unit", "avg_otif_rate", "avg_last_mile_efficiency",
    "avg_carbon_footprint_est", "avg_stockout_risk_score", "avg_order_to_cash_cycle_days",
    "avg_carrier_lead_time_variance", "return_to_sales_ratio", "avg_gmroi"]}
AVG_TYPES["total_sales_quantity"] = "decimal(38,0)"


def pair_averages(groups: DataFrame) -> DataFrame:
    """Averages per supplier and product with a guarded ratio of sums."""
    return groups.select(
        "supplierid", "productid", F.col("quantity").alias("total_sales_quantity"),
        F.col("inventory_units").cast("double").alias("avg_inventory_units"), F.col("landed_cost").alias("avg_landed_cost_per_unit"),
        F.col("otif_rate").alias("avg_otif_rate"), F.col("last_mile_efficiency").alias("avg_last_mile_efficiency"),
        F.col("carbon_fallback").alias("avg_carbon_footprint_est"), F.col("stockout_risk").alias("avg_stockout_risk_score"),
        F.col("cycle").alias("avg_order_to_cash_cycle_days"), F.col("variance").alias("avg_carrier_lead_time_variance"),
        M.safe_ratio("returns", "quantity").alias("return_to_sales_ratio"), F.col("gmroi").alias("avg_gmroi"))


def supplier_product_metrics_avg(spark: SparkSession, base: str) -> DataFrame:
    """Averages per supplier and product, merged into their target."""
    wh = Warehouse(spark)
    out = pair_averages(group_metrics(RawZone(spark, base))).checkpoint()
    write_or_merge(wh, wh.name("br", "br_supplier_product_metrics"), out, ["supplierid", "productid"],
                   null_safe=True, types=AVG_TYPES)
    return out


TOTAL_TYPES = {c: "decimal(18,6)" for c in [
    "average_otif_rate", "avg_landed_cost_per_unit", "avg_order_to_cash_cycle_days",
    "total_carbon_footprint", "total_shipping_cost", "total_stockout_risk_score", "avg_gmroi"]}
TOTAL_TYPES["total_sales_quantity"] = "decimal(18,0)"


def supplier_product_metrics_totals(spark: SparkSession, base: str) -> DataFrame:
    """Totals and averages per supplier and product over the two-key version order."""
    wh = Warehouse(spark)
    out = group_metrics(RawZone(spark, base), two_keys=True).select(
        "supplierid", "productid", F.col("quantity").alias("total_sales_quantity"), F.col("otif_rate").alias("average_otif_rate"),
        F.col("landed_cost").alias("avg_landed_cost_per_unit"), F.col("cycle").alias("avg_order_to_cash_cycle_days"),
        F.col("carbon_constant").alias("total_carbon_footprint"), F.col("shipping").alias("total_shipping_cost"),
        F.col("stockout_risk_total").alias("total_stockout_risk_score"), F.col("gmroi").alias("avg_gmroi")).checkpoint()
    write_or_merge(wh, wh.name("br", "br_supplier_product_totals"), out, ["supplierid", "productid"],
                   null_safe=True, types=TOTAL_TYPES)
    return out


# ------------------------------------------------------------- sales model

DEFAULT_AS_OF = dt.date(2025, 12, 31)


def sales_enriched_recent_frame(zone: RawZone, as_of: dt.date = DEFAULT_AS_OF, months: int = 2) -> DataFrame:
    """Sales lines of the last ``months`` months with region, category and main supplier name.

    The date filter is applied before ranking versions.  That is exact here:
    the first sort key of the version rule is the order date, so a grain's
    current version passes the filter exactly when any of its rows does, and
    it then wins among the filtered rows too.  Filtering first keeps old rows
    out of the shuffle.
    """
    cutoff = F.add_months(F.lit(as_of), -months)
    recent = zone.order_lines.filter(parse_date("order_date") >= cutoff)
    cur = T.current_versions(recent, [*ORDER_GRAIN, "customerid", "order_date", "sales_quantity",
                                      "final_price", "loaded_at"])
    cust = T.customer_dedup(zone.customers).select(F.col("customerid").alias("_c"), "region")
    prod = T.product_latest_by_eol(zone.products).select(
        F.col("product_id").alias("_p"), "category", F.col("supplier_id").alias("_main_supplier"))
    sup = T.supplier_dedup(zone.suppliers).select(F.col("supplier_id").alias("_s"), "supplier_name")
    j = (cur.join(cust, F.col("customerid") == F.col("_c"), "inner")
         .join(prod, F.col("productid") == F.col("_p"), "inner")
         .join(sup, F.col("_main_supplier") == F.col("_s"), "inner"))
    return j.select(*ORDER_GRAIN, "customerid", "region", "category", "supplier_name", "order_date",
                    F.col("sales_quantity").alias("quantity"), F.col("final_price").alias("price"),
                    (F.col("sales_quantity").cast("double") * F.col("final_price")).alias("sales_amount"))


def sales_enriched_recent(spark: SparkSession, base: str) -> DataFrame:
    wh = Warehouse(spark)
    frame = sales_enriched_recent_frame(RawZone(spark, base)).checkpoint()
    write_or_merge(wh, wh.name("wi", "sales_enriched"), frame, ORDER_GRAIN, null_safe=True)
    return frame


REGION_TYPES = {"total_sales": "decimal(18,2)", "sales_flag": "decimal(1,0)"}


def region_kpis(sales: DataFrame, threshold: float = 20000.0) -> DataFrame:
    total = F.sum("sales_amount")
    return sales.groupBy("region").agg(
        total.alias("total_sales"),
        M.flag(F.coalesce(total > threshold, F.lit(False))).alias("sales_flag"))


def kpi_sales_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Total recent sales per customer region, flagged above twenty thousand."""
    wh = Warehouse(spark)
    out = region_kpis(sales_enriched_recent_frame(RawZone(spark, base))).checkpoint()
    write_or_merge(wh, wh.name("br", "kpi_sales_by_region"), out, ["region"], null_safe=True,
                   types=REGION_TYPES)
    return out


# --------------------------------------------------------- customer dimension

CUSTOMER_DIM_UPDATES = ["customer_name", "region", "customer_type"]


def customer_dim_source(zone: RawZone) -> DataFrame:
    return T.customer_dedup(zone.customers).select(
        F.col("customerid").alias("customer_id"), "customer_name", "region", "customer_type")


def customer_dim_upsert(spark: SparkSession, base: str, runs: int = 2) -> DataFrame:
    """Staging upsert of the customer dimension, run ``runs`` times; the dimension afterwards.

    The target is created like the source when absent (empty on the first
    run); known ids get name, region and type from the source, new ids are
    inserted, ids only in the target stay.
    """
    source = customer_dim_source(RawZone(spark, base))
    wh = Warehouse(spark)
    table = wh.name("stg", "customer_dim")
    wh.create_like(table, source.schema)
    for _ in range(runs):
        merged = merge_upsert(wh.read(table), source, ["customer_id"], update_cols=CUSTOMER_DIM_UPDATES)
        wh.replace(table, merged)
    return wh.read(table)
