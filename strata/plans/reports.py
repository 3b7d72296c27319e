"""Analytic reports over current order lines.

All reports aggregate with built-in functions, so Spark combines map-side
before the shuffle (partial aggregation): a supplier or customer holding a
large share of rows reaches each reducer as one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.plans import transform as T
from strata.sources.tables import ORDER_GRAIN, RawZone


def mode_key(c="mode_of_shipping"):
    """Shipping mode as a report key: upper-cased, trimmed, NULL or blank as UNKNOWN."""
    m = F.upper(F.trim(F.col(c)))
    return F.when(m.isNull() | (m == ""), F.lit("UNKNOWN")).otherwise(m)


def _share_true(c: str):
    """Share of TRUE among non-NULL values; NULL when there are none."""
    return F.avg(F.col(c).cast("int"))


def supplier_otif_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly delivery performance per supplier: lines, OTIF, on-time and return rates."""
    cur = T.current_versions(RawZone(spark, base).order_lines,
                             [*ORDER_GRAIN, "order_date", "on_time_delivery", "accurate_order",
                              "return_flag"])
    return (cur.filter(F.col("supplierid").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("supplierid", F.trunc("order_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.avg(T.M.otif_flag().cast("double")).alias("otif_rate"),
                 _share_true("on_time_delivery").alias("on_time_rate"),
                 _share_true("return_flag").alias("return_rate")))


def _delay_frame(spark: SparkSession, base: str) -> DataFrame:
    cur = T.current_versions(RawZone(spark, base).order_lines,
                             [*ORDER_GRAIN, "expected_delivery_date", "actual_delivery_date",
                              "mode_of_shipping"])
    return cur.select(mode_key().alias("mode"), "expected_delivery_date", "actual_delivery_date",
                      F.datediff("actual_delivery_date", "expected_delivery_date").alias("delay"))


def late_delivery_by_mode(spark: SparkSession, base: str) -> DataFrame:
    """Late deliveries and mean delay (days) per shipping mode key."""
    d = _delay_frame(spark, base)
    return d.groupBy("mode").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("delay").alias("dated_lines"),
        F.count_if(F.col("delay") > 0).alias("late_lines"),
        F.avg("delay").alias("avg_delay_days"))


def delivery_delay_quantiles_approx(spark: SparkSession, base: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the delivery delay per mode.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries map-side; its rank error is 1/accuracy of the group's rows.
    """
    d = _delay_frame(spark, base).filter(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    return (d.groupBy("mode").agg(q.alias("q"))
            .select("mode", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def customer_segment_sales(spark: SparkSession, base: str) -> DataFrame:
    """Sales amount and line count per customer segment and customer region."""
    zone = RawZone(spark, base)
    cur = T.current_versions(zone.order_lines, [*ORDER_GRAIN, "customerid", "customer_segment",
                                                "sales_quantity", "final_price"])
    cust = T.customer_dedup(zone.customers).select(F.col("customerid").alias("_cid"), "region")
    joined = cur.join(cust, F.col("customerid") == F.col("_cid"), "left")
    amount = F.col("sales_quantity").cast("double") * F.col("final_price")
    return joined.groupBy("customer_segment", "region").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("sales"))


def inventory_stockout_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Pairs whose latest stock is out, with the current order demand on them."""
    zone = RawZone(spark, base)
    inv = T.inventory_latest(zone.inventory)
    out = inv.filter((F.col("inventory_units") == 0)
                     | (F.upper(F.trim(F.col("in_out_stock"))) == "OUT OF STOCK"))
    cur = T.current_versions(zone.order_lines, [*ORDER_GRAIN, "sales_quantity"])
    demand = (cur.groupBy(F.col("productid").alias("_p"), F.col("supplierid").alias("_s"))
              .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sales_quantity").alias("demand")))
    joined = out.join(demand, (F.col("product_id") == F.col("_p")) & (F.col("supplier_id") == F.col("_s")),
                      "left")
    return joined.select("product_id", "supplier_id",
                         F.coalesce("order_lines", F.lit(0)).cast("bigint").alias("order_lines"),
                         F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"),
                         F.col("no_of_days_out_of_stock").alias("days_out"))


def eol_order_exposure(spark: SparkSession, base: str) -> DataFrame:
    """Current order lines placed after their product's end-of-life date."""
    zone = RawZone(spark, base)
    cur = T.current_versions(zone.order_lines, [*ORDER_GRAIN, "order_date"])
    prod = T.product_latest_by_eol(zone.products).select(F.col("product_id").alias("_p"), "eol_date")
    j = cur.join(prod, F.col("productid") == F.col("_p"), "inner")
    return (j.filter(F.col("order_date").isNotNull() & F.col("eol_date").isNotNull()
                     & (F.col("order_date") > F.col("eol_date")))
            .select(*ORDER_GRAIN, "order_date", "eol_date",
                    F.datediff("order_date", "eol_date").alias("days_past_eol")))


def late_arrival_report(spark: SparkSession, base: str, late_days: int = 30) -> DataFrame:
    """Monthly count of order line rows that landed more than ``late_days`` after their order date."""
    lines = RawZone(spark, base).order_lines.select(*ORDER_GRAIN, "order_date", "loaded_at")
    od = parse_date("order_date")
    late = lines.filter(
        od.isNotNull()
        & (F.col("loaded_at") > od.cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days))))
    month = F.trunc(F.col("loaded_at").cast("date"), "month").alias("month")
    # Two-level count: rows per (month, grain) first, so each grain is one row
    # before the month totals; NULL grain parts group together.
    per_grain = late.groupBy(month, *ORDER_GRAIN).agg(F.count(F.lit(1)).alias("n"))
    return per_grain.groupBy("month").agg(F.sum("n").cast("bigint").alias("late_rows"),
                                          F.count(F.lit(1)).alias("late_grains"))


def version_churn(spark: SparkSession, base: str) -> DataFrame:
    """Grains that arrived in more than one distinct version, with their landing span."""
    lines = RawZone(spark, base).order_lines
    distinct_rows = lines.distinct()  # over all columns, NULLs equal; combined map-side
    q = F.col("sales_quantity")
    agg = distinct_rows.groupBy(*ORDER_GRAIN).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.count_distinct(q) + F.max(q.isNull().cast("int"))).alias("_quantities"))
    return (agg.filter(F.col("versions") >= 2)
            .select(*ORDER_GRAIN, "versions", "first_loaded_at", "last_loaded_at",
                    (F.col("_quantities") > 1).alias("quantity_changed")))


def landed_cost_by_supplier_country(spark: SparkSession, base: str) -> DataFrame:
    """Mean landed cost per unit and line count per supplier country."""
    k = T.order_kpis_frame(RawZone(spark, base))
    return k.groupBy(F.col("supplier_country").alias("country")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("landed_cost_per_unit").alias("avg_landed_cost_per_unit"))


def top_products_monthly(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """Top ``top`` products by sales amount in each order month (a top-k report)."""
    cur = T.current_versions(RawZone(spark, base).order_lines,
                             [*ORDER_GRAIN, "order_date", "sales_quantity", "final_price"])
    rows = cur.filter(F.col("productid").isNotNull() & F.col("order_date").isNotNull()
                      & F.col("sales_quantity").isNotNull() & F.col("final_price").isNotNull())
    sales = (rows.groupBy(F.trunc("order_date", "month").alias("month"), "productid")
             .agg(F.sum(F.col("sales_quantity").cast("double") * F.col("final_price")).alias("sales")))
    w = Window.partitionBy("month").orderBy(F.col("sales").desc(), F.col("productid").asc())
    return (sales.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("month", F.col("rank").cast("int"), "productid", "sales"))


def supplier_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One scorecard row per supplier over all current order lines.

    The scorecard reads only supplier attributes (name, transport costs for
    the carbon estimate), so only the supplier dimension is joined; inventory
    and product masters, large at scale, are not read.
    """
    zone = RawZone(spark, base)
    cur = T.current_versions(zone.order_lines, T.CURRENT_VERSION_COLUMNS).filter(F.col("supplierid").isNotNull())
    sup = T.supplier_dedup(zone.suppliers).select(
        F.col("supplier_id").alias("_sup_id"), "supplier_name", "road_transport_cost", "sea_transport_cost",
        "air_transport_cost")
    k = cur.join(sup, F.col("supplierid") == F.col("_sup_id"), "left")
    q = F.col("sales_quantity")
    carbon = F.when(q.isNotNull(), q.cast("double") * T.M.ship_factor_supplier_cost())
    returned = F.sum(T.M.flag(T.M.is_true("return_flag")))
    qty = F.sum("sales_quantity")
    # supplier_name is one value per id (deduplicated dimension), so grouping by
    # both keeps one row per supplier and lets Spark use a hash aggregate.
    return k.groupBy("supplierid", "supplier_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(T.M.otif_flag().cast("double")).alias("otif_rate"),
        F.avg(T.M.days_between("order_date", "actual_delivery_date")).alias("avg_cycle_days"),
        F.avg(T.M.days_between("expected_delivery_date", "actual_delivery_date")).alias("avg_lead_variance"),
        F.when(qty.isNotNull() & (qty != 0), returned.cast("double") / qty.cast("double")).alias("return_ratio"),
        F.coalesce(F.sum(carbon), F.lit(0.0)).alias("total_carbon"))


def distinct_customers_per_supplier_approx(spark: SparkSession, base: str,
                                           rsd: float = 0.02, exact_below: int = 200) -> DataFrame:
    """Estimated distinct customers per supplier over all landed order lines.

    HyperLogLog++ sketches (``approx_count_distinct``) are built map-side and
    merged, so only fixed-size sketches cross the shuffle.  Suppliers whose
    estimate is below ``exact_below`` are recounted exactly from their distinct
    (supplier, customer) pairs; the pairs of such a supplier are few by
    construction, so the exact path stays small.
    """
    lines = (RawZone(spark, base).order_lines.select("supplierid", "customerid")
             .filter(F.col("supplierid").isNotNull()))
    est = lines.groupBy("supplierid").agg(F.approx_count_distinct("customerid", rsd).alias("estimate"))
    small = est.filter(F.col("estimate") < exact_below).select("supplierid")
    exact = (lines.filter(F.col("customerid").isNotNull())
             .join(small, "supplierid", "left_semi")
             .distinct()
             .groupBy("supplierid").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, "supplierid", "left")
            .select("supplierid", F.coalesce("exact", "estimate").cast("bigint").alias("customers")))
