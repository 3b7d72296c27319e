"""Questions about what was known at an earlier time: sales as reported, stock on the order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key
from strata.plans import transform as T
from strata.sources.tables import ORDER_GRAIN, RawZone


def reported_sales(order_lines: DataFrame) -> DataFrame:
    """Sales per order month as each report date, the first day of a month, knew them.

    A version of a line counts from the first report date after it landed until a later one
    replaces it.  The spans are summed per order month first, so only those sums, a few per
    pair of months, are repeated for every report date they hold at.
    """
    first_report = F.add_months(F.trunc(F.col("loaded_at").cast("date"), "month"), 1)
    last = order_lines.agg(F.max(first_report)).scalar()
    dated = (T.parse_order_dates(order_lines.select(*T.CURRENT_VERSION_COLUMNS))
             .filter(F.col("order_date").isNotNull()).withColumn("_from", first_report))
    order = ["order_date", "loaded_at", "final_price"]
    monthly = latest_by_key(dated, [*ORDER_GRAIN, "_from"], [F.col(c).desc_nulls_last() for c in order], order)
    w = Window.partitionBy(*ORDER_GRAIN).orderBy("_from")
    earlier = F.max("order_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    current = monthly.withColumn("_earlier", earlier).filter(
        F.col("_earlier").isNull() | (F.col("order_date") >= F.col("_earlier")))
    spans = current.withColumn("_until", F.lead("_from").over(w)).groupBy(
        F.trunc("order_date", "month").alias("order_month"), "_from", "_until").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sales_quantity") * F.col("final_price")), F.lit(0.0)).alias("sales"))
    end = F.coalesce(F.add_months("_until", -1), last)
    reports = spans.select("order_month", "lines", "sales", F.explode(
        F.sequence("_from", end, F.expr("interval 1 month"))).alias("report_date"))
    return reports.groupBy("report_date", "order_month").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))


def stock_on_order_day(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Each order line with the stock that the latest snapshot up to its order day showed.

    A product and supplier have at most one snapshot a day, so their history is one short
    array and the join keeps one row per line, however often a pair is ordered.
    """
    dated = T.parsed_inventory(inventory).filter(F.col("inventory_update_date").isNotNull())
    daily = T.latest_snapshot(dated, ["product_id", "supplier_id", "inventory_update_date"])
    history = daily.groupBy("product_id", "supplier_id").agg(F.collect_list(
        F.struct(F.col("inventory_update_date").alias("day"), F.col("inventory_units").alias("units"))).alias("_history"))
    joined = orders.join(history, (F.col("productid") == F.col("product_id"))
                         & (F.col("supplierid") == F.col("supplier_id")), "left")
    known = F.array_max(F.filter("_history", lambda s: s["day"] <= F.col("order_date")))
    return joined.withColumn("_stock", known).select(
        *orders.columns, F.col("_stock.day").alias("stock_date"), F.col("_stock.units").alias("inventory_units"),
        F.datediff("order_date", "_stock.day").alias("stock_age_days"),
        (F.col("_stock.units") >= F.col("sales_quantity")).alias("covered"))


def sales_as_reported(spark: SparkSession, base: str) -> DataFrame:
    """Monthly sales as known at each month end, late and corrected lines included as they came."""
    return reported_sales(RawZone(spark, base).order_lines)


def stock_at_order(spark: SparkSession, base: str) -> DataFrame:
    """Whether the stock known on its order day covered each current order line."""
    zone = RawZone(spark, base)
    orders = T.current_versions(zone.order_lines, [*ORDER_GRAIN, "order_date", "sales_quantity"])
    return stock_on_order_day(orders.filter(F.col("order_date").isNotNull()), zone.inventory)
