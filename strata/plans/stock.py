"""Stock against orders: who gets what is left, and where counts and orders don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import latest_by_key
from strata.plans import transform as T
from strata.sources.csv_text import strip_value
from strata.sources.tables import ORDER_GRAIN, RawZone

PAIR = ["productid", "supplierid"]


def current_lines(order_lines: DataFrame, *more: str) -> DataFrame:
    """Current order lines with order date and quantity; versions that tie go by ``more``, then by larger quantity."""
    columns = [*ORDER_GRAIN, "order_date", "sales_quantity", "loaded_at", "final_price", *more]
    order = [*T.VERSION_ORDER, *more, "sales_quantity"]
    parsed = order_lines.select(*columns).withColumn("order_date", T.parse_date("order_date"))
    return latest_by_key(parsed, ORDER_GRAIN, [F.col(c).desc_nulls_last() for c in order], order)


def allocate_stock(order_lines: DataFrame, inventory: DataFrame) -> DataFrame:
    """Give the latest stock to undelivered order lines, oldest order first.

    A pair of product and supplier is served day by day: the needs of each day are summed first, and
    only lines of one day are put in order.  So a pair with very many lines is no task of its own.
    Lines whose pair has no stock get nothing and aren't put in order at all.
    """
    landed = F.lower(strip_value(F.col("actual_delivery_date")))
    judged = order_lines.withColumn("delivered", landed.isNotNull() & ~landed.isin("", "n/a"))
    lines = current_lines(judged, "delivered").filter("NOT delivered").select(*ORDER_GRAIN, "order_date", "sales_quantity")
    stock = T.inventory_latest(inventory).filter("inventory_units > 0").select(
        F.col("product_id").alias("_product"), F.col("supplier_id").alias("_supplier"), F.col("inventory_units").alias("_stock"))
    need = F.greatest(F.coalesce("sales_quantity", F.lit(0)), F.lit(0))
    known = lines.join(stock, (F.col("productid") == F.col("_product")) & (F.col("supplierid") == F.col("_supplier")), "left").select(
        *lines.columns, "_stock", need.alias("_need"))

    served = known.filter("_stock IS NOT NULL")
    days = served.groupBy(*PAIR, "order_date").agg(F.sum("_need").alias("_need"))
    earlier = Window.partitionBy(*PAIR).orderBy(F.asc_nulls_last("order_date")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(F.col("productid").alias("_p"), F.col("supplierid").alias("_s"), F.col("order_date").alias("_day"),
                       F.coalesce(F.sum("_need").over(earlier), F.lit(0)).alias("_earlier"))
    same_day = (F.col("productid") == F.col("_p")) & (F.col("supplierid") == F.col("_s")) & F.col("order_date").eqNullSafe(F.col("_day"))
    upto = Window.partitionBy(*PAIR, "order_date").orderBy("sales_order_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = served.join(days, same_day).withColumn("_total", F.col("_earlier") + F.sum("_need").over(upto))
    left = F.greatest(F.col("_stock") - F.col("_total"), F.lit(0))
    before = F.greatest(F.col("_stock") - F.col("_total") + F.col("_need"), F.lit(0))
    given = total.withColumns({"allocated": F.least("_need", before), "stock_left": left})
    nothing = known.filter("_stock IS NULL").withColumns({"allocated": F.lit(0).cast("bigint"), "stock_left": F.lit(0).cast("bigint")})
    columns = [*lines.columns, "allocated", (F.col("_need") - F.col("allocated")).alias("short"), "stock_left"]
    return given.select(*columns).unionByName(nothing.select(*columns))


def reconcile_stock(inventory: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compare each stock count with the one before, less the order lines in between.

    Sales are summed per day and merged with the counts in order of time.  The running total of sales
    at two counts then tells what was sold between them.
    """
    counts = T.parsed_inventory(inventory).filter("inventory_update_date IS NOT NULL").groupBy(
        "product_id", "supplier_id", F.col("inventory_update_date").alias("day")).agg(F.max("inventory_units").cast("bigint").alias("units"))
    sales = current_lines(order_lines).filter("order_date IS NOT NULL").groupBy(
        F.col("productid").alias("product_id"), F.col("supplierid").alias("supplier_id"), F.col("order_date").alias("day")).agg(
        F.coalesce(F.sum("sales_quantity"), F.lit(0)).alias("quantity"))
    counted = sales.join(counts.select("product_id", "supplier_id").distinct(), ["product_id", "supplier_id"], "left_semi")
    # a count comes before the sales of its own day
    both = counts.withColumns({"quantity": F.lit(0).cast("bigint"), "is_sale": F.lit(0)}).unionByName(
        counted.withColumns({"units": F.lit(None).cast("bigint"), "is_sale": F.lit(1)}))
    pair = Window.partitionBy("product_id", "supplier_id")
    sold = F.sum("quantity").over(pair.orderBy("day", "is_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = both.withColumn("total", sold).filter("is_sale = 0")
    previous = F.lag(F.struct("day", "units", "total")).over(pair.orderBy("day"))
    between = F.col("total") - F.col("previous.total")
    return totals.withColumn("previous", previous).filter("previous IS NOT NULL").select(
        "product_id", "supplier_id", F.col("day").alias("count_date"), "units", F.col("previous.day").alias("previous_date"),
        F.col("previous.units").alias("previous_units"), between.alias("sold"),
        (F.col("units") - (F.col("previous.units") - between)).alias("difference"))


def stock_allocation(spark: SparkSession, base: str) -> DataFrame:
    """What each undelivered order line gets of the latest stock, and what it lacks."""
    zone = RawZone(spark, base)
    return allocate_stock(zone.order_lines, zone.inventory)


def stock_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Stock that came or went unrecorded between two counts."""
    zone = RawZone(spark, base)
    return reconcile_stock(zone.inventory, zone.order_lines)
