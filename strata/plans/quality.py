"""Data-quality reports over the raw landing zone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import parse_date
from strata.operators import quality as Q
from strata.plans import transform as T
from strata.sources import tables as TB
from strata.sources.tables import ORDER_GRAIN, RawZone

# Merge or join key of each raw table.
RAW_KEYS = {
    TB.ORDER_LINES: ORDER_GRAIN,
    TB.INVENTORY: ["product_id", "supplier_id"],
    TB.PRODUCTS: ["product_id"],
    TB.SUPPLIERS: ["supplier_id"],
    TB.CUSTOMERS: ["customerid"],
}

# Date texts checked for cast loss, per table.
DATE_TEXT_COLUMNS = {
    TB.ORDER_LINES: ["order_date", "expected_delivery_date", "actual_delivery_date"],
    TB.INVENTORY: ["inventory_update_date"],
    TB.PRODUCTS: ["eol_date"],
}


def _union(frames) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def dq_duplicate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys held by more than one row in the raw order, inventory and master tables."""
    zone = RawZone(spark, base)
    return _union([Q.duplicate_keys(zone.table(t), t, k) for t, k in RAW_KEYS.items()])


def dq_null_keys(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw table whose key has a NULL part."""
    zone = RawZone(spark, base)
    return _union([Q.null_keys(zone.table(t).select(*k), t, k) for t, k in RAW_KEYS.items()])


def dq_exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw table that repeat another row exactly."""
    zone = RawZone(spark, base)
    tables = [TB.ORDER_LINES, TB.INVENTORY, TB.PRODUCTS, TB.SUPPLIERS, TB.CUSTOMERS, TB.API_PAYLOADS]
    return _union([Q.exact_duplicates(zone.table(t), t) for t in tables])


def dq_join_fanout(spark: SparkSession, base: str) -> DataFrame:
    """How much joining current lines to each undeduplicated dimension would multiply rows."""
    zone = RawZone(spark, base)
    cur = T.current_versions(zone.order_lines, [*ORDER_GRAIN, "customerid"])
    return _union([
        Q.join_fanout(cur, zone.inventory, ["productid", "supplierid"], ["product_id", "supplier_id"], "inventory"),
        Q.join_fanout(cur, zone.products, ["productid"], ["product_id"], "product"),
        Q.join_fanout(cur, zone.suppliers, ["supplierid"], ["supplier_id"], "supplier"),
        Q.join_fanout(cur, zone.customers, ["customerid"], ["customerid"], "customer"),
    ])


def _orphan_frames(zone: RawZone, cur: DataFrame) -> DataFrame:
    return _union([
        Q.orphans(cur, "productid", zone.products, "product_id", "product"),
        Q.orphans(cur, "supplierid", zone.suppliers, "supplier_id", "supplier"),
        Q.orphans(cur, "customerid", zone.customers, "customerid", "customer"),
    ])


def dq_orphan_keys(spark: SparkSession, base: str) -> DataFrame:
    """Current lines whose product, supplier or customer id is missing from its master."""
    zone = RawZone(spark, base)
    return _orphan_frames(zone, T.current_versions(zone.order_lines, [*ORDER_GRAIN, "customerid"])) \
        .drop("base_rows")


def dq_date_cast_loss(spark: SparkSession, base: str) -> DataFrame:
    """Date texts that are present but do not parse, per table and column."""
    zone = RawZone(spark, base)
    return _union([
        Q.cast_loss(zone.table(t).select(*cols), t, {c: parse_date(c) for c in cols})
        for t, cols in DATE_TEXT_COLUMNS.items()])


def dq_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Order data against six checks, with status and overall score."""
    zone = RawZone(spark, base)
    lines = zone.order_lines
    grain_counts = lines.groupBy(*ORDER_GRAIN).agg(F.count(F.lit(1)).alias("n"))
    grain = grain_counts.agg(
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("offending_rows"),
        F.sum("n").alias("checked_rows")).select(F.lit("grain_unique").alias("check_name"), "*")
    nulls = Q.null_keys(lines.select(*ORDER_GRAIN), TB.ORDER_LINES, ORDER_GRAIN).select(
        F.lit("null_keys").alias("check_name"), F.col("null_key_rows").alias("offending_rows"),
        F.col("total_rows").alias("checked_rows"))
    cur = T.current_versions(lines, [*ORDER_GRAIN, "customerid"])
    orphans = _orphan_frames(zone, cur).select(
        F.concat(F.lit("orphan_"), F.col("dimension")).alias("check_name"),
        F.col("orphan_lines").alias("offending_rows"), F.col("base_rows").alias("checked_rows"))
    loss = Q.cast_loss(lines.select("order_date"), TB.ORDER_LINES, {"order_date": parse_date("order_date")}) \
        .select(F.lit("order_date_loss").alias("check_name"), F.col("lost").alias("offending_rows"),
                F.col("non_null").alias("checked_rows"))
    checks = _union([c.select("check_name", F.col("offending_rows").cast("bigint"),
                              F.col("checked_rows").cast("bigint")) for c in [grain, nulls, orphans, loss]])
    return Q.scorecard(checks)


def dq_version_ties(spark: SparkSession, base: str) -> DataFrame:
    """Grains whose current version is ambiguous: distinct rows tie on the version rule.

    The version rule (latest parsed order date, then landing time, then final
    price) leaves the choice among such rows open, so a fact built from them
    depends on the tie-break.  One row per grain (NULL parts equal) with the
    number of distinct rows sharing the top rank.
    """
    lines = T.parse_order_dates(RawZone(spark, base).order_lines)
    order = [F.col("order_date").desc_nulls_last(), F.col("loaded_at").desc_nulls_last(),
             F.col("final_price").desc_nulls_last()]
    w = Window.partitionBy(*ORDER_GRAIN).orderBy(*order)
    top = lines.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank").distinct()
    return (top.groupBy(*ORDER_GRAIN).agg(F.count(F.lit(1)).alias("tied_versions"))
            .filter(F.col("tied_versions") > 1))
