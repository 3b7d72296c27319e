"""Transform layer: parsed, current and enriched order lines.

The current version of an order line grain (order, product, supplier; NULL
parts group together) is its row with the latest parsed order date (NULL last),
then the latest landing time, then the larger final price (NULL last).
Dimensions are reduced to one row per id *before* they are joined, so a left
join never multiplies fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import metrics as M
from strata.functions.dates import DMY_FIRST, ISO_FIRST, parse_date, parse_timestamp
from strata.operators.dedup import latest_by_key, smallest_by
from strata.operators.placement import TASK, Placement, placed
from strata.sources.tables import ORDER_GRAIN, RawZone

ORDER_DATE_COLUMNS = ["order_date", "expected_delivery_date", "actual_delivery_date"]

# Order line columns the current-version views and row metrics keep.
CURRENT_VERSION_COLUMNS = [
    "sales_order_no", "productid", "supplierid", "customerid", "order_date",
    "expected_delivery_date", "actual_delivery_date", "sales_quantity", "accurate_order",
    "return_flag", "on_time_delivery", "mode_of_shipping", "shipping_cost", "final_price",
    "customer_segment", "loaded_at"]


# ---------------------------------------------------------------- order lines

def parse_order_dates(order_lines: DataFrame) -> DataFrame:
    """The three date texts of every order line as dates; all other columns as landed."""
    return order_lines.withColumns(
        {c: parse_date(c) for c in ORDER_DATE_COLUMNS if c in order_lines.columns})


def _needed(order_lines: DataFrame, columns, order_cols) -> DataFrame:
    """Project and order the columns before ranking.

    Remaining ties of a version rule are broken by the other columns in a
    fixed order -- the standard order line columns first, then any others the
    caller keeps -- so every query picks the same current row for a grain,
    whatever it projects.  Projecting first keeps the scan pruned.
    """
    wanted = order_lines.columns if columns is None else list(columns)
    standard = [c for c in CURRENT_VERSION_COLUMNS if c in order_lines.columns]
    keep = list(dict.fromkeys(list(ORDER_GRAIN) + list(order_cols) + standard + wanted))
    return order_lines.select(*keep)


VERSION_ORDER = ["order_date", "loaded_at", "final_price"]


def _grain_of(lines: DataFrame) -> list[str]:
    """The grain; after their task for lines that were dealt, in the order in which the masters are joined to them."""
    return [TASK, "productid", "supplierid", "sales_order_no"] if placed(lines) else ORDER_GRAIN


def latest_versions(parsed: DataFrame) -> DataFrame:
    """One row per grain of lines with parsed dates, by the version rule."""
    return latest_by_key(parsed, _grain_of(parsed), [F.col(c).desc_nulls_last() for c in VERSION_ORDER], VERSION_ORDER)


def current_versions(order_lines: DataFrame, columns=None, placement: Placement | None = None) -> DataFrame:
    """One current version per grain, dates parsed.

    ``columns`` limits the output (and the scan) to what the caller needs.  ``placement`` deals the lines to tasks.
    """
    parsed = parse_order_dates(_needed(order_lines, columns, VERSION_ORDER))
    parsed = placement.deal(parsed) if placement else parsed
    return latest_versions(parsed).select(*(order_lines.columns if columns is None else columns), *placed(parsed))


def current_versions_two_keys(order_lines: DataFrame, columns=None, placement: Placement | None = None) -> DataFrame:
    """Second version rule: latest order date, then latest actual delivery date, then landing time."""
    parsed = parse_order_dates(
        _needed(order_lines, columns, ["order_date", "actual_delivery_date", "loaded_at"]))
    parsed = placement.deal(parsed) if placement else parsed
    out = latest_by_key(
        parsed, _grain_of(parsed),
        [F.col("order_date").desc_nulls_last(), F.col("actual_delivery_date").desc_nulls_last(),
         F.col("loaded_at").desc_nulls_last()],
        ["order_date", "actual_delivery_date", "loaded_at"])
    return out.select(*(order_lines.columns if columns is None else columns), *placed(parsed))


# ----------------------------------------------------------------- dimensions

INVENTORY_COLUMNS = ["product_id", "supplier_id", "inventory_units", "in_out_stock",
                     "no_of_days_out_of_stock", "inventory_service_costs", "inventory_risk_costs",
                     "storage_cost", "inventory_carrying_cost", "inventory_update_date"]


def parsed_inventory(inventory: DataFrame, parse: str = "date") -> DataFrame:
    """Inventory snapshots with the update text read as ``date`` (the order-date rule),
    ``iso_first`` or ``dmy_first`` (timestamp layouts)."""
    if parse == "date":
        parsed_col = parse_date("inventory_update_date")
    elif parse == "iso_first":
        parsed_col = parse_timestamp("inventory_update_date", ISO_FIRST)
    elif parse == "dmy_first":
        parsed_col = parse_timestamp("inventory_update_date", DMY_FIRST)
    else:
        raise ValueError(f"unknown inventory date rule: {parse}")
    return inventory.select(*INVENTORY_COLUMNS).withColumn("inventory_update_date", parsed_col)


def latest_snapshot(parsed: DataFrame, keys) -> DataFrame:
    """One snapshot per ``keys``: latest update (NULL last), larger units (NULL last), larger carrying cost."""
    order = ["inventory_update_date", "inventory_units", "inventory_carrying_cost"]
    return latest_by_key(parsed, keys, [F.col(c).desc_nulls_last() for c in order], order)


def inventory_latest(inventory: DataFrame, parse: str = "date") -> DataFrame:
    """Latest inventory snapshot per (product_id, supplier_id)."""
    return latest_snapshot(parsed_inventory(inventory, parse), ["product_id", "supplier_id"])


PRODUCT_COLUMNS = ["product_id", "product_name", "product_component", "category", "unit_price",
                   "eol_date", "supplier_id"]


def product_latest_by_eol(products: DataFrame) -> DataFrame:
    """One product row per id: latest parsed end-of-life date, then larger unit price."""
    parsed = products.select(*PRODUCT_COLUMNS).withColumn("eol_date", parse_date("eol_date"))
    return latest_by_key(
        parsed, ["product_id"],
        [F.col("eol_date").desc_nulls_last(), F.col("unit_price").desc_nulls_last()],
        ["eol_date", "unit_price"])


SUPPLIER_COLUMNS = ["supplier_id", "supplier_name", "supplier_city", "state", "country", "risk",
                    "road_transport_cost", "sea_transport_cost", "air_transport_cost"]


def supplier_dedup(suppliers: DataFrame) -> DataFrame:
    """One supplier row per id: the smallest name in binary order (no trimming or case folding)."""
    return smallest_by(suppliers.select(*SUPPLIER_COLUMNS), ["supplier_id"], "supplier_name")


CUSTOMER_COLUMNS = ["customerid", "customer_name", "customer_city", "customer_state",
                    "customer_country", "region", "customer_type"]


def customer_dedup(customers: DataFrame) -> DataFrame:
    """One customer row per id: the smallest name in binary order."""
    return smallest_by(customers.select(*CUSTOMER_COLUMNS), ["customerid"], "customer_name")


# ----------------------------------------------------------------- enrichment

def enrich(orders: DataFrame, inventory: DataFrame, products: DataFrame,
           suppliers: DataFrame, customers: DataFrame | None) -> DataFrame:
    """Left-join deduplicated dimensions to order lines.

    Every dimension input must hold one row per join key, so the row count of
    ``orders`` is kept.  NULL keys find nothing.  Join strategy is left to
    Spark: a dimension under the broadcast threshold is broadcast, a larger one
    is sort-merge joined, and adaptive execution splits a skewed fact key.
    ``customers=None`` leaves the customer join out: Spark does not remove an
    unused left join by itself, and a large customer dimension would cost a
    shuffle of the fact.  If orders were dealt to tasks, so must the dimensions
    be, and rows are joined within their task, without a shuffle.
    """
    dealt = placed(orders)

    def attach(rows: DataFrame, dimension: DataFrame, **keys: str) -> DataFrame:
        same = [F.col(k) == F.col(d) for k, d in keys.items()]
        if dealt:
            dimension = dimension.withColumnRenamed(TASK, "_task")
            same.insert(0, F.col(TASK) == F.col("_task"))
            if "productid" not in keys:  # the rows lie in the order of their products; a table in memory spares sorting them
                dimension = dimension.hint("shuffle_hash")
        return rows.join(dimension, same, "left").drop("_task", *keys.values())

    inv = inventory.select(
        *dealt, F.col("product_id").alias("_inv_product_id"), F.col("supplier_id").alias("_inv_supplier_id"),
        *[c for c in INVENTORY_COLUMNS if c not in ("product_id", "supplier_id")])
    prod = products.select(
        *dealt, F.col("product_id").alias("_prod_product_id"), "product_name", "product_component",
        "category", "unit_price", F.col("eol_date").alias("product_eol_date"),
        F.col("supplier_id").alias("product_supplier_id"))
    sup = suppliers.select(
        *dealt, F.col("supplier_id").alias("_sup_supplier_id"), "supplier_name", "supplier_city",
        F.col("state").alias("supplier_state"), F.col("country").alias("supplier_country"),
        F.col("risk").alias("supplier_risk"),
        "road_transport_cost", "sea_transport_cost", "air_transport_cost")
    out = attach(orders, inv, productid="_inv_product_id", supplierid="_inv_supplier_id")
    out = attach(attach(out, prod, productid="_prod_product_id"), sup, supplierid="_sup_supplier_id")
    if customers is not None:
        cust = customers.select(
            *dealt, F.col("customerid").alias("_cust_customerid"), "customer_name", "customer_city",
            "customer_state", "customer_country", "region", "customer_type")
        out = attach(out, cust, customerid="_cust_customerid")
    return out


def enriched_current(zone: RawZone, inventory_rule: str = "date", two_keys: bool = False,
                     columns=None, order_lines: DataFrame | None = None,
                     with_customers: bool = True, placement: Placement | None = None) -> DataFrame:
    """Current order lines with latest inventory and deduplicated masters attached.

    ``columns`` are the order line columns to keep (default: those the row
    metrics need); pass ``zone.order_lines.columns`` for all of them.
    ``order_lines`` replaces the zone's order lines (e.g. a landing-time slice).
    ``placement``, by product, deals the lines to tasks once; the masters are sent there.
    """
    columns = CURRENT_VERSION_COLUMNS if columns is None else columns
    lines = zone.order_lines if order_lines is None else order_lines
    current = (current_versions_two_keys if two_keys else current_versions)(lines, columns, placement)
    products, suppliers = product_latest_by_eol(zone.products), supplier_dedup(zone.suppliers)
    customers = customer_dedup(zone.customers) if with_customers else None
    if placement is None:
        return enrich(current, inventory_latest(zone.inventory, inventory_rule), products, suppliers, customers)
    snapshots = placement.follow(parsed_inventory(zone.inventory, inventory_rule), ["product_id"])
    return enrich(current, latest_snapshot(snapshots, [TASK, "product_id", "supplier_id"]), placement.follow(products, ["product_id"]),
                  placement.send(suppliers, "supplier_id", lines, "supplierid"),
                  placement.send(customers, "customerid", lines, "customerid") if with_customers else None)


# -------------------------------------------------------------------- metrics

def with_kpis(enriched: DataFrame) -> DataFrame:
    """All row metrics of every variant on enriched order lines."""
    q = F.col("sales_quantity")
    return enriched.withColumns({
        "ship_factor_supplier_cost": M.ship_factor_supplier_cost(),
        "ship_factor_fallback": M.ship_factor_fallback(),
        "ship_factor_constant": M.ship_factor_constant(),
    }).withColumns({
        "otif_flag": M.otif_flag(),
        "landed_cost_per_unit": M.landed_cost_per_unit(),
        "dsi_estimate": M.per_quantity(F.coalesce(F.col("inventory_units"), F.lit(0))),
        "return_to_sales_ratio": M.per_quantity(M.flag(M.is_true("return_flag"))),
        "last_mile_efficiency": M.per_quantity(F.coalesce(F.col("shipping_cost"), F.lit(0.0))),
        "stockout_risk_score": M.per_quantity(F.coalesce(F.col("no_of_days_out_of_stock"), F.lit(0))),
        "carbon_footprint_est": F.when(q.isNotNull(), q.cast("double") * F.col("ship_factor_supplier_cost")),
        "order_to_cash_cycle_days": M.days_between("order_date", "actual_delivery_date"),
        "carrier_lead_time_variance": M.days_between("expected_delivery_date", "actual_delivery_date"),
        "gmroi": M.gmroi(),
        "dsi_estimate_null": M.per_quantity(F.col("inventory_units")),
        "stockout_risk_null": M.per_quantity(F.col("no_of_days_out_of_stock")),
        "carbon_fallback_zero": F.coalesce(q, F.lit(0)).cast("double") * F.col("ship_factor_fallback"),
        "carbon_constant_zero": F.coalesce(q, F.lit(0)).cast("double") * F.col("ship_factor_constant"),
        "return_indicator": M.flag(M.is_true("return_flag")),
    })


def order_kpis_frame(zone: RawZone, order_lines: DataFrame | None = None) -> DataFrame:
    """Current order lines with every row metric; the metrics need no customer attributes."""
    return with_kpis(enriched_current(zone, order_lines=order_lines, with_customers=False))


# ------------------------------------------------------------ query functions

def _zone(spark: SparkSession, base: str) -> RawZone:
    return RawZone(spark, base)


def parse_order_dates_query(spark: SparkSession, base: str) -> DataFrame:
    """Every landed order line with its three date texts parsed into dates."""
    return parse_order_dates(_zone(spark, base).order_lines).select(
        *ORDER_GRAIN, "loaded_at", *ORDER_DATE_COLUMNS)


def order_latest_version(spark: SparkSession, base: str) -> DataFrame:
    """The current version of every order line grain."""
    return current_versions(_zone(spark, base).order_lines, CURRENT_VERSION_COLUMNS)


def order_latest_two_keys(spark: SparkSession, base: str) -> DataFrame:
    """One version per grain by order date, then actual delivery date, then landing time."""
    return current_versions_two_keys(
        _zone(spark, base).order_lines,
        [*ORDER_GRAIN, "order_date", "actual_delivery_date", "sales_quantity", "loaded_at"])


def inventory_latest_query(spark: SparkSession, base: str) -> DataFrame:
    """The latest inventory snapshot per product and supplier."""
    return inventory_latest(_zone(spark, base).inventory)


def _inventory_ts(spark: SparkSession, base: str, layouts) -> DataFrame:
    inv = _zone(spark, base).inventory
    return inv.select("product_id", "supplier_id", "inventory_update_date",
                      parse_timestamp("inventory_update_date", layouts).alias("inventory_update_ts"))


def inventory_ts_iso_first(spark: SparkSession, base: str) -> DataFrame:
    """Inventory update texts as timestamps, year-first layouts tried first."""
    return _inventory_ts(spark, base, ISO_FIRST)


def inventory_ts_dmy_first(spark: SparkSession, base: str) -> DataFrame:
    """Inventory update texts as timestamps, day-first with time tried first."""
    return _inventory_ts(spark, base, DMY_FIRST)


def product_latest_by_eol_query(spark: SparkSession, base: str) -> DataFrame:
    """One product row per id, the latest end-of-life date winning."""
    return product_latest_by_eol(_zone(spark, base).products)


def supplier_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """One supplier row per id, the smallest name winning."""
    return supplier_dedup(_zone(spark, base).suppliers)


def customer_dedup_query(spark: SparkSession, base: str) -> DataFrame:
    """One customer row per id, the smallest name winning."""
    return customer_dedup(_zone(spark, base).customers)


def orders_enriched(spark: SparkSession, base: str) -> DataFrame:
    """Current order lines with latest inventory, product, supplier and customer attributes."""
    return enriched_current(_zone(spark, base)).select(
        *ORDER_GRAIN, "customerid", "customer_name", "product_name", "unit_price",
        "supplier_name", "inventory_units", "inventory_update_date", "order_date")


def _ship_factor(spark: SparkSession, base: str, expr_fn, with_supplier: bool) -> DataFrame:
    zone = _zone(spark, base)
    current = current_versions(zone.order_lines, [*ORDER_GRAIN, "mode_of_shipping"])
    if with_supplier:
        sup = supplier_dedup(zone.suppliers).select(
            F.col("supplier_id").alias("_sup_id"), "road_transport_cost", "sea_transport_cost",
            "air_transport_cost")
        current = current.join(sup, F.col("supplierid") == F.col("_sup_id"), "left")
    return current.select(*ORDER_GRAIN, "mode_of_shipping", expr_fn().alias("shipping_factor"))


def ship_factor_supplier_cost_query(spark: SparkSession, base: str) -> DataFrame:
    """Shipping factor per current line from the supplier's cost of the line's mode."""
    return _ship_factor(spark, base, M.ship_factor_supplier_cost, True)


def ship_factor_fallback_query(spark: SparkSession, base: str) -> DataFrame:
    """Shipping factor per current line, falling back to the first known transport cost."""
    return _ship_factor(spark, base, M.ship_factor_fallback, True)


def ship_factor_constant_query(spark: SparkSession, base: str) -> DataFrame:
    """Shipping factor per current line from fixed emission weights per mode."""
    return _ship_factor(spark, base, M.ship_factor_constant, False)


ORDER_KPI_COLUMNS = ["otif_flag", "landed_cost_per_unit", "dsi_estimate", "return_to_sales_ratio",
                     "last_mile_efficiency", "stockout_risk_score", "carbon_footprint_est",
                     "order_to_cash_cycle_days", "carrier_lead_time_variance"]
NULL_VARIANT_COLUMNS = ["dsi_estimate_null", "stockout_risk_null", "carbon_fallback_zero",
                        "carbon_constant_zero", "return_indicator"]


def order_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Row metrics of every current order line, zero-defaulted inputs."""
    return order_kpis_frame(_zone(spark, base)).select(*ORDER_GRAIN, *ORDER_KPI_COLUMNS)


def order_kpis_null_variants(spark: SparkSession, base: str) -> DataFrame:
    """The metrics whose NULL handling differs between fact variants."""
    return order_kpis_frame(_zone(spark, base)).select(*ORDER_GRAIN, *NULL_VARIANT_COLUMNS)


def gmroi_query(spark: SparkSession, base: str) -> DataFrame:
    """Gross margin return on inventory per current order line.

    Only the latest inventory and the product master take part, so only those
    two dimensions are joined.
    """
    zone = _zone(spark, base)
    cur = current_versions(zone.order_lines, CURRENT_VERSION_COLUMNS)
    inv = inventory_latest(zone.inventory).select(
        F.col("product_id").alias("_ip"), F.col("supplier_id").alias("_is"), "inventory_units")
    prod = product_latest_by_eol(zone.products).select(F.col("product_id").alias("_pp"), "unit_price")
    j = (cur.join(inv, (F.col("productid") == F.col("_ip")) & (F.col("supplierid") == F.col("_is")), "left")
         .join(prod, F.col("productid") == F.col("_pp"), "left"))
    return j.select(*ORDER_GRAIN, M.gmroi().alias("gmroi"))


def final_dedup(enriched: DataFrame) -> DataFrame:
    """The last guard before a merge: one row per grain after all joins.

    Latest order date, then latest inventory update, then larger final price
    (NULLs last), then latest landing time.
    """
    order = ["order_date", "inventory_update_date", "final_price", "loaded_at"]
    return latest_by_key(enriched, _grain_of(enriched), [F.col(c).desc_nulls_last() for c in order], order)


def fact_final_dedup(spark: SparkSession, base: str) -> DataFrame:
    """The final guard over every landed line joined to its dimensions.

    Of the dimensions only the latest inventory update takes part in the
    guard's order; the product, supplier and customer joins hold one row per
    key and cannot change which row wins or the columns shown, so they are
    left out of this plan.
    """
    zone = _zone(spark, base)
    every_line = parse_order_dates(zone.order_lines.select(
        *ORDER_GRAIN, "order_date", "final_price", "loaded_at"))
    inv = inventory_latest(zone.inventory).select(
        F.col("product_id").alias("_p"), F.col("supplier_id").alias("_s"), "inventory_update_date")
    joined = every_line.join(inv, (F.col("productid") == F.col("_p")) & (F.col("supplierid") == F.col("_s")),
                             "left").drop("_p", "_s")
    return final_dedup(joined).select(*ORDER_GRAIN, "order_date", "final_price", "loaded_at")
