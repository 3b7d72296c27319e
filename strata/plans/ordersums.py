"""Sums of order lines per supplier and product, from which the business summaries follow.

The row metrics mix values of the line with values of the latest stock, the product and the supplier,
and the latter are the same for all lines of a group.  So lines are summed first, and only one row per
group is joined to the masters.  The sums of a group depend on its own lines alone: when lines change,
only their groups are summed again, while the summaries always follow the masters of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import metrics as M
from strata.plans import transform as T

PAIR = ["supplierid", "productid"]
MODES = ("AIR", "SEA", "ROAD")


def line_sums(lines: DataFrame, keys=PAIR) -> DataFrame:
    """What the summaries need of each group's lines; ``lines`` are current versions with parsed dates."""
    q, mode = F.col("sales_quantity"), F.upper("mode_of_shipping")
    whole = F.coalesce(q, F.lit(0))
    cycle, variance = M.days_between("order_date", "actual_delivery_date"), M.days_between("expected_delivery_date", "actual_delivery_date")
    by_mode = [F.sum(F.when(mode == m, whole).otherwise(0)).alias(f"quantity_{m.lower()}") for m in MODES]
    return lines.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(q).cast("bigint").alias("quantity"), *by_mode,
        F.sum("shipping_cost").alias("shipping"), F.sum(M.otif_flag()).alias("otif"), F.sum(M.flag(M.is_true("return_flag"))).alias("returns"),
        F.sum(M.per_quantity(F.coalesce("shipping_cost", F.lit(0.0)))).alias("last_mile"),
        F.sum(M.per_quantity(F.lit(1))).alias("inverse_quantity"), F.count(M.per_quantity(F.lit(1))).alias("n_quantity"),
        F.sum(cycle).alias("cycle_days"), F.count(cycle).alias("n_cycle"), F.sum(variance).alias("variance_days"), F.count(variance).alias("n_variance"),
        F.sum(F.coalesce("final_price", F.lit(0.0)) * whole.cast("double")).alias("sales"),
        F.sum(whole.cast("double") * M.ship_factor_constant()).alias("carbon_constant"))


def _over(total: str | Column, count: str) -> Column:
    return F.when(F.col(count) > 0, (F.col(total) if isinstance(total, str) else total).cast("double") / F.col(count))


def with_group_metrics(sums: DataFrame, inventory: DataFrame, products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Join the masters to sums per group and add the metrics of all summaries.

    Averages leave out lines without a value, as averages of the row metrics would.
    """
    zero, quantity = F.lit(0.0), F.coalesce("quantity", F.lit(0)).cast("double")
    price, units = F.col("unit_price"), F.col("inventory_units")
    of_group = F.coalesce("unit_price", zero) + F.coalesce("inventory_service_costs", zero) + F.coalesce("storage_cost", zero)
    by_mode = [F.col(f"quantity_{m.lower()}").cast("double") for m in MODES]
    other = quantity - sum(by_mode[1:], by_mode[0])
    carbon = other * M.ship_factor_fallback(F.lit(""))
    for m, q in zip(MODES, by_mode, strict=True):
        carbon += q * M.ship_factor_fallback(F.lit(m))
    in_stock = price.isNotNull() & units.isNotNull() & (price != 0) & (units != 0)
    return T.enrich(sums, inventory, products, suppliers, None).withColumns({
        "landed_cost": of_group + _over(F.coalesce("shipping", zero), "n_lines"),
        "otif_rate": _over("otif", "n_lines"),
        "last_mile_efficiency": _over("last_mile", "n_quantity"),
        "stockout_risk": _over(F.coalesce("no_of_days_out_of_stock", F.lit(0)) * F.col("inverse_quantity"), "n_quantity"),
        "stockout_risk_total": F.col("no_of_days_out_of_stock") * F.col("inverse_quantity"),
        "cycle": _over("cycle_days", "n_cycle"),
        "variance": _over("variance_days", "n_variance"),
        "carbon_fallback": _over(carbon, "n_lines"),
        "gmroi": F.when(in_stock, (F.col("sales") - price * quantity) / (price.cast("double") * units.cast("double")) / F.col("n_lines"))})
