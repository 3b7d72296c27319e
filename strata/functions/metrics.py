"""Row-level supply-chain metrics.

Every ratio guards its denominator: a ratio over the sales quantity is NULL
when the quantity is NULL or zero.  Variants differ only in how NULL inputs are
treated, and are kept apart because their results differ.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(name) -> Column:
    return F.col(name) if isinstance(name, str) else name


def per_quantity(numerator: Column, quantity="sales_quantity") -> Column:
    """numerator / quantity, NULL when the quantity is NULL or zero."""
    q = _c(quantity)
    return F.when(q.isNotNull() & (q != 0), numerator.cast("double") / q.cast("double"))


def is_true(c) -> Column:
    """``x IS TRUE``: never NULL."""
    return F.coalesce(_c(c), F.lit(False))


def flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def otif_flag(on_time="on_time_delivery", accurate="accurate_order") -> Column:
    """1 when the line was delivered on time and in full (both TRUE), else 0."""
    return flag(is_true(on_time) & is_true(accurate))


def landed_cost_per_unit(unit_price="unit_price", shipping_cost="shipping_cost",
                         service_costs="inventory_service_costs", storage_cost="storage_cost") -> Column:
    """Unit price plus shipping, inventory service and storage cost, NULL counted as 0."""
    zero = F.lit(0.0)
    return (F.coalesce(_c(unit_price), zero) + F.coalesce(_c(shipping_cost), zero)
            + F.coalesce(_c(service_costs), zero) + F.coalesce(_c(storage_cost), zero)).cast("double")


def days_between(start, end) -> Column:
    """Days from ``start`` to ``end``; NULL when either is NULL."""
    return F.datediff(_c(end), _c(start)).cast("int")


def gmroi(final_price="final_price", unit_price="unit_price", quantity="sales_quantity",
          inventory_units="inventory_units") -> Column:
    """Gross margin return on inventory: margin times quantity over stock value.

    NULL unless unit price and inventory units are both non-NULL and non-zero.
    """
    u, n = _c(unit_price), _c(inventory_units)
    margin = (F.coalesce(_c(final_price), F.lit(0.0)) - F.coalesce(u, F.lit(0.0))) \
        * F.coalesce(_c(quantity), F.lit(0)).cast("double")
    ok = u.isNotNull() & n.isNotNull() & (u != 0) & (n != 0)
    return F.when(ok, margin / (u.cast("double") * n.cast("double")))


# Shipping factor, first variant: the supplier's transport cost of the line's
# mode (AIR, SEA or ROAD after upper-casing, no trimming), else 0.
def ship_factor_supplier_cost(mode="mode_of_shipping", road="road_transport_cost",
                              sea="sea_transport_cost", air="air_transport_cost") -> Column:
    m = F.upper(_c(mode))
    zero = F.lit(0.0)
    return (F.when(m == "AIR", F.coalesce(_c(air), zero))
            .when(m == "SEA", F.coalesce(_c(sea), zero))
            .when(m == "ROAD", F.coalesce(_c(road), zero))
            .otherwise(zero)).cast("double")


# Shipping factor, second variant: the mode's own cost (0 when NULL) for AIR,
# SEA and ROAD; any other mode falls back to the first known of road, sea, air.
def ship_factor_fallback(mode="mode_of_shipping", road="road_transport_cost",
                         sea="sea_transport_cost", air="air_transport_cost") -> Column:
    m = F.upper(_c(mode))
    zero = F.lit(0.0)
    return (F.when(m == "AIR", F.coalesce(_c(air), zero))
            .when(m == "SEA", F.coalesce(_c(sea), zero))
            .when(m == "ROAD", F.coalesce(_c(road), zero))
            .otherwise(F.coalesce(_c(road), _c(sea), _c(air), zero))).cast("double")


# Shipping factor, third variant: fixed emission weights per transport mode and
# its synonyms, on the upper-cased untrimmed mode.  NULL mode weighs 1.
EMISSION_WEIGHTS = {
    "AIR": 5.0, "AIR FREIGHT": 5.0,
    "SEA": 2.0, "SEA FREIGHT": 2.0, "OCEAN": 2.0,
    "ROAD": 1.5, "GROUND": 1.5, "TRUCK": 1.5,
    "RAIL": 1.2,
}
DEFAULT_EMISSION_WEIGHT = 1.0


def ship_factor_constant(mode="mode_of_shipping") -> Column:
    m = F.upper(_c(mode))
    expr = None
    for name, weight in EMISSION_WEIGHTS.items():
        expr = (F.when(m == name, F.lit(weight)) if expr is None
                else expr.when(m == name, F.lit(weight)))
    return expr.otherwise(F.lit(DEFAULT_EMISSION_WEIGHT)).cast("double")


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as double, NULL when the denominator is NULL or 0."""
    d = _c(denominator)
    return F.when(d.isNotNull() & (d != 0), _c(numerator).cast("double") / d.cast("double"))
