import datetime as dt

from pyspark.sql import functions as F

from strata.functions import metrics as M


def _one(spark, exprs, **row):
    cols = ", ".join(f"{k} {t}" for k, (t, _) in row.items())
    df = spark.createDataFrame([tuple(v for _, v in row.values())], cols)
    return df.select(*[e.alias(f"c{i}") for i, e in enumerate(exprs)]).first()


def test_ratios_guard_zero_and_null_quantities(spark):
    for q in (0, None):
        r = _one(spark, [M.per_quantity(F.lit(5)), M.safe_ratio(F.lit(1), "sales_quantity")],
                 sales_quantity=("bigint", q))
        assert r.c0 is None and r.c1 is None
    r = _one(spark, [M.per_quantity(F.col("n"))], sales_quantity=("bigint", 4), n=("double", None))
    assert r.c0 is None
    r = _one(spark, [M.per_quantity(F.col("n"))], sales_quantity=("bigint", 4), n=("double", 2.0))
    assert r.c0 == 0.5


def test_otif_treats_null_as_not(spark):
    cases = [(True, True, 1), (True, None, 0), (None, None, 0), (False, True, 0)]
    for on_time, accurate, want in cases:
        r = _one(spark, [M.otif_flag()], on_time_delivery=("boolean", on_time), accurate_order=("boolean", accurate))
        assert r.c0 == want


def test_gmroi_needs_price_and_units(spark):
    base = dict(final_price=("double", 12.0), sales_quantity=("bigint", 3))
    assert _one(spark, [M.gmroi()], unit_price=("double", 10.0), inventory_units=("bigint", 2), **base).c0 == 0.3
    for u, n in ((None, 2), (10.0, None), (0.0, 2), (10.0, 0)):
        assert _one(spark, [M.gmroi()], unit_price=("double", u), inventory_units=("bigint", n), **base).c0 is None


def test_shipping_factors(spark):
    costs = dict(road_transport_cost=("double", None), sea_transport_cost=("double", 3.0),
                 air_transport_cost=("double", 7.0))
    expect = {  # mode: (supplier cost, fallback, constant)
        "air": (7.0, 7.0, 5.0), "Road": (0.0, 0.0, 1.5), " Air": (0.0, 3.0, 1.0), "Ocean": (0.0, 3.0, 2.0),
        "TRUCK": (0.0, 3.0, 1.5), "rail": (0.0, 3.0, 1.2), None: (0.0, 3.0, 1.0), "Courier": (0.0, 3.0, 1.0),
    }
    for mode, want in expect.items():
        r = _one(spark, [M.ship_factor_supplier_cost(), M.ship_factor_fallback(), M.ship_factor_constant()],
                 mode_of_shipping=("string", mode), **costs)
        assert (r.c0, r.c1, r.c2) == want, mode


def test_days_between_and_landed_cost(spark):
    r = _one(spark, [M.days_between("a", "b"), M.landed_cost_per_unit()],
             a=("date", dt.date(2024, 1, 31)), b=("date", dt.date(2024, 3, 1)),
             unit_price=("double", None), shipping_cost=("double", 1.5), inventory_service_costs=("double", 2.0),
             storage_cost=("double", None))
    assert r.c0 == 30 and r.c1 == 3.5
