"""Plan shapes the library relies on for scale."""

from strata.plans import quality, reports, schema, transform


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_versions_limit_rows_before_the_shuffle(spark, sf0001):
    plan = _plan(transform.order_latest_version(spark, sf0001))
    assert plan.count("WindowGroupLimit") >= 2  # partial (map side) and final


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(transform.order_kpis(spark, sf0001))
    order_scan = [line for line in plan.splitlines() if "order_lines.parquet" in line or "ReadSchema" in line]
    assert order_scan
    assert "defective_unit" not in plan and "mode_of_order" not in plan


def test_aggregations_combine_map_side(spark, sf0001):
    for df in (reports.supplier_scorecard(spark, sf0001), reports.customer_segment_sales(spark, sf0001),
               quality.dq_exact_duplicates(spark, sf0001)):
        assert "partial_" in _plan(df)


def test_no_cross_products(spark, sf0001):
    for df in (schema.missing_tables(spark, sf0001), quality.dq_scorecard(spark, sf0001),
               transform.orders_enriched(spark, sf0001), reports.inventory_stockout_exposure(spark, sf0001)):
        plan = _plan(df)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(reports.supplier_otif_monthly(spark, sf0001))
    assert "IsNotNull(supplierid)" in plan
