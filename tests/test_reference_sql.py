"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import pytest

from strata.plans import business, ingest, quality, refresh, reports, schema, staging, stock, timeline, transform
from strata.plans.oracle import oracle_queries
from tests.conftest import assert_same_rows, duck

QUERIES = {
    "drift_impact": schema.drift_impact,
    "stock_allocation": stock.stock_allocation,
    "stock_reconciliation": stock.stock_reconciliation,
    "parse_order_dates": transform.parse_order_dates_query,
    "order_latest_version": transform.order_latest_version,
    "order_latest_two_keys": transform.order_latest_two_keys,
    "inventory_latest": transform.inventory_latest_query,
    "product_latest_by_eol": transform.product_latest_by_eol_query,
    "supplier_dedup": transform.supplier_dedup_query,
    "customer_dedup": transform.customer_dedup_query,
    "orders_enriched": transform.orders_enriched,
    "ship_factor_supplier_cost": transform.ship_factor_supplier_cost_query,
    "ship_factor_fallback": transform.ship_factor_fallback_query,
    "ship_factor_constant": transform.ship_factor_constant_query,
    "order_kpis": transform.order_kpis,
    "order_kpis_null_variants": transform.order_kpis_null_variants,
    "gmroi": transform.gmroi_query,
    "supplier_otif_monthly": reports.supplier_otif_monthly,
    "late_delivery_by_mode": reports.late_delivery_by_mode,
    "customer_segment_sales": reports.customer_segment_sales,
    "inventory_stockout_exposure": reports.inventory_stockout_exposure,
    "eol_order_exposure": reports.eol_order_exposure,
    "late_arrival_report": reports.late_arrival_report,
    "version_churn": reports.version_churn,
    "landed_cost_by_supplier_country": reports.landed_cost_by_supplier_country,
    "top_products_monthly": reports.top_products_monthly,
    "supplier_scorecard": reports.supplier_scorecard,
    "dq_duplicate_keys": quality.dq_duplicate_keys,
    "dq_null_keys": quality.dq_null_keys,
    "dq_exact_duplicates": quality.dq_exact_duplicates,
    "dq_orphan_keys": quality.dq_orphan_keys,
    "dq_date_cast_loss": quality.dq_date_cast_loss,
    "dq_join_fanout": quality.dq_join_fanout,
    "dq_scorecard": quality.dq_scorecard,
    "schema_latest_snapshot": schema.schema_latest_snapshot,
    "schema_drift": schema.schema_drift,
    "drift_summary": schema.drift_summary,
    "missing_tables": schema.missing_tables,
    "column_lifecycle": schema.column_lifecycle,
    "staging_full_refresh": staging.staging_full_refresh,
    "orders_incremental_stage": staging.orders_incremental_stage,
    "incremental_mark_replay": staging.incremental_mark_replay,
    "raw_table_naming": ingest.raw_table_naming,
    "sales_enriched_recent": business.sales_enriched_recent,
    "kpi_sales_by_region": business.kpi_sales_by_region,
    "supplier_product_mode_summary": business.supplier_product_mode_summary,
    "merge_null_mode_key": business.merge_null_mode_key,
    "supplier_product_metrics_avg": business.supplier_product_metrics_avg,
    "supplier_product_metrics_totals": business.supplier_product_metrics_totals,
    "customer_dim_upsert": business.customer_dim_upsert,
    "fact_final_dedup": transform.fact_final_dedup,
    "inventory_ts_iso_first": transform.inventory_ts_iso_first,
    "inventory_ts_dmy_first": transform.inventory_ts_dmy_first,
    "dq_version_ties": quality.dq_version_ties,
    "load_freshness": staging.load_freshness,
    "sales_as_reported": timeline.sales_as_reported,
    "stock_at_order": timeline.stock_at_order,
    "order_quality_gate": staging.order_quality_gate,
    "incremental_layer_refresh": refresh.incremental_layer_refresh,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    import os
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = QUERIES[name](spark, base)
    sql = oracle_queries()[name]
    con = duck(base)
    expected = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert [c.lower() for c in got.columns] == [c.lower() for c in cols], name
    assert_same_rows([tuple(r) for r in got.collect()], expected, name)


def test_every_reference_sql_has_a_query():
    assert set(oracle_queries()) == set(QUERIES)
