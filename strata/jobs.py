"""Named jobs of the library, for running from the command line."""

from __future__ import annotations

from strata.plans import business, facts, ingest, landing, pipeline, quality, refresh, reports, schema, staging, timeline, transform

JOBS = {
    "parse_order_dates": transform.parse_order_dates_query,
    "order_latest_version": transform.order_latest_version,
    "order_latest_two_keys": transform.order_latest_two_keys,
    "inventory_latest": transform.inventory_latest_query,
    "product_latest_by_eol": transform.product_latest_by_eol_query,
    "supplier_dedup": transform.supplier_dedup_query,
    "customer_dedup": transform.customer_dedup_query,
    "orders_enriched": transform.orders_enriched,
    "order_kpis": transform.order_kpis,
    "order_inventory_fact": facts.order_inventory_fact,
    "order_supply_metrics_fallback": facts.order_supply_metrics_fallback,
    "order_supply_metrics_constant": facts.order_supply_metrics_constant,
    "supplier_product_mode_summary": business.supplier_product_mode_summary,
    "supplier_product_metrics_avg": business.supplier_product_metrics_avg,
    "supplier_product_metrics_totals": business.supplier_product_metrics_totals,
    "kpi_sales_by_region": business.kpi_sales_by_region,
    "customer_dim_upsert": business.customer_dim_upsert,
    "supplier_scorecard": reports.supplier_scorecard,
    "supplier_otif_monthly": reports.supplier_otif_monthly,
    "late_delivery_by_mode": reports.late_delivery_by_mode,
    "top_products_monthly": reports.top_products_monthly,
    "staging_full_refresh": staging.staging_full_refresh,
    "order_quality_gate": staging.order_quality_gate,
    "incremental_layer_refresh": refresh.incremental_layer_refresh,
    "sales_as_reported": timeline.sales_as_reported,
    "stock_at_order": timeline.stock_at_order,
    "live_schema_drift": schema.live_schema_drift,
    "orders_incremental_stage": staging.orders_incremental_stage,
    "load_freshness": staging.load_freshness,
    "layer_run_report": pipeline.layer_run_report,
    "dq_scorecard": quality.dq_scorecard,
    "dq_duplicate_keys": quality.dq_duplicate_keys,
    "dq_version_ties": quality.dq_version_ties,
    "schema_drift": schema.schema_drift,
    "schema_latest_snapshot": schema.schema_latest_snapshot,
    "column_lifecycle": schema.column_lifecycle,
    "csv_header_check": ingest.csv_header_check,
    "csv_type_inference": ingest.csv_type_inference,
    "csv_landing_plan": landing.csv_landing_plan,
    "csv_raw_tables": landing.csv_raw_tables,
    "csv_raw_ingest": landing.csv_raw_ingest,
    "json_records_extract": ingest.json_records_extract,
    "api_raw_ingest": landing.api_raw_ingest,
}
