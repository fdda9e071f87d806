"""Compare each job expressible in SQL with its reference query run in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from crisper.audits import (
    categories,
    coverage,
    drift,
    headers,
    inventory_faults,
    raw_inputs,
    repairs,
)
from crisper.models import pricing
from crisper.plans import daily, handover, incremental, preprocess, star_schema, upserts
from crisper.replenishment import orders, shelf, transfers
from crisper.reports import dashboard, demand, recall, risk, sales, stored_dashboard
from crisper.streaming import chunks, ingest, live_figures, live_tables, monitors
from tests.support import (
    assert_matches_sql,
    parametrize_jobs,
    make_raw_folder,
    sample_folder,
)

STATEMENTS = {
    daily.daily_full_run: "daily_run_totals",
    daily.daily_ingestion_run: "feed_reorders",
    handover.export_result_bundle: "bundle_totals",
    handover.load_result_bundles: "bundle_facts",
    handover.bundle_to_alerts_run: "closing_summary",
    handover.handover_round_trip_run: "star_rows_with_copies",
    incremental.incremental_fact_refresh: "reorder_movements",
    incremental.relabel_late_weather: "moved_risk_labels",
    preprocess.combine_weather_files: "combined_weather",
    preprocess.preprocess_sales: "perishable_sales",
    preprocess.preprocess_inventory_chunks: "inventory_chunks",
    preprocess.preprocess_weather: "clean_weather",
    preprocess.preprocess_promotions_weekly: "weekly_promotions",
    preprocess.preprocess_all_inputs: "processed_row_counts",
    preprocess.scan_chunk_folder: "chunk_rows",
    star_schema.build_star_schema: "facts",
    star_schema.optimize_reorders: "reorders",
    star_schema.refresh_low_stock_alerts: "low_stock_alerts",
    star_schema.validate_fact_quality: "fact_quality",
    star_schema.append_star_schema_run: "sizes_after_reruns",
    star_schema.dim_products: "product_dimension",
    star_schema.dim_dates: "date_dimension",
    star_schema.star_schema_without_weather: "facts_without_weather",
    star_schema.star_schema_by_rank: "facts_by_rank",
    star_schema.join_by_position: "rows_side_by_side",
    star_schema.export_blank_filled: "facts_as_text",
    upserts.upsert_inventory_corrections: "corrected_inventory",
    upserts.upsert_product_dimension: "current_products",
    upserts.product_attribute_history: "attribute_versions",
    upserts.merge_promo_targets: "customers_with_targets",
    chunks.stream_publish_chunks: "published_days",
    ingest.stream_ingest_inventory: "feed_rows",
    ingest.stream_dead_letters: "dead_letters",
    live_figures.stream_low_stock_alerts: "live_alerts",
    live_figures.stream_dashboard_kpis: "live_kpis",
    live_figures.stream_rolling_sales: "rolling_sales",
    live_tables.stream_replace_resent_chunks: "current_files",
    live_tables.stream_latest_stock: "latest_stock",
    monitors.stream_late_chunks: "late_reports",
    monitors.stream_silent_stores: "store_silences",
    dashboard.dashboard_facts_at_risk: "named_facts_at_risk",
    dashboard.dashboard_kpis: "kpis_by_selection",
    dashboard.dashboard_reorders: "named_reorders",
    dashboard.dashboard_reorder_preview: "reorder_preview",
    dashboard.dashboard_alerts: "named_alerts",
    stored_dashboard.stored_dashboard_run: "stored_panels",
    recall.trace_spoiled_lots: "spoiled_lot_exposures",
    demand.forecast_accuracy: "forecast_errors",
    demand.promotion_uplift: "uplift_over_ordinary_days",
    demand.weather_demand_correlation: "correlation_with_weather",
    risk.stock_value_at_risk: "value_by_risk",
    risk.facts_asof_receipt: "rows_with_latest_receipt",
    risk.risk_threshold_sweep: "alerts_by_threshold",
    risk.risk_spell_exposure: "exposure_by_spell",
    risk.stock_loss_by_risk: "losses_by_risk",
    sales.sales_rollup: "totals_with_subtotals",
    sales.top_products_by_region: "weekly_best_sellers",
    sales.product_abc_classes: "abc_classes",
    categories.audit_category_spellings: "misspelled_categories",
    coverage.product_join_audit: "join_sizes",
    coverage.weather_coverage_audit: "weather_coverage",
    coverage.reconcile_feed_with_batch: "feed_against_batch",
    drift.monitor_input_drift: "weekly_drift",
    headers.normalize_chunk_headers: "header_layouts",
    inventory_faults.quarantine_inventory_rows: "faulty_lines",
    inventory_faults.inventory_reporting_gaps: "reporting_gaps",
    inventory_faults.demand_outliers: "outlying_sales",
    raw_inputs.validate_raw_inputs: "raw_quality",
    raw_inputs.audit_date_formats: "date_forms",
    repairs.inventory_row_index: "row_index",
    repairs.forward_fill_series: "filled_series",
    repairs.forward_fill_file_dates: "filled_file_dates",
    orders.store_reorder_plan: "listing_reorders",
    orders.reorder_backtest: "monthly_backtest",
    shelf.days_of_cover: "cover_by_day",
    shelf.stockout_episodes: "sold_out_runs",
    shelf.idle_stock_episodes: "idle_runs",
    shelf.missed_deliveries: "delivery_reliability",
    transfers.store_transfer_plan: "store_transfers",
    pricing.fit_price_elasticity: "price_elasticities",
}


@pytest.fixture(scope="module")
def odd_results(spark, odd_folder, request):
    """Return a future per selected job. Jobs run concurrently as each leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    jobs = [test.callspec.params["job"] for test in tests]

    def run_job(job):
        return job(spark, odd_folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@parametrize_jobs(
    preprocess.preprocess_weather,
    star_schema.export_blank_filled,
    star_schema.star_schema_by_rank,
    upserts.merge_promo_targets,
    dashboard.dashboard_facts_at_risk,
    dashboard.dashboard_reorders,
    risk.facts_asof_receipt,
    sales.product_abc_classes,
    inventory_faults.quarantine_inventory_rows,
    inventory_faults.inventory_reporting_gaps,
    inventory_faults.demand_outliers,
    repairs.inventory_row_index,
    repairs.forward_fill_series,
    repairs.forward_fill_file_dates,
    transfers.store_transfer_plan,
    recall.trace_spoiled_lots,
    drift.monitor_input_drift,
)
def test_matches_sql_with_hot_keys_split(spark, odd_folder, as_if_large, job):
    assert_matches_sql(job(spark, odd_folder), STATEMENTS[job], odd_folder)


@parametrize_jobs(
    star_schema.optimize_reorders,
    handover.bundle_to_alerts_run,
    ingest.stream_ingest_inventory,
    dashboard.dashboard_kpis,
    sales.sales_rollup,
)
def test_matches_sql_on_sample_tables(spark, job):
    folder = sample_folder("sf0.001")
    assert_matches_sql(job(spark, folder), STATEMENTS[job], folder)


@parametrize_jobs(
    daily.daily_full_run,
    handover.bundle_to_alerts_run,
    live_figures.stream_dashboard_kpis,
    dashboard.dashboard_kpis,
    risk.risk_threshold_sweep,
    raw_inputs.validate_raw_inputs,
    handover.handover_round_trip_run,
    stored_dashboard.stored_dashboard_run,
    incremental.relabel_late_weather,
    recall.trace_spoiled_lots,
    drift.monitor_input_drift,
)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    folder = make_raw_folder(tmp_path)
    assert_matches_sql(job(spark, folder), STATEMENTS[job], folder)
