"""Tests for job side effects on stores: reruns, restarts, strict modes and the CLI."""

import json

import pytest

from crisper import cli
from crisper.audits import inventory_faults, raw_inputs
from crisper.inputs import Inputs
from crisper.operators.quality import DataQualityError
from crisper.plans import (
    daily,
    handover,
    incremental,
    lake,
    preprocess,
    star_schema,
    upserts,
)
from crisper.sources.bundles import read_bundle_section, read_bundle_status
from crisper.sources.csv_files import read_text_columns
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import Store
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    data_file_mtimes,
    sorted_rows,
    run_statement,
)


@pytest.fixture(scope="module")
def processed(spark, odd_folder, tmp_path_factory):
    folder = ProcessedFolder(spark, str(tmp_path_factory.mktemp("processed")))
    preprocess.write_everything(Inputs(spark, odd_folder), folder)
    return folder


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_undated_perishable_lines_are_quarantined(spark, odd_folder, processed):
    undated_df = read_text_columns(
        spark, processed.location(preprocess.UNDATED_INVENTORY)
    )
    lines = run_statement("inventory_lines", odd_folder)
    assert {int(row.line_no) for row in undated_df.collect()} == {
        line["line_no"] for line in lines if line["perishable"] and not line["day"]
    }


@pytest.mark.parametrize(
    "job", [preprocess.preprocess_weather, preprocess.preprocess_inventory_chunks]
)
def test_strict_preprocessing_rejects_unparseable_dates(
    spark, odd_folder, tmp_path, job
):
    with pytest.raises(DataQualityError, match="unreadable"):
        job(spark, odd_folder, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())


def test_lake_keeps_existing_data_when_source_is_missing(
    spark, processed, store, tmp_path
):
    lake.batch_ingest_to_lake(spark, processed.path, store.root)
    for dataset in lake.BATCH_DATASETS:
        assert_tables_equal(store.read(dataset), processed.read(dataset))

    (tmp_path / "sales_perishables.csv").write_text("Product_ID,Category\nP1,Dairy\n")
    assert sorted_rows(lake.batch_ingest_to_lake(spark, str(tmp_path), store.root)) == [
        ("promotions_weekly", "skipped", processed.read("promotions_weekly").count()),
        ("sales_perishables", "published", 1),
        (
            "weather_daily_clean",
            "skipped",
            processed.read("weather_daily_clean").count(),
        ),
    ]


def test_transform_writes_both_dimensions(spark, odd_folder, processed, store):
    star_schema.transform_processed(spark, processed.path, store.root)
    assert_matches_sql(
        store.read(star_schema.PRODUCTS), "product_dimension", odd_folder
    )
    assert_matches_sql(store.read(star_schema.DATES), "date_dimension", odd_folder)


def test_transform_accepts_single_files_with_source_headers(spark, tmp_path):
    (tmp_path / "sales_perishables.csv").write_text(
        "Product_ID,Catagory,Stock Quantity,Date_Received\nP1,Dairy,4.0,8/6/2024\n"
    )
    (tmp_path / "inventory_chunk_0_2024-08-06.csv").write_text(
        "Product ID,Units Sold\nP1,7\n"
    )
    facts = star_schema.transform_processed(spark, str(tmp_path))
    assert sorted_rows(facts.drop("date_received")) == [("P1", "Dairy", 4, 7, "High")]

    (tmp_path / "weather_daily_clean.csv").write_text(
        "date,meantemp,humidity\n2024-08-06,21,71\n"
    )
    facts = star_schema.transform_processed(spark, str(tmp_path))
    assert sorted_rows(facts.drop("date_received")) == [
        ("P1", "Dairy", 4, 7, 21.0, 71.0, "Medium")
    ]


def test_empty_fact_table_clears_stale_alerts(spark, odd_folder, store):
    assert not star_schema.refresh_low_stock_alerts(
        spark, odd_folder, store.root
    ).isEmpty()
    store.write(
        star_schema.FACTS,
        spark.createDataFrame([], store.read(star_schema.FACTS).schema),
    )
    assert star_schema.store_alerts(store).isEmpty()


def test_unreadable_fact_table_fails_quality_checks(store, tmp_path):
    assert not any(
        row.passed for row in star_schema.store_quality_report(store).collect()
    )
    (folder := tmp_path / "store" / star_schema.FACTS).mkdir()
    # Simulate a corrupt Parquet file.
    (folder / "part-0.parquet").write_text("no Parquet at all")
    with pytest.raises(DataQualityError, match="suite"):
        star_schema.store_quality_report(store, strict=True)
    assert store.read(star_schema.QUALITY_REPORT).count() == 3


def test_strict_raw_validation_reports_missing_columns(spark, tmp_path, store):
    for table in (
        "product_receipts",
        "store_inventory",
        "weather_history",
        "weather_recent",
    ):
        (tmp_path / f"{table}.csv").write_text("line_no,other\n")
    (tmp_path / "promo_customers.csv").write_text("resp,card_tenure\n")
    with pytest.raises(DataQualityError, match="promo_customers.avg_bal_exists"):
        raw_inputs.validate_raw_inputs(spark, str(tmp_path), store.root, strict=True)
    report = store.read(raw_inputs.RAW_QUALITY)
    assert {row.dataset for row in report.filter("passed").collect()} == {"promotions"}


def test_quarantine_split_preserves_all_input_rows(spark, odd_folder, store):
    inventory_faults.quarantine_inventory_rows(spark, odd_folder, store.root)
    clean_df = store.read(inventory_faults.CLEAN_INVENTORY)
    union_df = clean_df.unionByName(
        store.read(inventory_faults.QUARANTINE).drop("reasons")
    )
    raw_df = Inputs(spark, odd_folder).raw("store_inventory")
    assert union_df.count() == raw_df.count() and union_df.exceptAll(raw_df).isEmpty()


def test_exported_bundle_round_trips_when_store_write_fails(
    spark, odd_folder, processed, tmp_path
):
    bundle_dir = str(tmp_path / "bundle")
    invalid_store_dir = tmp_path / "file"
    invalid_store_dir.write_text("")
    options = ["--bundle-dir", bundle_dir, "--store-dir", str(invalid_store_dir)]
    assert cli.main(["export_processed", processed.path, *options]) == 0
    assert read_bundle_status(spark, bundle_dir) == "ok"
    for section, statement in {
        "fact": "facts",
        "dim_products": "product_dimension",
    }.items():
        assert_matches_sql(
            read_bundle_section(spark, bundle_dir, section), statement, odd_folder
        )

    assert (
        cli.main(["export_processed", str(tmp_path), "--bundle-dir", bundle_dir]) == 0
    )
    assert read_bundle_status(spark, bundle_dir) == "fallback"
    assert read_bundle_section(spark, bundle_dir, "fact").isEmpty()


def test_cli_returns_expected_exit_codes(spark, odd_folder, tmp_path):
    assert cli.main(["export_result_bundle", str(tmp_path / "absent")]) == 2
    assert cli.main(["preprocess_weather", odd_folder, "--strict"]) == 1
    output = str(tmp_path / "output")
    assert (
        cli.main(
            ["dashboard_inventory_facts", odd_folder, "--levels", "--output", output]
        )
        == 0
    )
    assert spark.read.parquet(output).isEmpty()


def test_load_bundles_reports_row_counts_and_unusable_bundles(spark, odd_folder, store):
    row_counts = handover.load_bundles(
        store, Inputs(spark, odd_folder).raw("handover_bundles")
    )
    assert row_counts == {table: store.read(table).count() for table in row_counts}
    assert (
        row_counts[handover.UNUSABLE_BUNDLES] == 6
        and row_counts[star_schema.PRODUCTS] == 21
    )


def test_loads_bundle_files_and_writes_nothing_when_none_exist(spark, tmp_path, store):
    assert handover.load_result_bundles(spark, str(tmp_path), store.root).isEmpty()
    assert not list(tmp_path.iterdir())
    fact = {"Product_ID": "P1", "Units Sold": 12.0, "meantemp": float("nan")}
    bundle = {"fact": ["{oops}", json.dumps(fact), fact]}
    (tmp_path / "result.json").write_text(json.dumps(bundle, indent=2))
    facts = handover.load_result_bundles(spark, str(tmp_path), store.root)
    assert sorted_rows(facts.select("product_id", "units_sold", "weather_temp")) == [
        ("P1", 12, None)
    ]


def test_daily_run_resumes_after_interruption_in_each_stage(
    spark, odd_folder, store, stop_once
):
    stages = [
        *(
            "write_everything",
            "land_batch_datasets",
            "publish_chunks",
            "ingest_chunk_events",
        ),
        *(
            "store_star_schema",
            "store_reorders",
            "store_alerts",
            "store_quality_report",
        ),
    ]
    for stage in stages:
        stop_once(daily, stage)
    failed_attempts = 0
    while not store.has("_runs/1/run.done"):
        try:
            result = daily.daily_full_run(spark, odd_folder, store.root)
        except InterruptedError:
            failed_attempts += 1
    # Concurrent stages fail in the same attempt: one group of two, then a final group of three.
    assert failed_attempts == len(stages) - 3
    assert all(getattr(daily, stage).__name__ == stage for stage in stages)
    assert_matches_sql(result, "daily_run_totals", odd_folder)
    next_run = daily.daily_full_run(spark, odd_folder, store.root)
    assert_matches_sql(next_run, "daily_run_totals", odd_folder)


def test_stage_fails_if_upstream_dependency_has_not_run(store):
    with pytest.raises(RuntimeError, match="transform"):
        daily.RunLog(store, "inputs").run("alerts", pytest.fail, needs="transform")


def test_corrections_upsert_can_be_retried_after_interruption(
    spark, odd_folder, store, stop_once
):
    stop_once(Store, "_overwrite_partitions")
    with pytest.raises(InterruptedError):
        upserts.upsert_inventory_corrections(spark, odd_folder, store.root)
    unchanged_partition = f"{store.path(upserts.DAILY_INVENTORY)}/day=2024-01-25"
    mtimes_before = data_file_mtimes(unchanged_partition)
    merged_df = upserts.upsert_inventory_corrections(spark, odd_folder, store.root)
    assert_matches_sql(merged_df, "corrected_inventory", odd_folder)
    assert data_file_mtimes(unchanged_partition) == mtimes_before


def test_product_upsert_ignores_stale_and_replayed_receipts(spark, odd_folder, store):
    receipts = Inputs(spark, odd_folder).receipts
    newer_df = receipts.filter("date_received > '2024-02-15'")
    products = upserts.upsert_products(
        store, [newer_df, receipts.exceptAll(newer_df), receipts]
    )
    assert_matches_sql(products, "current_products", odd_folder)


def test_resumed_incremental_load_matches_full_rebuild(
    spark, odd_folder, store, stop_once
):
    def is_recent_facts_load(_store, table, _df, load_id, *_args):
        return (table, load_id) == (star_schema.FACTS, 2)

    stop_once(Store, "append_once", is_recent_facts_load)
    with pytest.raises(InterruptedError):
        incremental.incremental_fact_refresh(spark, odd_folder, store.root)
    with pytest.raises(RuntimeError, match="recent was stopped"):
        incremental.load_increment(spark, odd_folder, store.root)
    for _ in range(2):
        reorder_changes = incremental.incremental_fact_refresh(
            spark, odd_folder, store.root
        )
    assert_matches_sql(reorder_changes, "reorder_movements", odd_folder)
    assert_matches_sql(store.read(star_schema.FACTS), "facts", odd_folder)

    incremental.load_increment(spark, odd_folder, store.root)
    assert store.read(star_schema.FACTS).count() == 4 * len(
        run_statement("facts", odd_folder)
    )


def test_restatement_matches_rebuild_and_skips_other_months(
    spark, odd_folder, store, stop_once
):
    stop_once(Store, "stage")
    with pytest.raises(InterruptedError):
        incremental.relabel_late_weather(spark, odd_folder, store.root)
    facts_dir = store.path(star_schema.FACTS)
    jan_mtimes = {
        path: mtime
        for path, mtime in data_file_mtimes(facts_dir).items()
        if "=202401" in path
    }
    incremental.relabel_late_weather(spark, odd_folder, store.root)
    assert_matches_sql(store.read(star_schema.FACTS), "facts", odd_folder)
    assert_matches_sql(store.read(star_schema.ALERTS), "low_stock_alerts", odd_folder)
    assert jan_mtimes and jan_mtimes.items() <= data_file_mtimes(facts_dir).items()
