"""Integration tests for the pipeline from external folders through bundles to the dashboard."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from crisper.inputs import Inputs
from crisper.operators.quality import DataQualityError
from crisper.plans import (
    daily,
    foreign_folder,
    handover,
    incremental,
    preprocess,
    star_schema,
)
from crisper.reports import stored_dashboard
from crisper.sources import files
from crisper.sources.store import Store
from crisper.streaming import chunks
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_raw_folder,
    receipt,
    report,
    sorted_rows,
    write_table,
)

STAR_SCHEMA_STATEMENTS = {
    star_schema.FACTS: "facts",
    star_schema.PRODUCTS: "product_dimension",
    star_schema.DATES: "date_dimension",
    star_schema.REORDERS: "reorders",
    star_schema.ALERTS: "low_stock_alerts",
}
EXTERNAL_FILES = {
    "sales.csv": "Product_ID,Catagory,Stock Quantity,Date_Received\nP,Dairy,4,8/6/2024\nP,Toys,1,",
    "notes.csv": "Product_ID,Catagory\nP,Dairy\n",
    "inventory.csv": "",
    "inventory_a.csv": "Date,Product ID,Units Sold\n2024-08-01,P,1\n",
    "inventory_b.csv": "Units_Sold,Product_ID,Date\n20,P,2024-08-02\n300,P,never\n",
    "inventory_c.csv": "Date,Product ID\n2024-08-03,P\n",
    "weather_daily.csv": "date,meantemp,humidity\n2024-08-05,30,90\n2024-08-06,,\n",
}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def foreign(tmp_path):
    (folder := tmp_path / "foreign").mkdir()
    for name, text in EXTERNAL_FILES.items():
        (folder / name).write_text(text)
    return str(folder)


def test_external_files_are_matched_by_pattern_and_cleaned(spark, foreign, store):
    totals = foreign_folder.transform_external_folder(spark, foreign, store.root)
    assert sorted_rows(totals) == [("P", "High", 3, 1, 21)]
    assert sorted_rows(store.read(foreign_folder.INPUT_REPORT)) == [
        ("inventory", 3, 4),
        ("sales", 1, 2),
        ("weather", 1, 2),
    ]
    assert (
        store.read(star_schema.PRODUCTS).count()
        == store.read(star_schema.DATES).count()
        == 1
    )
    cleaned = preprocess.preprocess_weather(spark, foreign)
    assert sorted_rows(cleaned.select("meantemp")) == [(30,), (30,)]


def test_export_round_trips_and_invalid_bundles_are_rejected(
    spark, foreign, store, tmp_path
):
    bundle = tmp_path / "inbox" / "bundle"
    assert sorted_rows(handover.export_processed(spark, foreign, str(bundle))) == [
        ("P", 642, 8, "ok")
    ]
    for folder in (bundle, bundle.parent):
        assert handover.load_result_bundles(spark, str(folder)).count() == 8

    (bundle / "fact" / "extra.json").write_text('{"Product_ID": "P"}')
    with pytest.raises(DataQualityError, match="were exported"):
        handover.load_result_bundles(spark, str(bundle), store.root)
    files.write_metadata(spark, f"{bundle}/status.json", {"status": "incomplete"})
    with pytest.raises(DataQualityError, match="incomplete"):
        handover.load_result_bundles(spark, str(bundle), store.root)
    assert not Path(store.root).exists()


def test_incremental_load_matches_full_rebuild_and_updates_dashboard(
    spark, odd_folder, store, tmp_path
):
    tables = {**make_edge_case_tables(), "weather_recent": []}
    for table, split_index in (("product_receipts", 40), ("store_inventory", 300)):
        write_table(
            tmp_path / "new" / f"{table}.parquet", table, tables[table][split_index:]
        )
        tables[table] = tables[table][:split_index]
    daily.daily_full_run(spark, make_raw_folder(tmp_path / "old", **tables), store.root)
    for _ in range(2):
        incremental.load_increment(spark, str(tmp_path / "new"), store.root)
    assert not incremental.relabel_late_weather(spark, odd_folder, store.root).isEmpty()
    assert incremental.relabel_late_weather(spark, odd_folder, store.root).isEmpty()
    for table, statement in STAR_SCHEMA_STATEMENTS.items():
        assert_matches_sql(store.read(table).drop("fact_rows"), statement, odd_folder)

    at_risk = stored_dashboard.stored_dashboard_facts(
        spark, store.root, ["Medium", "High"]
    )
    assert_matches_sql(at_risk, "named_facts_at_risk", odd_folder)
    for panel, statement in {
        stored_dashboard.stored_dashboard_kpis: "kpis_by_selection",
        stored_dashboard.stored_dashboard_reorders: "named_reorders",
        stored_dashboard.stored_dashboard_reorder_preview: "reorder_preview",
        stored_dashboard.stored_dashboard_alerts: "named_alerts",
    }.items():
        assert_matches_sql(panel(spark, store.root), statement, odd_folder)


def test_empty_store_returns_empty_panels(spark, store):
    assert stored_dashboard.stored_dashboard_summary(spark, store.root).isEmpty()
    assert stored_dashboard.stored_dashboard_reorder_preview(
        spark, store.root
    ).isEmpty()
    kpis = stored_dashboard.stored_dashboard_kpis(spark, store.root, ["High"])
    assert sorted_rows(kpis) == [("High", 0, None, 0)]


def test_folders_with_same_basename_are_distinct_increments(spark, store, tmp_path):
    tables = {
        "product_receipts": [receipt("6/1/2024")],
        "store_inventory": [report("6/1/2024")],
    }
    for folder in ("d1", "d2", "d1"):
        raw_dir = make_raw_folder(tmp_path / folder / "raw", **tables)
        incremental.load_increment(spark, raw_dir, store.root)
    assert store.read(star_schema.FACTS).count() == 4


def test_rejected_increment_leaves_store_unchanged(spark, odd_folder, store):
    store.write(star_schema.FACTS, Inputs(spark, odd_folder).lots)
    paths_before = sorted(Path(store.root).rglob("*"))
    with pytest.raises(ValueError, match="not in the store"):
        incremental.load_increment(spark, odd_folder, store.root)
    assert sorted(Path(store.root).rglob("*")) == paths_before


def test_interrupted_run_restarts_on_changed_input_and_preserves_large_chunks(
    spark, store, tmp_path, stop_once
):
    stop_once(daily, "ingest_chunk_events")
    with pytest.raises(InterruptedError):
        daily.daily_full_run(spark, make_raw_folder(tmp_path / "raw"), store.root)
    records = [
        report("2024-06-01", weather_condition="x" * 21_000_000),
        report("2024-06-02"),
    ]
    raw_dir = make_raw_folder(tmp_path / "raw", store_inventory=records)
    daily.daily_full_run(spark, raw_dir, store.root)
    lengths_df = store.read(daily.INVENTORY).selectExpr("length(weather_condition)")
    assert sorted_rows(lengths_df) == [(None,), (21_000_000,)]


def test_daily_run_fails_when_inventory_rows_are_dropped(spark, tmp_path, monkeypatch):
    decode = chunks.decode_chunk_events
    monkeypatch.setattr(
        chunks, "decode_chunk_events", lambda events: decode(events).limit(1)
    )
    with pytest.raises(DataQualityError, match="2 inventory rows"):
        daily.daily_full_run(
            spark, make_raw_folder(tmp_path, store_inventory=[report("6/1/2024")] * 2)
        )


def test_cluster_error_is_not_reported_as_data_quality_failure(
    spark, store, monkeypatch
):
    monkeypatch.setattr(
        Store, "read", lambda *_: spark._jvm.java.lang.Class.forName("lost")
    )
    with pytest.raises(Py4JJavaError):
        star_schema.store_quality_report(store)
    assert not store.has(star_schema.QUALITY_REPORT)
