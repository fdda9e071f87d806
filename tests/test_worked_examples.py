"""Tests for reports and audits on small inputs with hand-computed expected results."""

from datetime import date
from math import log

import pytest

from crisper.audits import categories, drift, inventory_faults
from crisper.replenishment import orders, shelf, transfers
from crisper.reports import recall
from tests.support import make_raw_folder, receipt, report, sorted_rows


def june_date(day):
    return date(2024, 6, day)


def test_counts_category_spelling_variants(spark, tmp_path):
    spellings = ["dairy", "dairy", "Fruits and Vegetables", "Dairy", "Diary", None]
    lines = [
        report(june_date(1), category=spelling, units_sold=4) for spelling in spellings
    ]
    receipts = [receipt(june_date(1), category=" Seafood", stock=None)]
    folder = make_raw_folder(tmp_path, store_inventory=lines, product_receipts=receipts)
    assert sorted_rows(categories.audit_category_spellings(spark, folder)) == [
        ("inventory", "Fruits and Vegetables", "Fruits & Vegetables", 1, 4),
        ("inventory", "dairy", "Dairy", 2, 8),
        ("sales", " Seafood", "Seafood", 1, 0),
    ]


def test_sale_or_missing_day_ends_idle_stock_episode(spark, tmp_path):
    sales = {1: 0, 2: 0, 3: 0, 4: 1, 5: 0, 6: 0, 8: 0, 9: 0}
    lines = [
        report(
            june_date(day),
            inventory_level=10 - day,
            units_sold=sold,
            units_ordered=day - 2,
        )
        for day, sold in sales.items()
    ]
    result = shelf.idle_stock_episodes(
        spark, make_raw_folder(tmp_path, store_inventory=lines)
    )
    assert sorted_rows(result) == [("S", "P", june_date(1), june_date(3), 3, 7, 1)]


def test_delivery_is_missed_if_stock_is_not_replenished_next_day(spark, tmp_path):
    inventory_by_day = {
        1: (10, 4, 5),
        2: (11, 3, 7),
        3: (8, 1, 0),
        4: (7, 1, 9),
        6: (1, 0, 2),
    }
    lines = [
        report(
            june_date(day),
            inventory_level=level,
            units_sold=sold,
            units_ordered=ordered,
        )
        for day, (level, sold, ordered) in inventory_by_day.items()
    ]
    result = shelf.missed_deliveries(
        spark, make_raw_folder(tmp_path, store_inventory=lines)
    )
    assert sorted_rows(result) == [("S", june_date(1), 2, 1, 12, 7)]


def test_largest_surplus_is_allocated_to_largest_shortage_first(spark, tmp_path):
    # Balances: A +7, B +3, C -5, D -4, and E -9 in another region.
    stores = {
        "A": (10, 2.1),
        "B": (3, -1.0),
        "C": (0, 5.0),
        "D": (1, 4.5),
        "E": (0, 9.0),
    }
    lines = [
        report(
            june_date(1),
            store,
            store_region="South" if store == "E" else "North",
            inventory_level=level,
            units_sold=0,
            demand_forecast=forecast,
        )
        for store, (level, forecast) in stores.items()
    ]
    plan = transfers.store_transfer_plan(
        spark, make_raw_folder(tmp_path, store_inventory=lines)
    )
    result = plan.select("from_store", "to_store", "units")
    assert sorted_rows(result) == [("A", "C", 5), ("A", "D", 2), ("B", "D", 2)]


def test_outlier_must_exceed_five_median_absolute_deviations(spark, tmp_path):
    sales = {"P": [0, 8, 9, 10, 11, 12, 21], "steady": [5, 5, 5, 900]}
    lines = [
        report(june_date(day), product=product, units_sold=sold)
        for product, series in sales.items()
        for day, sold in enumerate(series, 1)
    ]
    result = inventory_faults.demand_outliers(
        spark, make_raw_folder(tmp_path, store_inventory=lines)
    )
    assert sorted_rows(result) == [("S", "P", june_date(7), 21, 10.0, 2.0)]


def test_backtest_plans_from_prior_months_only(spark, tmp_path):
    sales = {"2024-05-01": 6, "2024-05-02": 9, "2024-06-01": 11, "2024-06-02": 3}
    lines = [report(day, units_sold=sold) for day, sold in sales.items()]
    receipts = [
        receipt("2024-05-20", stock=4),
        receipt(june_date(1), stock=1000),
        receipt("?", stock=1000),
    ]
    folder = make_raw_folder(tmp_path, store_inventory=lines, product_receipts=receipts)
    assert sorted_rows(orders.reorder_backtest(spark, folder)) == [
        ("P", june_date(1), 4, 8.0, 2, 3.0, 5.0)
    ]


def test_spoiled_lot_is_traced_over_its_shelf_life(spark, tmp_path):
    inventory_by_day = {1: (9, 1), 2: (9, 2), 3: (None, -5), 4: (9, 4), 5: (9, 50)}
    prices = {"purchase_cents": 1, "sale_cents": 2}
    folder = make_raw_folder(
        tmp_path,
        store_inventory=[
            report(
                june_date(day), product=product, inventory_level=level, units_sold=sold
            )
            for day, (level, sold) in inventory_by_day.items()
            for product in "PQ"
        ],
        product_receipts=[receipt(june_date(2), product) for product in "PQQ"],
        spoilage_labels=[
            {"receipt_line_no": line, "spoiled": int(line < 3)} for line in (1, 2, 3)
        ],
        product_terms=[
            {"product_id": "P", "shelf_life_days": n, **prices} for n in (9, 2, 0)
        ],
    )
    assert sorted_rows(recall.trace_spoiled_lots(spark, folder)) == [
        (1, "S", "P", june_date(2), june_date(2), june_date(3), 2, None),
        (2, "S", "Q", june_date(2), june_date(2), june_date(4), 6, 5),
    ]


def test_drift_compares_week_against_baseline_deciles(spark, tmp_path):
    baseline = [report(june_date(9), price=float(price)) for price in range(1, 11)]
    week = [
        report(june_date(10), price=price) for price in (1.0, 9.5, 99.0, float("inf"))
    ]
    result = drift.monitor_input_drift(
        spark, make_raw_folder(tmp_path, store_inventory=baseline + week)
    )
    # (current week, baseline) row counts per bin, with add-one smoothing.
    bins = [(2, 1), (2, 2), *[(1, 2)] * 8, (3, 2)]
    expected_psi = sum(
        (curr / 15 - base / 21) * log(curr / 15 / (base / 21)) for curr, base in bins
    )
    [row] = sorted_rows(result.filter("column_name = 'price'"))
    assert row == (june_date(10), "price", 4, 10, 1, pytest.approx(expected_psi))
