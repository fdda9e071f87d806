"""Tests for replenishment planning jobs against naive reference implementations."""

import random
from collections import Counter, deque
from datetime import date, timedelta
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.models import pricing
from crisper.replenishment import joint_plan, orders, shelf
from crisper.replenishment.allocation import AllocationLimit, allocate
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_tables_equal,
    group_records,
    make_raw_folder,
    receipt,
    report,
    sorted_rows,
    sample_folder,
    run_statement,
)


def test_fifo_expiry_matches_daily_simulation(spark, odd_folder):
    perishable = [
        row for row in run_statement("daily_rows", odd_folder) if row["perishable"]
    ]
    listings = group_records(perishable, "store_id", "product_id")
    expected = sorted(
        (*listing, *_simulate_fifo_aging(rows)) for listing, rows in listings.items()
    )
    assert sorted_rows(shelf.fifo_expiry_waste(spark, odd_folder)) == expected


@pytest.mark.parametrize("products", [1, 60])
def test_order_selection_is_within_budget_maximal_and_near_optimal(
    spark, as_if_large, products
):
    rng = random.Random(products)
    candidates = [
        (f"P{i}", rng.choice([1, 2, 5, 400]), rng.randint(1, 60) / 2, "optimal")
        for i in range(products)
    ]
    ineligible = [("none needed", 0, 5.0, "optimal"), ("cold", 9, -1.0, "unbounded")]
    schema = (
        "product_id string, recommended_reorder long, mean_temp double, status string"
    )
    rows = orders.select_within_budget(
        spark.createDataFrame(candidates + ineligible, schema)
    ).collect()

    budget = sum(units * cost for _, units, cost, _ in candidates) / 2
    remaining_budget = budget - sum(row.waste_cost for row in rows if row.placed)
    assert len(rows) == products and {row.budget for row in rows} == {budget}
    assert 0 <= remaining_budget < min(row.waste_cost for row in rows if not row.placed)
    fractional_optimum = 0
    for _, units, cost, _ in sorted(candidates, key=lambda candidate: candidate[2]):
        fractional_optimum += (selected_units := min(units, budget / cost))
        budget -= selected_units * cost
    placed_units = sum(row.recommended_reorder for row in rows if row.placed)
    assert placed_units >= fractional_optimum - max(
        row.recommended_reorder for row in rows
    )


def test_allocation_matches_sequential_greedy_reference(spark):
    rng = random.Random(3)
    supply, capacity = ([rng.randint(-2, 40) for _ in range(5)] for _ in range(2))
    bids = [
        (rank, rng.randrange(5), rng.randrange(5), rng.randint(1, 9))
        for rank in range(50)
    ]
    bids_df = spark.createDataFrame(
        [(*bid, supply[bid[1]], capacity[bid[2]]) for bid in bids],
        "rank int, product int, store int, units long, supply long, room long",
    )
    result = allocate(
        bids_df,
        ["rank"],
        AllocationLimit(["product"], "supply"),
        AllocationLimit(["store"], "room"),
    )

    expected = []
    for rank, product, store, units in bids:
        expected.append(
            (rank, units := max(0, min(units, supply[product], capacity[store])))
        )
        supply[product] -= units
        capacity[store] -= units
    assert sorted_rows(result.select("rank", "granted")) == expected


def test_joint_plan_respects_supply_and_capacity_constraints(spark, odd_folder):
    plan = joint_plan.joint_replenishment_plan(spark, odd_folder).toArrow().to_pylist()
    as_of = min(row["day"] for row in plan) - timedelta(1)
    tables = make_edge_case_tables()
    assert set(
        Counter((row["store_id"], row["product_id"]) for row in plan).values()
    ) == {7}
    assert sum(row["order_units"] for row in plan) > 0

    supply = Counter()
    for lot in tables["central_supply"]:
        supply[lot["product_id"], lot["day_no"]] += max(lot["units"] or 0, 0)
    for (product, day), rows in group_records(plan, "product_id", "day").items():
        assert (
            sum(row["order_units"] for row in rows)
            <= supply[product, (day - as_of).days]
        )

    opening_stock, capacities = Counter(), Counter()
    for row in run_statement("daily_rows", odd_folder):
        level = row["inventory_level"]
        sold = row["units_sold"]
        if row["perishable"] and None not in (level, sold) and 0 <= sold <= level:
            opening_stock[row["store_id"], row["day"]] += level
    for (store, _), units in opening_stock.items():
        capacities[store] = max(capacities[store], units)
    for record in sorted(
        tables["store_capacity"], key=lambda record: record["line_no"]
    ):
        if (record["capacity_units"] or 0) > 0:
            capacities[record["store_id"]] = record["capacity_units"]
    for (store, _), rows in group_records(plan, "store_id", "day").items():
        if any(row["order_units"] for row in rows):
            assert sum(row["opening_stock"] for row in rows) <= capacities[store] + 1e-6


def make_sold_out_lines(prices, products, days=range(1, 8)):
    """Build inventory records in which each store sells all ten units on the given June days."""
    return [
        report(
            date(2024, 6, day),
            store,
            product,
            inventory_level=10,
            units_sold=10,
            price=price,
        )
        for day in days
        for store, price in prices.items()
        for product in products
    ]


def test_unit_exceeding_capacity_is_reallocated_to_next_store(spark, tmp_path):
    prices = {"cramped": 9.0, **{f"S{i}": 2.0 for i in range(10)}, "last": 0.01}
    folder = make_raw_folder(
        tmp_path,
        store_inventory=make_sold_out_lines(prices, ["P"]),
        central_supply=[{"product_id": "P", "day_no": 1, "units": 110}],
        store_capacity=[{"store_id": "cramped", "capacity_units": 9}],
    )
    plan = joint_plan.joint_replenishment_plan(spark, folder, horizon_days=1)
    expected = {**dict.fromkeys(prices, 10), "cramped": 9, "last": 1}
    assert dict(plan.select("store_id", "order_units").collect()) == expected


def test_plans_ignore_future_dated_outlier_and_retain_stale_listings(spark, tmp_path):
    records = [
        report(
            date(2024, 6, day),
            store,
            inventory_level=500,
            units_sold=3,
            price=2.0,
            discount=0,
        )
        for store, last_day in {"A": 20, "B": 20, "lagging": 18, "gone": 5}.items()
        for day in range(1, last_day + 1)
    ]
    outlier = {**records[0], "inventory_date": "2024-07-20"}
    for job in (joint_plan.joint_replenishment_plan, pricing.learn_markdown_plan):
        baseline_df = job(
            spark, make_raw_folder(tmp_path / "plain", store_inventory=records)
        )
        outlier_dir = make_raw_folder(
            tmp_path / "stray", store_inventory=[*records, outlier]
        )
        assert_tables_equal(job(spark, outlier_dir), baseline_df)
        assert sorted_rows(
            baseline_df.select("store_id", "report_age_days", "stale").distinct()
        ) == [
            ("A", 0, False),
            ("B", 0, False),
            ("gone", 15, True),
            ("lagging", 2, False),
        ]


def test_joint_plan_allocates_scarce_supply_by_value_and_excludes_expired_lots(
    spark, tmp_path
):
    records = make_sold_out_lines(
        {"dear": 3.0, "cheap": 0.1}, ["scarce", "plenty", "expired"]
    )
    lots = [receipt("6/7/2024", "scarce", 80), receipt("6/7/2024", "plenty", 9000)]
    lots.append(receipt("5/31/2024", "expired", 9000))
    terms = [
        dict(
            product_id=lot["product_id"],
            shelf_life_days=8,
            purchase_cents=1,
            sale_cents=2,
        )
        for lot in lots
    ]
    folder = make_raw_folder(
        tmp_path, store_inventory=records, product_receipts=lots, product_terms=terms
    )
    plan = joint_plan.joint_replenishment_plan(spark, folder)
    assert sorted_rows(plan.groupBy("product_id", "store_id").sum("order_units")) == [
        ("expired", "cheap", 0),
        ("expired", "dear", 0),
        ("plenty", "cheap", 70),
        ("plenty", "dear", 70),
        ("scarce", "cheap", 10),
        ("scarce", "dear", 70),
    ]


def test_joint_plan_beats_equal_allocation_on_holdout_week(spark):
    inputs = Inputs(spark, sample_folder("sf0.01"))
    plan = joint_plan.joint_replenishment_plan(
        spark, inputs.data_dir, as_of="2024-06-09"
    )
    plan = plan.filter(~F.col("stale"))
    actuals = inputs.daily.filter("units_sold BETWEEN 0 AND inventory_level")
    daily_plan = plan.join(
        actuals.select(*LISTING_DAY_KEYS, "units_sold"), LISTING_DAY_KEYS, "left"
    ).orderBy("day")
    daily_plan = daily_plan.toArrow().to_pylist()
    # Supply is available per day, so the baseline can only split units equally within each day.
    for rows in group_records(daily_plan, "product_id", "day").values():
        equal_share = fmean(row["order_units"] for row in rows)
        for row in rows:
            row["even_ration"] = equal_share

    def compute_shortage_and_waste(delivery_col):
        lost_units = 0
        for week in group_records(daily_plan, *LISTING_KEYS).values():
            stock = week[0]["opening_stock"] - week[0]["order_units"]
            for row in week:
                stock += row[delivery_col] - (row["units_sold"] or 0)
                lost_units += -stock if stock < 0 else 0.1 * stock
                stock = 0.9 * max(stock, 0)
        return lost_units

    assert compute_shortage_and_waste("order_units") < compute_shortage_and_waste(
        "even_ration"
    )


def _simulate_fifo_aging(rows):
    """Return (received, used, expired, remaining, unmatched) units from a FIFO queue of arrival dates."""
    by_day = {row["day"]: row for row in rows}
    day, last_day = min(by_day), max(by_day)

    def get_quantity(column):
        return max(by_day.get(day, {}).get(column) or 0, 0)

    queue = deque([day] * get_quantity("inventory_level"))
    received = len(queue)
    used = 0
    expired = 0
    unmatched = 0
    while day <= last_day:
        sold = min(get_quantity("units_sold"), len(queue))
        used = used + sold
        unmatched = unmatched + get_quantity("units_sold") - sold
        for _ in range(sold):
            queue.popleft()
        while queue and (day - queue[0]).days == 2:
            expired += 1
            queue.popleft()
        received += get_quantity("units_ordered")
        queue.extend([day + timedelta(1)] * get_quantity("units_ordered"))
        day += timedelta(1)
    return received, used, expired, len(queue), unmatched
