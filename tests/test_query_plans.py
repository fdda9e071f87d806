"""Tests for physical plan properties that determine job cost on a large cluster."""

import re

import pytest

from crisper.models import smoothing
from crisper.replenishment import orders, shelf
from crisper.reports import dashboard, sales
from tests.support import parametrize_jobs, sample_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain(job):
        job(spark, sample_folder("sf0.001")).explain("formatted")
        plan = capsys.readouterr().out
        assert not re.search("Python|InPandas|Cartesian|NestedLoop", plan)
        return plan

    return explain


@parametrize_jobs(
    shelf.days_of_cover,
    shelf.stockout_episodes,
    shelf.fifo_expiry_waste,
    orders.store_reorder_plan,
    smoothing.smoothed_demand_forecast,
)
def test_per_listing_jobs_use_one_shuffle(plan_of, job):
    assert len(re.findall(r"^\(\d+\) Exchange", plan_of(job), re.MULTILINE)) == 1


def test_kpis_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(dashboard.dashboard_kpis)
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*)\nReadSchema: (.*units_sold.*)", plan
    ).groups()
    assert "In(category" in pushed_filters
    assert re.findall(r"(\w+):", read_schema) == [
        "inventory_date",
        "product_id",
        "category",
        "units_sold",
    ]


def test_top_products_use_partial_window_group_limit(plan_of):
    assert re.search(
        r"row_number\(\), 10, Partial", plan_of(sales.top_products_by_region)
    )
