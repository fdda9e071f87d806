"""Tests that approximate aggregates match exact results within their documented error bounds."""

from collections import Counter

import pytest

from crisper.audits.profile import approx_column_profile
from crisper.reports import estimates
from tests.support import group_records, run_sql, sample_folder, run_statement


@pytest.fixture(params=["odd rows", "sample tables"])
def folder(request, odd_folder):
    return odd_folder if request.param == "odd rows" else sample_folder("sf0.01")


def approx_distinct_count(values):
    return pytest.approx(len(set(values)), rel=0.05, abs=2)


def assert_quantile_within_error(values, estimate, quantile, rank_error):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + rank_error) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (quantile - rank_error) * len(
        values
    )


def test_assortment_counts(spark, folder):
    lines = [
        {**line, "month_start": month}
        for line in run_statement("keyed_lines", folder)
        for month in (line["day"].replace(day=1), None)
    ]
    groups = group_records(lines, "category", "month_start")
    for row in estimates.approx_distinct_assortment(spark, folder).collect():
        group_lines = groups.pop((row.category, row.month_start))
        assert row.row_count == len(group_lines)
        assert row.products == approx_distinct_count(
            line["product_id"] for line in group_lines
        )
        assert row.listings == approx_distinct_count(
            group_records(group_lines, "store_id", "product_id")
        )
    assert not groups


def test_demand_quantiles(spark, folder):
    non_null_rows = [
        row
        for row in run_statement("daily_rows", folder)
        if row["units_sold"] is not None
    ]
    rows_by_product = group_records(
        [row for row in non_null_rows if row["units_sold"] >= 0], "product_id"
    )
    rows = estimates.approx_demand_quantiles(spark, folder).collect()
    assert len({(row.product_id, row.percentile) for row in rows}) == 3 * len(
        rows_by_product
    )
    for row in rows:
        sales = [
            daily_row["units_sold"] for daily_row in rows_by_product[row.product_id,]
        ]
        assert row.row_count == len(sales)
        assert_quantile_within_error(sales, row.units, row.percentile / 100, 0.005)


def test_top_sellers(spark, folder):
    units_by_product = Counter()
    for line in run_statement("inventory_lines", folder):
        if line["product_id"]:
            units_by_product[line["product_id"]] += max(line["units_sold"] or 0, 0)
    rows = estimates.approx_top_sellers(spark, folder).collect()
    total_units = units_by_product.total()
    heavy_hitters = {
        product
        for product, units in units_by_product.items()
        if units >= 0.002 * total_units
    }
    assert heavy_hitters <= {row.product_id for row in rows}
    for row in rows:
        assert row.total_units == total_units
        assert (
            row.estimated_units
            == units_by_product[row.product_id]
            >= 0.001 * total_units
        )


def test_column_profile(spark, folder):
    columns = run_sql(
        "SELECT * EXCLUDE (line_no) FROM store_inventory", folder
    ).to_pydict()
    for row in approx_column_profile(spark, folder).collect():
        column = columns.pop(row.column_name)
        values = [
            value for value in column if value not in (None, "") and value == value
        ]
        assert (row.row_count, row.null_rows) == (
            len(column),
            len(column) - len(values),
        )
        assert row.distinct_values == approx_distinct_count(values)
        if isinstance(values[0], str):
            assert row[-4:] == (None, None, None, max(map(len, values)))
        else:
            assert (row.min_value, row.max_value) == (min(values), max(values))
            assert row.max_length is None
            assert_quantile_within_error(values, row.median_value, 0.5, 0.01)
    assert not columns
