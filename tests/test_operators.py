"""Operator tests against native Spark windows and joins or hand-computed results."""

import random
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crisper.operators import (
    columns,
    facts,
    inventory,
    ordering,
    promotions,
    quality,
    skew,
)
from crisper.operators.reorders import recommend_reorders
from tests.support import assert_tables_equal, sorted_rows

NAN = float("nan")


@pytest.fixture(scope="module")
def series(spark):
    """Create skewed groups, including one with a null key, with long runs of null values."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "a", "é", 'q"', "z"]
    rows = [
        (rng.choice(groups), position**2, position if rng.random() < 0.06 else None)
        for position in range(400)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "g string, position long, v long"
    )


@pytest.mark.parametrize("by", [[], ["g"]])
def test_blockwise_operators_match_native_window(series, as_if_large, by):
    window = Window.partitionBy(*by).orderBy("position")
    assert_tables_equal(
        ordering.forward_fill(series, ["position"], ["v"], by),
        series.withColumn("v", F.last("v", ignorenulls=True).over(window)),
    )
    assert_tables_equal(
        ordering.with_running_sums(series, ["position"], {"sum": F.col("v")}, by),
        series.withColumn("sum", F.sum("v").over(window)),
    )


def test_running_sums_split_skewed_group_across_partitions(spark):
    df = spark.range(90_000).withColumn("g", F.greatest("id", F.lit(45_000)))
    summed = ordering.with_running_sums(df, ["id"], {"n": F.lit(1)}, by=["g"])
    assert _largest_partition_fraction(summed) < 0.2


def test_partitions_stay_balanced_when_ordering_by_hash(spark):
    df = spark.range(90_000).selectExpr("id AS line_no", "hash(id) AS shuffled")
    assert (
        _largest_partition_fraction(
            ordering.with_row_number(df, ["shuffled", "line_no"])
        )
        < 0.2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_native_join(spark, series, as_if_large, how):
    lookup = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "g string, w int"
    )
    assert_tables_equal(
        skew.lookup_join(series, lookup, ["g"], how), series.join(lookup, "g", how)
    )


def test_joins_with_hot_keys_on_both_sides_match_native_joins(series, as_if_large):
    left = series.filter("g IS DISTINCT FROM 'a'")
    right = series.filter("g IS DISTINCT FROM 'z' AND position < 900").toDF(
        "g", "p", "w"
    )
    assert_tables_equal(skew.inner_join(left, right, ["g"]), left.join(right, "g"))
    assert_tables_equal(skew.full_join(left, right, "g"), left.join(right, "g", "full"))


@pytest.mark.parametrize("hot_key", [7, None])
def test_lookup_join_spreads_hot_key_across_partitions(spark, settings, hot_key):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    key = F.when(F.col("id") < 200_000, hot_key).otherwise(F.col("id"))
    df = spark.range(400_000, numPartitions=100).select(key.alias("key"))
    lookup = spark.range(400_000).toDF("key")
    assert _largest_partition_fraction(df.join(lookup, "key", "left")) > 0.5
    assert _largest_partition_fraction(skew.lookup_join(df, lookup, ["key"])) < 0.25


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_many_to_many_hot_key_is_partitioned_by_output_size(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    left = spark.range(0, 2000, 1, 1).selectExpr("id div 2000 AS key", "id AS a")
    right = left.toDF("key", "b")
    assert _largest_partition_fraction(left.join(right, "key")) == 1
    for joined in (
        skew.inner_join(left, right, ["key"]),
        skew.full_join(left, right, "key"),
    ):
        assert joined.count() == 2000**2 and _largest_partition_fraction(joined) < 0.3


def test_deduplication_drops_most_duplicates_before_shuffle(spark):
    df = spark.range(200_000).selectExpr(
        "id line_no", "'S' store_id", "'P' product_id", "date'2024-01-01' day"
    )
    assert (
        inventory.flag_superseded_duplicates(df).filter(~F.col("early_copy")).count()
        < 10_000
    )
    assert [row.line_no for row in inventory.daily_rows(df).collect()] == [199_999]


@pytest.mark.parametrize(
    "tenures, weeks",
    [
        ([0.0, 10.0, 11.0, 100.0, None, NAN], [1, 1, 2, 10]),
        ([7.0, 7.0], [5, 5]),
        ([None], []),
    ],
)
def test_bins_are_closed_on_the_right(spark, tenures, weeks):
    df = spark.createDataFrame([(tenure,) for tenure in tenures], "tenure double")
    assert [
        week
        for _, week in sorted_rows(promotions.with_equal_width_bins(df, "tenure", "n"))
    ] == weeks


def test_normalize_columns_avoids_name_collisions(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["Product ID", "Product_ID", "Catagory", "a.b"]
    )
    renamed = columns.normalize_columns(df)
    assert renamed.columns == ["Product ID", "Product_ID", "Category", "a.b"]
    assert sorted_rows(
        columns.select_available(renamed, ["a.b", "absent", "Category"])
    ) == [(4, 3)]


def test_null_and_nan_are_displayed_as_empty_strings(spark):
    df = spark.createDataFrame(
        [(None, NAN, 0, "NaN")], "a date, b double, c long, d string"
    )
    assert sorted_rows(columns.format_for_display(df)) == [("", "", "0", "NaN")]


def test_fact_joins_fan_out_across_receipts_inventory_and_weather(spark):
    sales_df = spark.createDataFrame(
        [("P", "Dairy", "6/1/2024", 9)] * 2,
        "product_id string, category string, date_received string, stock_quantity long",
    )
    inventory_df = spark.createDataFrame(
        [("P", 1)] * 3, "product_id string, units_sold long"
    )
    weather_df = spark.createDataFrame(
        [(date(2024, 6, 1), 26.0, 81.0), (date(2024, 6, 1), 5.0, 81.0)],
        "day date, meantemp double, humidity double",
    )
    facts_df = facts.build_facts(sales_df, inventory_df, weather_df)
    assert sorted_rows(facts_df.groupBy("predicted_waste_risk").count()) == [
        ("High", 6),
        ("Low", 6),
    ]
    counts = [
        facts.filter_risk(facts_df, levels).count() for levels in (None, ["Low"], [])
    ]
    assert counts == [12, 6, 0]


def test_reorders_are_minimum_quantities_that_cover_demand(spark):
    rng = random.Random(2)
    history = {
        f"P{i}": [(rng.randint(-5, 30), rng.randint(0, 60)) for _ in range(3)]
        for i in range(40)
    }
    rows = [
        (product, *fact, 12.5)
        for product, records in history.items()
        for fact in records
    ]
    schema = (
        "product_id string, stock_quantity long, units_sold long, weather_temp double"
    )
    result = recommend_reorders(
        facts.as_fact_groups(spark.createDataFrame(rows, schema))
    )
    assert dict(sorted_rows(result.select("product_id", "recommended_reorder"))) == {
        product: min(
            q
            for q in range(100)
            if sum(q + stock - sold for stock, sold in records) >= 0
        )
        for product, records in history.items()
    }


def test_reorder_status_flags_cases_without_unique_optimum(spark):
    rows = [
        ("optimal", 1, 3, 0.1),
        ("tied", 1, 3, 1e-12),
        ("unbounded", 1, 3, -2.0),
        ("no_cost", 1, 3, None),
        ("no_data", None, 3, -2.0),
    ]
    schema = (
        "product_id string, stock_quantity long, units_sold long, weather_temp double"
    )
    result = recommend_reorders(
        facts.as_fact_groups(spark.createDataFrame(rows, schema))
    )
    assert sorted_rows(
        result.select("product_id", "status", "recommended_reorder")
    ) == sorted(
        (status, status, None if status == "no_data" else 2) for status, *_ in rows
    )


def test_check_on_missing_column_fails_suite(spark):
    df = spark.createDataFrame([(1.0,), (NAN,), (None,)], "stock double")
    checks = [
        quality.expect_column_exists("product_id"),
        quality.expect_not_null("stock"),
    ]
    report = quality.run_checks(df, checks, suite="suite")
    assert sorted_rows(report) == [
        ("product_id_exists", 3, 0, False),
        ("stock_not_null", 3, 2, False),
        ("suite", 3, 2, False),
    ]
    with pytest.raises(quality.DataQualityError, match="stock_not_null"):
        quality.require_passed(report)


def _largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
