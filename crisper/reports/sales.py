"""Sales reports: regional rollups, best sellers and ABC classification."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import month_start, week_start
from crisper.functions.numbers import LARGE_INTEGER_TYPE, total
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.inventory import net_price
from crisper.operators.ordering import with_running_sums
from crisper.session import materialize

# A product qualifies for a class if those ranked above it total under this percentage of all units.
ABC_LIMITS = {"A": 80, "B": 95}


def totals_with_subtotals(daily: DataFrame) -> DataFrame:
    """Roll up row counts, units and revenue by region, category and month.

    Pre-aggregates at the finest grain so that the rollup expands groups rather than input rows.
    """
    levels = ["store_region", "category", "month_start"]
    measures = ["row_count", "units_sold", "revenue"]
    totals = daily.groupBy("store_region", "category", month_start("day")).agg(
        F.count("*").alias("row_count"),
        F.sum("units_sold").alias("units_sold"),
        F.sum(F.col("units_sold") * net_price()).alias("revenue"),
    )
    depth = (len(levels) - F.bit_count(F.grouping_id())).alias("depth")
    rolled_up = totals.rollup(levels).agg(
        depth, *[total(name).alias(name) for name in measures]
    )
    return rolled_up.select("depth", *levels, *measures)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report units and revenue by region, category and month, with subtotals."""
    return totals_with_subtotals(Inputs(spark, data_dir).daily)


def weekly_best_sellers(daily: DataFrame, places: int = 10) -> DataFrame:
    """Rank the best-selling perishables by region and week. Each task emits only its top N."""
    rank_window = Window.partitionBy("store_region", "week_start").orderBy(
        F.desc("units_sold"), "product_id"
    )
    group_keys = ["store_region", "week_start", "product_id"]
    return (
        daily.filter(is_perishable())
        .dropna(subset=["store_region", "units_sold"])
        .withColumn("week_start", week_start("day"))
        .groupBy(*group_keys, "store_id")
        .agg(F.sum("units_sold").alias("units_sold"))
        .groupBy(group_keys)
        .agg(F.sum("units_sold").alias("units_sold"), F.count("*").alias("stores"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "store_region", "week_start", "place", "product_id", "units_sold", "stores"
        )
    )


def top_products_by_region(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Report each region's best-selling perishable products per week (top ten by default)."""
    return weekly_best_sellers(Inputs(spark, data_dir).daily, places)


def abc_classes(daily: DataFrame) -> DataFrame:
    """Rank products with positive sales and classify them by cumulative share of units sold."""
    sales = materialize(
        daily.groupBy("product_id")
        .agg(F.sum("units_sold").alias("units_sold"))
        .filter(F.col("units_sold") > 0)
        .withColumn("most_first", -F.col("units_sold"))
    )
    total_units = F.lit(sales.agg(F.sum("units_sold")).first()[0]).cast("bigint")
    ranked = with_running_sums(
        sales,
        ["most_first", "product_id"],
        {"place": F.lit(1), "so_far": F.col("units_sold")},
    )
    preceding_units = (F.col("so_far") - F.col("units_sold")).cast(LARGE_INTEGER_TYPE)
    class_exprs = [
        F.when(
            preceding_units * 100 < total_units.cast(LARGE_INTEGER_TYPE) * percent,
            label,
        )
        for label, percent in ABC_LIMITS.items()
    ]
    return ranked.select(
        "product_id",
        "units_sold",
        "place",
        (F.col("so_far") / total_units).alias("cumulative_share"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by share of units sold to prioritize replenishment."""
    return abc_classes(Inputs(spark, data_dir).daily)
