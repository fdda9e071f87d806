"""Minimum-cost reorder quantities per product.

The objective is to minimize the sum of quantity times mean temperature, a proxy for waste cost,
subject to each product's mean stock plus its order covering its mean demand. The constraints are
independent across products, so the optimum is each product's smallest sufficient order and no
solver is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.functions.numbers import units_to_cover

REORDER_COLUMNS = [
    "product_id",
    "mean_stock",
    "mean_units_sold",
    "mean_temp",
    "recommended_reorder",
    "status",
]


def aggregate_product_sums(fact_groups: DataFrame) -> DataFrame:
    """Aggregate the sums and counts for each product's means. These are additive across loads."""

    def build_weighted_aggs(column: str, prefix: str) -> list[Column]:
        value = F.col(column).cast("double")
        return [
            F.sum(value * F.col("fact_rows")).alias(f"{prefix}_sum"),
            F.sum(F.when(value.isNotNull(), F.col("fact_rows"))).alias(
                f"{prefix}_rows"
            ),
        ]

    return (
        fact_groups.dropna(subset="product_id")
        .groupBy("product_id")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.sum(F.col("sales_units").cast("double")).alias("sales_sum"),
            F.sum("sales_rows").alias("sales_rows"),
            *build_weighted_aggs("stock_quantity", "stock"),
            *build_weighted_aggs("weather_temp", "temp"),
        )
    )


def compute_product_means(product_sums: DataFrame) -> DataFrame:
    """Compute each product's mean stock, demand and temperature over its facts, ignoring nulls."""

    def mean(prefix: str) -> Column:
        return F.try_divide(F.sum(f"{prefix}_sum"), F.sum(f"{prefix}_rows"))

    return product_sums.groupBy("product_id").agg(
        F.sum("fact_rows").alias("fact_rows"),
        mean("stock").alias("mean_stock"),
        mean("sales").alias("mean_units_sold"),
        mean("temp").alias("mean_temp"),
    )


def with_recommendation(product_means: DataFrame) -> DataFrame:
    """Add the reorder quantity and a status indicating whether it is the unique optimum.

    At zero cost, any larger order is equally optimal. At negative cost, the problem is unbounded.
    """
    reorder_qty = units_to_cover(F.col("mean_units_sold") - F.col("mean_stock"))
    unit_cost = F.round("mean_temp", 9)
    status = (
        F.when(reorder_qty.isNull(), "no_data")
        .when(unit_cost.isNull(), "no_cost")
        .when(unit_cost < 0, "unbounded")
        .when(unit_cost == 0, "tied")
        .otherwise("optimal")
    )
    return product_means.withColumns(
        {"recommended_reorder": reorder_qty, "status": status}
    )


def recommend_reorders(fact_groups: DataFrame) -> DataFrame:
    """Return one recommendation per product from fact groups, with or without weather data."""
    if "weather_temp" not in fact_groups.columns:
        fact_groups = fact_groups.withColumn("weather_temp", F.lit(None).cast("double"))
    return with_recommendation(
        compute_product_means(aggregate_product_sums(fact_groups))
    )
