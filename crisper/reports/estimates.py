"""Approximate aggregations that use bounded-size sketches with documented error bounds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import month_start
from crisper.inputs import Inputs
from crisper.operators.inventory import keyed_lines
from crisper.schemas import LISTING_KEYS
from crisper.sources.store import Store

ASSORTMENT_SKETCHES = "assortment_sketches"

# 2**14 HLL registers give distinct counts a standard error of 0.8%, so a 5% error is six sigma.
SKETCH_BITS = 14
# The quantile rank error is at most 1/2000 of the row count.
QUANTILE_ACCURACY = 2000


def monthly_sketches(lines: DataFrame) -> DataFrame:
    """Build row counts and mergeable product and listing HLL sketches per category and month."""
    return (
        keyed_lines(lines)
        .groupBy("category", month_start("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("product_id"), SKETCH_BITS).alias(
                "product_sketch"
            ),
            F.hll_sketch_agg(F.xxhash64(*LISTING_KEYS), SKETCH_BITS).alias(
                "listing_sketch"
            ),
        )
    )


def estimate_assortment(sketches: DataFrame, *by: str) -> DataFrame:
    """Merge any subset of monthly sketches to estimate distinct products and listings per group."""
    return sketches.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_sketch_estimate(F.hll_union_agg("product_sketch")).alias("products"),
        F.hll_sketch_estimate(F.hll_union_agg("listing_sketch")).alias("listings"),
    )


def approx_distinct_assortment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products and listings per category and month.

    Rows with a null `month_start` hold each category's rollup across all months.
    """
    lines = Inputs(spark, data_dir).lines
    sketches = Store(spark, store_dir).publish(
        ASSORTMENT_SKETCHES, monthly_sketches(lines)
    )
    return estimate_assortment(sketches, "category", "month_start").unionByName(
        estimate_assortment(sketches, "category"), allowMissingColumns=True
    )


def demand_quantiles(
    daily: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate the given percentiles of each product's daily sales from one sketch per product."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        daily.filter(F.col("units_sold") >= 0)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.percentile_approx("units_sold", probabilities, QUANTILE_ACCURACY).alias(
                "units"
            ),
        )
        .withColumn("percentile", F.lit(list(percentiles)))
        .select(
            "product_id", "row_count", F.inline(F.arrays_zip("percentile", "units"))
        )
        .select("product_id", "percentile", "row_count", "units")
    )


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's daily demand at several service levels, as stocking targets."""
    return demand_quantiles(Inputs(spark, data_dir).daily)


def top_sellers(lines: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the products that account for at least `min_share` of all units sold.

    Map-side partial aggregation sums each product's rows before the shuffle. That is as cheap
    here as a frequent-items sketch, so the estimates are exact.
    """
    product_sales = (
        lines.filter(F.col("product_id").isNotNull() & (F.col("units_sold") > 0))
        .groupBy("product_id")
        .agg(F.sum("units_sold").alias("estimated_units"))
    )
    with_total = product_sales.withColumn(
        "total_units", product_sales.agg(F.sum("estimated_units")).scalar()
    )
    return with_total.filter(
        F.col("estimated_units") >= min_share * F.col("total_units")
    )


def approx_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product with at least 0.2% of all units sold, and none with less than 0.1%."""
    return top_sellers(Inputs(spark, data_dir).lines)
