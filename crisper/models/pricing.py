"""Price elasticity estimation and markdown optimization for perishable stock."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import clamp, is_finite, total
from crisper.functions.risk import RISK_COLUMN, map_risk_level, is_perishable
from crisper.inputs import Inputs
from crisper.operators.inventory import (
    closing_stock,
    has_plausible_sales,
    net_price,
    resolve_planning_day,
    report_age_columns,
)
from crisper.operators.skew import lookup_join
from crisper.operators.weather import with_daily_weather
from crisper.schemas import LISTING_KEYS
from crisper.session import materialize
from crisper.sources.store import Store

MARKDOWN_RESPONSE = "markdown_response"

# Minimum sample size and max/min price ratio for a meaningful regression.
MIN_FIT_ROWS = 10
MIN_PRICE_RATIO = 1.001

# Discount levels offered by the stores, in percent.
DISCOUNTS = (0, 5, 10, 15, 20)
# Remaining shelf life of closing stock in days, by the next day's spoilage risk.
SELLING_DAYS = {"Low": 3, "Medium": 2, "High": 1}
# Prior standard deviation of product elasticities around the pooled estimate.
RESPONSE_SPREAD = 0.6
# Overdispersion: daily demand variance beyond Poisson noise, relative to the squared mean.
DEMAND_NOISE = 0.1
# Default cap on estimated elasticity; larger values are treated as noise.
MAX_RESPONSE = 10.0


def price_elasticities(daily_df: DataFrame) -> DataFrame:
    """Fit an OLS regression of log sales on log net price per product, in one aggregation."""
    log_sales = F.log("units_sold")
    log_price = F.log(net_price())
    can_fit = (F.count("*") >= MIN_FIT_ROWS) & (
        F.max(net_price()) > MIN_PRICE_RATIO * F.min(net_price())
    )
    return (
        daily_df.filter((F.col("units_sold") > 0) & _has_valid_price())
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.when(can_fit, F.regr_slope(log_sales, log_price)).alias("elasticity"),
            F.when(can_fit, F.regr_intercept(log_sales, log_price)).alias("intercept"),
        )
    )


def fit_price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price elasticity model per product to estimate the sales impact of a markdown."""
    return price_elasticities(Inputs(spark, data_dir).daily)


def compute_markdown_stats(daily_df: DataFrame) -> DataFrame:
    """Compute the latest stock, price and markdown regression statistics per perishable listing.

    The regression uses only non-promotion days within each listing, so that holidays and
    differences between stores do not confound the price effect.
    """
    markdown_depth = -F.log(1 - F.col("discount") / 100)
    sales = F.when(~F.col("holiday_promotion").eqNullSafe(1), F.col("units_sold"))
    mean_sales = F.avg(sales)
    precision = mean_sales / (1 + DEMAND_NOISE * mean_sales)
    return (
        daily_df.filter(is_perishable() & has_plausible_sales() & _has_valid_price())
        .groupBy(LISTING_KEYS)
        .agg(
            F.max("day").alias("last_day"),
            F.max_by(closing_stock(), "day").alias("stock"),
            F.max_by("price", "day").alias("price"),
            F.coalesce(mean_sales, F.avg("units_sold")).alias("mean_sales"),
            F.coalesce(F.regr_avgx(sales, markdown_depth), F.avg(markdown_depth)).alias(
                "mean_depth"
            ),
            (
                precision * F.try_divide(F.regr_sxy(sales, markdown_depth), mean_sales)
            ).alias("signal"),
            (precision * F.regr_sxx(sales, markdown_depth)).alias("information"),
        )
    )


def estimate_markdown_elasticity(
    stats_df: DataFrame, max_response: float = MAX_RESPONSE
) -> DataFrame:
    """Estimate each product's percent increase in sales per percent of discount.

    Estimates for products with little data are shrunk towards the pooled elasticity.
    """
    pooled_elasticity = (
        stats_df.agg(F.try_divide(F.sum("signal"), F.sum("information"))).first()[0]
        or 0.0
    )
    prior_precision = RESPONSE_SPREAD**-2
    elasticity = (total("signal") + prior_precision * pooled_elasticity) / (
        total("information") + prior_precision
    )
    return stats_df.groupBy("product_id").agg(
        clamp(elasticity, 0, max_response).alias("response")
    )


def plan_markdowns(
    listings_df: DataFrame,
    daily_weather_df: DataFrame,
    discounts: Sequence[int] = DISCOUNTS,
    selling_days: Mapping[str, int] = SELLING_DAYS,
) -> DataFrame:
    """Choose a markdown for each overstocked listing, for the day after its last report.

    Picks the highest-revenue discount among those that clear the stock before it spoils. If none
    does, revenue alone decides, which avoids discounting products with inelastic demand.
    """
    stock = F.col("stock")

    def expected_demand(discount: int) -> Column:
        extra_depth = -math.log(1 - discount / 100) - F.col("mean_depth")
        return (
            F.col("selling_days")
            * F.col("mean_sales")
            * F.exp(F.col("response") * extra_depth)
        )

    def evaluate_discount(discount: int) -> Column:
        units = F.least(expected_demand(discount), stock)
        return F.struct(
            (units == stock).alias("clears"),
            (units * F.col("price") * (1 - discount / 100)).alias("revenue"),
            F.lit(-discount).alias("least_first"),
            units.alias("units"),
        )

    next_day_df = listings_df.withColumn("day", F.date_add("last_day", 1))
    return (
        with_daily_weather(next_day_df, daily_weather_df)
        .withColumn("selling_days", map_risk_level(selling_days))
        .filter(expected_demand(0) < stock)
        .withColumn(
            "best",
            F.array_max(
                F.array([evaluate_discount(discount) for discount in discounts])
            ),
        )
        .select(
            *LISTING_KEYS,
            "day",
            RISK_COLUMN,
            "selling_days",
            F.col("stock").alias("stock_units"),
            (stock - expected_demand(0)).alias("units_at_risk"),
            F.col("response").alias("price_response"),
            (-F.col("best.least_first")).alias("discount"),
            F.col("best.clears").alias("clears"),
            (stock - F.col("best.units")).alias("expected_waste"),
            F.col("best.revenue").alias("expected_revenue"),
            (F.col("best.revenue") - evaluate_discount(0)["revenue"]).alias(
                "revenue_change"
            ),
            "report_age_days",
            "stale",
        )
    )


def learn_markdown_plan(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: str = "",
    max_response: float = MAX_RESPONSE,
) -> DataFrame:
    """Estimate and publish each product's markdown elasticity, then plan next-day markdowns.

    Each listing is planned from its latest report on or before `as_of`, which defaults to the
    latest day with sufficient report volume. The output includes the age of that report.
    """
    inputs = Inputs(spark, data_dir)
    planning_day = resolve_planning_day(inputs.lines, as_of)
    stats_df = materialize(
        compute_markdown_stats(inputs.daily.filter(F.col("day") <= planning_day))
    )
    elasticity_df = estimate_markdown_elasticity(stats_df, max_response)
    elasticity_df = Store(spark, store_dir).publish(MARKDOWN_RESPONSE, elasticity_df)
    listings_df = lookup_join(stats_df, elasticity_df, ["product_id"]).withColumns(
        report_age_columns(planning_day)
    )
    return plan_markdowns(listings_df, inputs.weather_by_day)


def _has_valid_price() -> Column:
    return (F.col("price") > 0) & is_finite("price") & F.col("discount").between(0, 99)
