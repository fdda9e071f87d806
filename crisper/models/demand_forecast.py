"""Forecast a listing's daily sales from its level (mean demand) and daily features.

The model has two parts. A per-listing *profile* holds the level, average price, weekly seasonality
and temperature sensitivity. A regression pooled over all listings then weights those effects,
together with price and promotion features, to predict a multiplier on the level.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import clamp, finite_or_null
from crisper.inputs import Inputs
from crisper.models.evaluation import in_last_days
from crisper.models.linear import (
    LinearModel,
    clipped_feature,
    fit_least_squares,
    indicator_feature,
)
from crisper.operators.skew import lookup_join
from crisper.operators.weather import with_daily_weather
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from crisper.session import materialize
from crisper.sources.store import Store

MODEL_NAME = "demand_forecast"
PROFILES_TABLE = "demand_profiles"

# Shrinkage prior for each weekday effect, as a pseudo-count of days with average demand.
WEEKDAY_PRIOR_DAYS = 4
# Shrinkage prior for the temperature slope, in squared degrees of observed variation.
TEMPERATURE_PRIOR = 3000
# Default cap on training labels and forecasts, as a multiple of the listing's level.
MAX_FACTOR = 5.0


def build_daily_features(daily: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Return daily sales with the features that are known in advance.

    `demand` is the training target. Sales above a positive inventory level are treated as data
    entry errors and capped at that level.
    """
    sold = F.col("units_sold")
    inventory = F.col("inventory_level")
    discount = F.when(F.col("discount").between(0, 99), F.col("discount"))
    return with_daily_weather(daily, weather_by_day).select(
        *LISTING_DAY_KEYS,
        "units_sold",
        F.when((sold > inventory) & (inventory > 0), inventory)
        .otherwise(sold)
        .cast("double")
        .alias("demand"),
        F.weekday("day").alias("weekday"),
        finite_or_null(F.log("price")).alias("log_price"),
        clipped_feature(F.log("competitor_pricing") - F.log("price"), 0.5).alias(
            "rival_premium"
        ),
        clipped_feature(F.log(1 - discount / 100), 1).alias("markdown"),
        indicator_feature(F.col("holiday_promotion") == 1).alias("promotion"),
        finite_or_null(F.col("weather_temp")).alias("temperature"),
    )


def build_listing_profiles(history: DataFrame) -> DataFrame:
    """Aggregate the history into one row of summary statistics per listing."""
    demand_by_weekday = [
        F.when(F.col("weekday") == weekday, F.col("demand")) for weekday in range(7)
    ]
    return history.groupBy(LISTING_KEYS).agg(
        F.count("*").alias("days"),
        F.avg("units_sold").alias("mean_sold"),
        F.avg("demand").alias("level"),
        F.avg("log_price").alias("usual_log_price"),
        F.avg("markdown").alias("usual_markdown"),
        F.avg("temperature").alias("usual_temperature"),
        (
            F.regr_sxy("demand", "temperature")
            / (F.regr_sxx("demand", "temperature") + TEMPERATURE_PRIOR)
        ).alias("units_per_degree"),
        F.array([F.count(demand) for demand in demand_by_weekday]).alias(
            "weekday_days"
        ),
        F.array([F.sum(demand) for demand in demand_by_weekday]).alias("weekday_units"),
    )


def fit_factor(
    history: DataFrame, profiles: DataFrame, max_factor: float = MAX_FACTOR
) -> LinearModel:
    """Regress demand, as a multiple of the listing's level, on the daily features."""
    active_profiles = profiles.filter(F.col("level") > 0)
    if active_profiles.isEmpty():
        return LinearModel(1.0, {})
    features = _features(own_day_counted=True)
    demand_ratio = F.least(F.col("demand") / F.col("level"), F.lit(max_factor))
    # Downweight low-volume listings, whose ratios are mostly count noise.
    weight = F.col("level") / (F.col("level") + 10)
    training = history.join(active_profiles, LISTING_KEYS).withColumns(features)
    return fit_least_squares(training, list(features), demand_ratio, weight)


def forecast(
    model: LinearModel,
    profiles: DataFrame,
    daily_features: DataFrame,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Forecast each row from `build_daily_features`, with the listing's mean sales as a baseline.

    New listings fall back to the product's level in other stores, then to the overall mean.
    """
    overall_mean = profiles.agg(
        F.sum(F.col("mean_sold") * F.col("days")) / F.sum("days")
    ).first()[0]
    overall_mean = F.lit(overall_mean or 0.0)
    product_levels = profiles.groupBy("product_id").agg(
        F.avg("level").alias("product_level")
    )
    enriched = lookup_join(daily_features, product_levels, ["product_id"]).join(
        profiles, LISTING_KEYS, "left"
    )
    level = F.coalesce("level", "product_level", overall_mean)
    return enriched.withColumns(_features(own_day_counted=False)).select(
        *LISTING_DAY_KEYS,
        "units_sold",
        F.coalesce("mean_sold", overall_mean).alias("baseline_units"),
        (level * clamp(model.score(), 0, max_factor)).alias("predicted_units"),
    )


def learn_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    max_factor: float = MAX_FACTOR,
) -> DataFrame:
    """Forecast the last 14 days from the preceding history, and save the model and profiles."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    valid_sales = inputs.daily.filter(F.col("units_sold") >= 0)
    # Unlike a checkpoint, the cache keeps the rows partitioned by listing.
    daily_features = build_daily_features(valid_sales, inputs.weather_by_day).persist()
    try:
        is_held_out = in_last_days(daily_features)
        history = daily_features.filter(~is_held_out)
        profiles = store.publish(PROFILES_TABLE, build_listing_profiles(history))
        model = fit_factor(history, profiles, max_factor)
        predictions = materialize(
            forecast(model, profiles, daily_features.filter(is_held_out), max_factor)
        )
    finally:
        daily_features.unpersist()
    metrics = predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("predicted_units") - F.col("units_sold"))).alias("model_mae"),
        F.avg(F.abs(F.col("baseline_units") - F.col("units_sold"))).alias(
            "baseline_mae"
        ),
    )
    model.save(store, MODEL_NAME, metrics.first().asDict())
    return predictions


def _features(own_day_counted: bool) -> dict[str, Column]:
    """Build feature columns. Training uses leave-one-out weekday totals to avoid target leakage."""
    level = F.col("level")
    days = F.get("weekday_days", "weekday")
    units = F.get("weekday_units", "weekday")
    if own_day_counted:
        days, units = days - 1, units - F.col("demand")
    weekday_effect = clipped_feature(
        F.try_divide(units - days * level, (days + WEEKDAY_PRIOR_DAYS) * level), 2
    )
    temperature_effect = F.col("units_per_degree") * (
        F.col("temperature") - F.col("usual_temperature")
    )
    markdown_change = clipped_feature(
        F.col("markdown") - F.zeroifnull("usual_markdown"), 1
    )
    return {
        "rhythm": weekday_effect,
        "warmth": clipped_feature(F.try_divide(temperature_effect, level), 1),
        "price_change": clipped_feature(
            F.col("log_price") - F.col("usual_log_price"), 0.5
        ),
        "markdown_change": markdown_change,
        "rival_premium": F.col("rival_premium"),
        "promotion": F.col("promotion"),
        "promotion_and_markdown": F.col("promotion") * markdown_change,
        "promotion_and_rhythm": F.col("promotion") * weekday_effect,
        **{
            f"weekday_{weekday}": indicator_feature(F.col("weekday") == weekday)
            for weekday in range(1, 7)
        },
    }
