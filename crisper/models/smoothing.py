"""Holt's linear exponential smoothing of each listing's sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import positive_part
from crisper.inputs import Inputs
from crisper.schemas import LISTING_KEYS


def smooth_sales(
    daily_df: DataFrame, level_weight: float = 0.3, trend_weight: float = 0.1
) -> DataFrame:
    """Compute each listing's final level and trend. The weights apply to the latest observation.

    A listing's history has at most one value per calendar day and is aggregated in the JVM.
    """

    def update_state(state: Column, observation: Column) -> Column:
        forecast = state["level"] + state["trend"]
        level = level_weight * observation["units"] + (1 - level_weight) * forecast
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    observation = F.struct("day", F.col("units_sold").cast("double").alias("units"))
    initial_state = F.struct(
        F.col("history")[0]["units"].alias("level"), F.lit(0.0).alias("trend")
    )
    remaining_history = F.slice("history", 2, F.size("history"))
    return (
        daily_df.filter(F.col("units_sold") >= 0)
        .groupBy(LISTING_KEYS)
        .agg(
            F.count("*").alias("observations"),
            F.max("day").alias("last_day"),
            F.sort_array(F.collect_list(observation)).alias("history"),
        )
        .withColumn(
            "final", F.aggregate(remaining_history, initial_state, update_state)
        )
        .select(
            *LISTING_KEYS,
            "observations",
            "last_day",
            F.col("final.level").alias("demand_level"),
            F.col("final.trend").alias("demand_trend"),
            positive_part(F.col("final.level") + F.col("final.trend")).alias(
                "next_forecast"
            ),
        )
    )


def smoothed_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-day demand per store and product from the smoothed level and trend."""
    return smooth_sales(Inputs(spark, data_dir).daily)
