"""Demand reports: promotion uplift, weather correlation and store forecast accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import month_start
from crisper.functions.numbers import clamp, is_finite
from crisper.inputs import Inputs
from crisper.operators.weather import with_daily_weather
from crisper.schemas import LISTING_KEYS

MIN_CORRELATION_ROWS = 3


def forecast_errors(daily: DataFrame) -> DataFrame:
    """Compute error metrics for the stores' demand forecasts per category and month."""
    error = F.col("demand_forecast") - F.col("units_sold")
    return (
        daily.filter(F.col("units_sold").isNotNull() & is_finite("demand_forecast"))
        .groupBy("category", month_start("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("demand_forecast") < 0).alias("negative_forecasts"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("units_sold"))).alias("wape"),
        )
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accuracy of the stores' demand forecasts against actual sales."""
    return forecast_errors(Inputs(spark, data_dir).daily)


def uplift_over_ordinary_days(daily: DataFrame) -> DataFrame:
    """Compute sales lift per category, discount and promotion flag.

    The baseline is each listing's mean sales on days with no discount or promotion.
    """
    is_baseline_day = (F.col("discount") == 0) & (F.col("holiday_promotion") == 0)
    baseline = F.avg(F.when(is_baseline_day, F.col("units_sold"))).over(
        Window.partitionBy(LISTING_KEYS)
    )
    return (
        daily.filter(
            (F.col("units_sold") >= 0)
            & F.col("discount").between(0, 100)
            & F.col("holiday_promotion").isin(0, 1)
        )
        .withColumn("baseline", baseline)
        .filter(F.col("baseline") > 0)
        .groupBy("category", "discount", "holiday_promotion")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("baseline").alias("baseline_units"),
        )
        .withColumn("lift", F.col("units_sold") / F.col("baseline_units"))
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sales lift from discounts and promotions; a lift of 1 means no effect."""
    return uplift_over_ordinary_days(Inputs(spark, data_dir).daily)


def correlation_with_weather(daily: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of daily sales with temperature and humidity per product."""

    def correlate_with_sales(weather_col: str) -> Column:
        is_defined = F.count("*") >= MIN_CORRELATION_ROWS
        for col_name in ("units_sold", weather_col):
            is_defined &= F.min(col_name) < F.max(col_name)
        # Unlike `corr`, this form cannot raise a division-by-zero error in ANSI mode.
        denominator = F.stddev_pop("units_sold") * F.stddev_pop(weather_col)
        pearson = F.try_divide(F.covar_pop("units_sold", weather_col), denominator)
        return F.when(is_defined & pearson.isNotNull(), clamp(pearson, -1, 1))

    return (
        with_daily_weather(daily.dropna(subset="units_sold"), weather_by_day)
        .filter(is_finite("weather_temp") & is_finite("weather_humidity"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            correlate_with_sales("weather_temp").alias("temp_correlation"),
            correlate_with_sales("weather_humidity").alias("humidity_correlation"),
        )
    )


def weather_demand_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each product's sales correlate with temperature and humidity."""
    inputs = Inputs(spark, data_dir)
    return correlation_with_weather(inputs.daily, inputs.weather_by_day)
