"""Reports on stock at risk of spoilage, and validation of the risk rule against actual losses."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import month_start
from crisper.functions.numbers import parse_price, positive_part, total
from crisper.functions.risk import (
    HIGH_RISK_WEATHER,
    RISK_COLUMN,
    is_perishable,
    weather_exceeds,
)
from crisper.inputs import Inputs
from crisper.operators.inventory import closing_stock, pair_consecutive_days, daily_rows
from crisper.operators.receipts import last_receipt_per_day
from crisper.operators.skew import lookup_join
from crisper.operators.weather import with_daily_weather
from crisper.schemas import LISTING_DAY_KEYS


def value_by_risk(receipts: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Compute the exact value of received stock by category, month and risk level."""
    priced_receipts = receipts.withColumn("price", parse_price(F.col("unit_price")))
    stock_value = total(F.col("stock_quantity") * F.col("price")).cast("decimal(38,2)")
    return (
        with_daily_weather(priced_receipts, weather_by_day, on="date_received")
        .groupBy("category", month_start("date_received"), RISK_COLUMN)
        .agg(
            F.count("*").alias("receipt_rows"),
            F.count_if(F.isnull("price")).alias("unpriced_rows"),
            total("stock_quantity").alias("stock_units"),
            stock_value.alias("stock_value"),
        )
    )


def stock_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the value of received perishable stock by category, month and spoilage risk."""
    inputs = Inputs(spark, data_dir)
    return value_by_risk(inputs.receipts, inputs.weather_by_day)


def with_latest_receipt(
    lines: DataFrame, receipts: DataFrame, weather_by_day: DataFrame
) -> DataFrame:
    """As-of join each perishable daily row to its product's latest receipt and that lot's risk.

    A product's receipts form non-overlapping date intervals, so each row matches at most one.
    """
    product_window = Window.partitionBy("product_id").orderBy("date_received")
    intervals = last_receipt_per_day(receipts).select(
        "product_id",
        F.col("line_no").alias("receipt_line_no"),
        "date_received",
        "stock_quantity",
        F.lead("date_received").over(product_window).alias("next_received"),
    )
    in_interval = (F.col("day") >= F.col("date_received")) & (
        F.col("next_received").isNull() | (F.col("day") < F.col("next_received"))
    )
    daily = (
        daily_rows(lines)
        .filter(is_perishable())
        .select(*LISTING_DAY_KEYS, "units_sold")
    )
    joined = lookup_join(
        daily, intervals, ["product_id"], condition=in_interval, like=lines
    )
    return with_daily_weather(joined, weather_by_day, on="date_received").select(
        *daily.columns,
        "receipt_line_no",
        "date_received",
        "stock_quantity",
        RISK_COLUMN,
    )


def facts_asof_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts without fan-out by joining each daily row to its product's latest receipt."""
    inputs = Inputs(spark, data_dir)
    return with_latest_receipt(inputs.lines, inputs.receipts, inputs.weather_by_day)


def alerts_by_threshold(
    fact_groups: DataFrame,
    temp_thresholds: Sequence[int] = (20, 25, 30),
    humidity_thresholds: Sequence[int] = (70, 80, 90),
    stock_thresholds: Sequence[int] = (5, 50, 100),
) -> DataFrame:
    """Count alerts and affected products for every threshold combination in a single pass."""
    threshold_grid = list(
        product(temp_thresholds, humidity_thresholds, stock_thresholds)
    )
    alert_counts = [
        F.sum(
            F.when(
                weather_exceeds((temperature, humidity))
                & (F.col("stock_quantity") < stock),
                F.col("fact_rows"),
            )
        ).alias(f"alerts_{index}")
        for index, (temperature, humidity, stock) in enumerate(threshold_grid)
    ]
    outcomes = [
        F.struct(
            F.lit(temperature).alias("temp_above"),
            F.lit(humidity).alias("humidity_above"),
            F.lit(stock).alias("stock_below"),
            total(f"alerts_{index}").alias("alert_rows"),
            F.count(f"alerts_{index}").alias("products"),
        )
        for index, (temperature, humidity, stock) in enumerate(threshold_grid)
    ]
    per_product = fact_groups.groupBy("product_id").agg(*alert_counts)
    return per_product.agg(F.array(outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )


def risk_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alert counts for alternative temperature, humidity and stock thresholds."""
    return alerts_by_threshold(Inputs(spark, data_dir).fact_groups)


def high_risk_periods(weather_by_day: DataFrame) -> DataFrame:
    """Return each hot, humid day with the start and end of its run of consecutive days.

    The unpartitioned window is safe because it processes at most one row per calendar day.
    """
    period_key = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    period_window = Window.partitionBy("run")
    return (
        weather_by_day.filter(weather_exceeds(HIGH_RISK_WEATHER))
        .withColumn("run", period_key)
        .select(
            "day",
            F.min("day").over(period_window).alias("spell_start"),
            F.max("day").over(period_window).alias("spell_end"),
        )
    )


def exposure_by_spell(daily: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Aggregate perishable store inventory and sales by high-risk period and category."""
    return (
        daily.filter(is_perishable())
        .join(F.broadcast(high_risk_periods(weather_by_day)), "day")
        .groupBy("spell_start", "category", "spell_end")
        .agg(
            F.count_distinct("store_id").alias("stores"),
            F.count_distinct("product_id").alias("products"),
            total("inventory_level").alias("stock_unit_days"),
            total("units_sold").alias("units_sold"),
        )
    )


def risk_spell_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the perishable stock held in stores during each period of hot, humid days."""
    inputs = Inputs(spark, data_dir)
    # Corrections only apply within a day, so other days can be filtered out before the shuffle.
    high_risk_days = inputs.weather_by_day.filter(weather_exceeds(HIGH_RISK_WEATHER))
    lines = inputs.lines.join(F.broadcast(high_risk_days), "day", "left_semi")
    return exposure_by_spell(daily_rows(lines), inputs.weather_by_day)


def losses_by_risk(daily: DataFrame, weather_by_day: DataFrame) -> DataFrame:
    """Sum next-day shortfalls and surpluses against expected stock by category and risk level."""
    loss = closing_stock() + F.col("units_ordered") - F.col("next_level")
    return (
        with_daily_weather(pair_consecutive_days(daily), weather_by_day)
        .groupBy("category", RISK_COLUMN)
        .agg(
            F.count("*").alias("nights"),
            F.sum(positive_part(loss)).alias("units_lost"),
            F.sum(positive_part(-loss)).alias("units_found"),
            F.sum("inventory_level").alias("opening_units"),
        )
    )


def stock_loss_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report overnight stock shrinkage by category and risk level to validate the risk rule."""
    inputs = Inputs(spark, data_dir)
    return losses_by_risk(inputs.daily, inputs.weather_by_day)
