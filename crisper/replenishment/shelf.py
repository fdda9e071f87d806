"""Store inventory metrics over time: days of cover, stockouts, deliveries and expiry.

Daily rows are processed per listing, so group size is bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import month_start
from crisper.functions.numbers import positive_part, total
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.inventory import (
    closing_stock,
    pair_consecutive_days,
    has_plausible_sales,
    listing_range_window,
    listing_row_window,
)
from crisper.operators.terms import SHELF_LIFE_DAYS
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS


def cover_by_day(daily: DataFrame, window_days: int = 7) -> DataFrame:
    """Divide each day's stock by the rolling mean of sales over `window_days` calendar days."""
    rolling_window = listing_range_window().rangeBetween(1 - window_days, 0)
    mean_sales = F.avg("units_sold").over(rolling_window)
    return daily.select(
        *LISTING_DAY_KEYS,
        F.count("units_sold").over(rolling_window).cast("int").alias("days_observed"),
        mean_sales.alias("mean_units"),
        F.when(mean_sales > 0, F.col("inventory_level") / mean_sales).alias(
            "cover_days"
        ),
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each listing's stock would last at the past week's sales rate."""
    return cover_by_day(Inputs(spark, data_dir).daily)


def sold_out_runs(daily: DataFrame) -> DataFrame:
    """Find runs of consecutive stockout days and estimate lost sales from the demand forecast."""
    unmet_demand = positive_part(F.col("demand_forecast") - F.col("units_sold"))
    return _aggregate_consecutive_days(
        daily.filter(F.col("units_sold") >= F.col("inventory_level")),
        F.sum("units_sold").alias("units_sold"),
        total(unmet_demand).alias("lost_units"),
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of consecutive stockout days per store and product."""
    return sold_out_runs(Inputs(spark, data_dir).daily)


def idle_runs(daily: DataFrame, min_days: int = SHELF_LIFE_DAYS) -> DataFrame:
    """Find runs of at least `min_days` with perishable stock but no sales, and sum their orders."""
    is_idle = (
        is_perishable() & (F.col("inventory_level") > 0) & (F.col("units_sold") == 0)
    )
    episodes = _aggregate_consecutive_days(
        daily.filter(is_idle),
        F.min("inventory_level").alias("idle_units"),
        total(positive_part(F.col("units_ordered"))).alias("units_ordered"),
    )
    return episodes.filter(F.col("episode_days") >= min_days)


def idle_stock_episodes(
    spark: SparkSession, data_dir: str, min_days: int = SHELF_LIFE_DAYS
) -> DataFrame:
    """Report delisting candidates: perishables unsold for `min_days` (default: the shelf life)."""
    return idle_runs(Inputs(spark, data_dir).daily, min_days)


def delivery_reliability(daily: DataFrame) -> DataFrame:
    """Count verifiable orders per store and month, and those that did not raise next-day stock."""
    is_missed = F.col("next_level") <= closing_stock()
    return (
        pair_consecutive_days(daily)
        .filter((F.col("units_ordered") > 0) & has_plausible_sales())
        .groupBy("store_id", month_start("day"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_missed).alias("missed_orders"),
            F.sum("units_ordered").alias("units_ordered"),
            total(F.when(is_missed, F.col("units_ordered"))).alias("missed_units"),
        )
    )


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inferred missed deliveries per store, which the reorder rules do not account for."""
    return delivery_reliability(Inputs(spark, data_dir).daily)


def expiry_ledger(
    daily: DataFrame, shelf_life_days: int = SHELF_LIFE_DAYS
) -> DataFrame:
    """Split each perishable listing's received units into sold, expired and remaining under FIFO.

    Units leave in arrival order, so the cumulative outflow (`gone`) fully describes the inventory
    state. Each day it advances to at least the cumulative units past their shelf life (`stale`),
    then increases by that day's sales, capped at the cumulative arrivals (`arrived`).
    """

    def clip_at_zero(col_name: str) -> Column:
        return F.greatest(col_name, F.lit(0))

    def cumulative_arrivals(days_ago: int) -> Column:
        prior_window = listing_range_window().rangeBetween(
            Window.unboundedPreceding, -days_ago - 1
        )
        has_started = (
            F.datediff("day", F.first("day").over(listing_row_window())) >= days_ago
        )
        initial_stock = F.first(clip_at_zero("inventory_level")).over(
            listing_row_window()
        )
        prior_orders = F.sum(clip_at_zero("units_ordered")).over(prior_window)
        return F.when(has_started, initial_stock).otherwise(0) + F.zeroifnull(
            prior_orders
        )

    def apply_expiry_and_sales(state: Column, day: Column) -> Column:
        outflow = F.greatest(state["gone"], day["stale"])
        consumed = F.least(day["sold"], day["arrived"] - outflow)
        return F.struct(
            (outflow + consumed).alias("gone"), (state["used"] + consumed).alias("used")
        )

    daily_flows = daily.filter(is_perishable()).select(
        *LISTING_DAY_KEYS,
        clip_at_zero("units_sold").alias("sold"),
        clip_at_zero("units_ordered").alias("ordered"),
        cumulative_arrivals(0).alias("arrived"),
        cumulative_arrivals(shelf_life_days).alias("stale"),
        cumulative_arrivals(shelf_life_days - 1).alias("stale_tonight"),
    )
    history = F.sort_array(F.collect_list(F.struct("day", "sold", "arrived", "stale")))
    zero = F.lit(0).cast("bigint")
    initial_state = F.struct(zero.alias("gone"), zero.alias("used"))
    ledger = daily_flows.groupBy(LISTING_KEYS).agg(
        F.aggregate(history, initial_state, apply_expiry_and_sales).alias("shelf"),
        F.max(F.col("arrived") + F.col("ordered")).alias("units_received"),
        F.max("stale_tonight").alias("stale"),
        F.sum("sold").alias("sold"),
    )
    outflow = F.greatest("shelf.gone", "stale")
    consumed = F.col("shelf.used")
    return ledger.select(
        *LISTING_KEYS,
        "units_received",
        consumed.alias("units_used"),
        (outflow - consumed).alias("units_expired"),
        (F.col("units_received") - outflow).alias("units_left"),
        (F.col("sold") - consumed).alias("units_unmatched"),
    )


def fifo_expiry_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the perishable units that expired unsold per listing, assuming FIFO."""
    return expiry_ledger(Inputs(spark, data_dir).daily)


def _aggregate_consecutive_days(daily: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Aggregate each listing's runs of consecutive calendar days (gaps and islands)."""
    return (
        daily.withColumn(
            "run", F.date_sub("day", F.row_number().over(listing_row_window()))
        )
        .groupBy(*LISTING_KEYS, "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("episode_days"),
            *agg_exprs,
        )
        .drop("run")
    )
