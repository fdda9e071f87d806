"""Joint replenishment plan for all stores and perishable products over the planning horizon.

Each listing bids for deliveries in service-level tiers, from units that are almost certain to sell
up to safety stock for high-demand days. A unit earns its price if it sells, and loses its price
times the overnight spoilage rate if it does not. Bids are allocated by expected value under two
coupling constraints: each product's daily central supply, shared by all stores, and each store's
daily free capacity, shared by all its products. See `limits` for how these are derived.

The first day of the plan replaces the stores' own orders. A listing whose latest report is stale
stays in the plan with a flag; its stock is written off and it receives no deliveries.
"""

import math
from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.numbers import is_finite, positive_part
from crisper.functions.risk import map_risk_level, is_perishable
from crisper.inputs import Inputs
from crisper.operators.inventory import (
    closing_stock,
    has_plausible_sales,
    resolve_planning_day,
    report_age_columns,
)
from crisper.operators.skew import lookup_join
from crisper.operators.weather import with_daily_weather
from crisper.replenishment.allocation import AllocationLimit, allocate
from crisper.replenishment.limits import daily_supplies, store_capacities
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from crisper.session import materialize

# The demand quantile that each tier stocks up to.
SERVICE_LEVELS = (0.2, 0.5, 0.8, 0.95)
# Fraction of unsold stock that spoils overnight; use `stock_loss_by_risk` to help calibrate it.
OVERNIGHT_SPOILAGE = {"Low": 0.05, "Medium": 0.1, "High": 0.2}

_SHELF_DAY_SCHEMA = "struct<day date, spoils double, order_units bigint, opening_stock double, unsold double>"


def plan_deliveries(
    history: DataFrame,
    supplies: DataFrame,
    capacities: DataFrame,
    weather_by_day: DataFrame,
    planning_day: Column,
    horizon_days: int = 7,
    spoilage_rates: Mapping[str, float] = OVERNIGHT_SPOILAGE,
) -> DataFrame:
    """Return delivery quantities and expected stock, sales and waste per listing and future day.

    `history` holds the valid daily rows up to `planning_day`, `supplies` the `supply` per product
    and day, and `capacities` the `capacity` per store.
    """
    forecast = _spoilage_forecast(
        weather_by_day, planning_day, horizon_days, spoilage_rates
    )
    listings = materialize(
        _listing_stock_and_demand(history, planning_day).withColumn("outlook", forecast)
    )
    active = listings.filter(~F.col("stale"))
    supply_keys = ["product_id", "day"]
    bids = materialize(
        lookup_join(materialize(_build_bids(active)), supplies, supply_keys, "inner")
    )
    with_limits = lookup_join(
        bids,
        _remaining_capacity(active, bids, capacities),
        ["store_id", "day"],
        "inner",
    )
    priority = F.struct(
        (-F.col("worth")).alias("most_first"), "day", "tier", *LISTING_KEYS
    )
    allocations = allocate(
        with_limits.withColumn("priority", priority),
        ["priority"],
        AllocationLimit(supply_keys, "supply"),
        AllocationLimit(["store_id", "day"], "room"),
    )
    return _project_inventory(listings, allocations, "granted")


def joint_replenishment_plan(
    spark: SparkSession, data_dir: str, horizon_days: int = 7, as_of: str = ""
) -> DataFrame:
    """Plan deliveries for `horizon_days` days under shared supply and capacity constraints.

    The horizon starts the day after `as_of`, which defaults to the latest day with broad
    reporting coverage across stores.
    """
    inputs = Inputs(spark, data_dir)
    planning_day = resolve_planning_day(inputs.lines, as_of)
    is_valid = is_perishable() & has_plausible_sales() & (F.col("day") <= planning_day)
    metric_cols = ["inventory_level", "units_sold", "price"]
    history = inputs.daily.filter(is_valid).select(*LISTING_DAY_KEYS, *metric_cols)
    supplies = daily_supplies(
        inputs.optional("central_supply"),
        inputs.receipts,
        inputs.optional("product_terms"),
        planning_day,
    )
    # Unlike checkpointing, caching preserves the partitioning by listing.
    history.persist()
    try:
        capacities = store_capacities(inputs.optional("store_capacity"), history)
        weather = inputs.weather_by_day
        return plan_deliveries(
            history, supplies, capacities, weather, planning_day, horizon_days
        )
    finally:
        history.unpersist()


def _spoilage_forecast(
    weather_by_day: DataFrame,
    planning_day: Column,
    horizon_days: int,
    spoilage_rates: Mapping[str, float],
) -> Column:
    """Return a sorted array of the horizon's days and their weather-based spoilage rates."""
    offsets = weather_by_day.sparkSession.range(1, horizon_days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(planning_day, F.col("id").cast("int")).alias("day")
    )
    entry = F.struct("day", map_risk_level(spoilage_rates).alias("spoils"))
    return (
        with_daily_weather(days, weather_by_day)
        .agg(F.sort_array(F.collect_list(entry)))
        .scalar()
    )


def _listing_stock_and_demand(history: DataFrame, planning_day: Column) -> DataFrame:
    """Return each listing's stock, price and logistic demand distribution (mean and scale)."""
    valid_price_day = F.when((F.col("price") > 0) & is_finite("price"), F.col("day"))
    scale = F.stddev_samp("units_sold") * math.sqrt(3) / math.pi
    return (
        history.groupBy(LISTING_KEYS)
        .agg(
            F.max("day").alias("last_day"),
            F.max_by(closing_stock(), "day").cast("double").alias("stock"),
            F.coalesce(F.max_by("price", valid_price_day), F.lit(1.0)).alias("price"),
            F.avg("units_sold").alias("demand"),
            F.greatest(scale, F.lit(1e-6)).alias("scale"),
        )
        .withColumns(report_age_columns(planning_day))
        .withColumn("stock", F.when(F.col("stale"), 0.0).otherwise(F.col("stock")))
    )


def _remaining_capacity(
    listings: DataFrame, bids: DataFrame, capacities: DataFrame
) -> DataFrame:
    """Return free capacity per store and day, assuming all earlier bids are fully allocated."""
    return (
        _project_inventory(listings, bids, "units")
        .groupBy("store_id", "day")
        .agg(F.sum(F.col("opening_stock") - F.col("order_units")).alias("carried"))
        .join(capacities, "store_id")
        .select(
            "store_id",
            "day",
            F.floor(F.col("capacity") - F.col("carried")).alias("room"),
        )
    )


def _build_bids(listings: DataFrame) -> DataFrame:
    """Build a bid per listing, day and tier for the incremental units over the lower tiers."""
    tiers = [
        F.struct(
            F.lit(tier).alias("tier"),
            F.lit(math.log(level / (1 - level))).alias("scales_above_mean"),
            F.lit(1 - (prev_level + level) / 2).alias("sells"),
        )
        for tier, (prev_level, level) in enumerate(pairwise((0, *SERVICE_LEVELS)))
    ]
    target_stock = F.col("demand") + F.col("scales_above_mean") * F.col("scale")
    projection = _simulate(
        lambda carryover, _: F.greatest(F.rint(target_stock - carryover), F.lit(0))
    )
    lower_tiers_window = (
        Window.partitionBy(LISTING_DAY_KEYS)
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    units = F.col("order_units") - F.zeroifnull(
        F.max("order_units").over(lower_tiers_window)
    )
    expected_value = F.col("price") * (
        F.col("sells") - (1 - F.col("sells")) * F.col("spoils")
    )
    return (
        listings.select("*", F.inline(F.array(tiers)))
        .select(*LISTING_KEYS, "price", "tier", "sells", F.inline(projection))
        .select(
            *LISTING_DAY_KEYS,
            "tier",
            units.alias("units"),
            expected_value.alias("worth"),
        )
        .filter((F.col("units") > 0) & (F.col("worth") > 0))
    )


def _project_inventory(
    listings: DataFrame, deliveries: DataFrame, units: str
) -> DataFrame:
    """Project each listing's daily stock, sales, shortage and waste for the given deliveries."""
    delivery_list = F.collect_list(F.struct("day", F.col(units).alias("units"))).alias(
        "deliveries"
    )

    def sum_delivered_units(_: Column, day: Column) -> Column:
        units_due = F.filter("deliveries", lambda delivery: delivery["day"] == day)[
            "units"
        ]
        return F.coalesce(
            F.aggregate(units_due, F.lit(0).cast("bigint"), lambda acc, x: acc + x),
            F.lit(0),
        )

    return (
        listings.join(
            deliveries.groupBy(LISTING_KEYS).agg(delivery_list), LISTING_KEYS, "left"
        )
        .select(
            *LISTING_KEYS,
            "demand",
            "report_age_days",
            "stale",
            F.inline(_simulate(sum_delivered_units)),
        )
        .select(
            *LISTING_DAY_KEYS,
            "order_units",
            "opening_stock",
            (F.col("opening_stock") - F.col("unsold")).alias("expected_sales"),
            positive_part(
                F.col("demand") - F.col("opening_stock") + F.col("unsold")
            ).alias("expected_short"),
            (F.col("unsold") * F.col("spoils")).alias("expected_waste"),
            "report_age_days",
            "stale",
        )
    )


def _simulate(order: Callable[[Column, Column], Column]) -> Column:
    """Simulate a listing's inventory over the horizon and return an array of daily states.

    `order` takes the carryover stock and the day, and returns the delivery quantity.
    """

    def simulate_day(states: Column, forecast: Column) -> Column:
        prev_state = F.try_element_at(states, F.lit(-1))
        carryover = F.coalesce(
            prev_state["unsold"] * (1 - prev_state["spoils"]), F.col("stock")
        )
        units = order(carryover, forecast["day"]).cast("bigint")
        opening = carryover + units
        state = F.struct(
            forecast["day"],
            forecast["spoils"],
            units,
            opening,
            _expected_unsold(opening),
        )
        return F.array_append(states, state.cast(_SHELF_DAY_SCHEMA))

    return F.aggregate(
        "outlook", F.array().cast(f"array<{_SHELF_DAY_SCHEMA}>"), simulate_day
    )


def _expected_unsold(stock: Column) -> Column:
    """Return E[max(stock - demand, 0)] under logistic demand, capped at `stock`."""
    surplus = stock - F.col("demand")
    scale = F.col("scale")
    softplus = F.greatest(surplus, F.lit(0)) + scale * F.log1p(
        F.exp(-F.abs(surplus) / scale)
    )
    return F.least(softplus, stock)
