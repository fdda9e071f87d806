"""Delivery plan constraints: central supply and store capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.operators.terms import latest_valid_lines, with_shelf_life


def daily_supplies(
    central_supply: DataFrame,
    receipts: DataFrame,
    product_terms: DataFrame,
    planning_day: Column,
) -> DataFrame:
    """Return the available `supply` per product for each `day` after `planning_day`.

    If `central_supply` is empty, fall back to the received lots, splitting each evenly over its
    remaining days of shelf life. Expired lots are excluded.
    """
    if central_supply.isEmpty():
        central_supply = _unexpired_lots(receipts, product_terms, planning_day)
    valid_supply = central_supply.filter((F.col("units") > 0) & (F.col("day_no") > 0))
    day = F.date_add(planning_day, F.col("day_no")).alias("day")
    return valid_supply.groupBy("product_id", day).agg(F.sum("units").alias("supply"))


def store_capacities(declared_capacities: DataFrame, history: DataFrame) -> DataFrame:
    """Return each store's declared `capacity`, falling back to its peak opening stock."""
    daily_stock = history.groupBy("store_id", "day").agg(
        F.sum("inventory_level").alias("units")
    )
    return (
        daily_stock.groupBy("store_id")
        .agg(F.max("units").alias("fullest"))
        .join(
            latest_valid_lines(declared_capacities, "store_id", ["capacity_units"]),
            "store_id",
            "left",
        )
        .select("store_id", F.coalesce("capacity_units", "fullest").alias("capacity"))
    )


def _unexpired_lots(
    receipts: DataFrame, product_terms: DataFrame, planning_day: Column
) -> DataFrame:
    received_lots = receipts.select(
        "product_id", "date_received", "stock_quantity"
    ).filter((F.col("date_received") <= planning_day) & (F.col("stock_quantity") > 0))
    remaining_days = (
        F.col("shelf_life_days") - 1 - F.datediff(planning_day, "date_received")
    )
    return (
        with_shelf_life(received_lots, product_terms)
        .withColumn("mornings", F.least(remaining_days, "stock_quantity").cast("int"))
        .filter(F.col("mornings") > 0)
        .withColumn("day_no", F.explode(F.sequence(F.lit(1), "mornings")))
        .withColumn(
            "units", F.expr("(stock_quantity + mornings - day_no) div mornings")
        )
    )
