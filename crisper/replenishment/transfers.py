"""Plan transfers of surplus perishables between stores in a region before ordering new stock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import is_finite, positive_part
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.inventory import closing_stock, has_plausible_sales
from crisper.operators.ordering import forward_fill, with_running_sums

# Stock is only transferred within a pool: the same product, day and region.
POOL_KEYS = ["product_id", "day", "store_region"]


def closing_balances(daily: DataFrame) -> DataFrame:
    """Return closing stock minus forecast demand: positive for surplus, negative for shortage."""
    demand = positive_part(F.ceil("demand_forecast"))
    return (
        daily.filter(
            is_perishable() & has_plausible_sales() & is_finite("demand_forecast")
        )
        .dropna(subset="store_region")
        .select(*POOL_KEYS, "store_id", (closing_stock() - demand).alias("balance"))
        .filter(F.col("balance") != 0)
    )


def match_balances(balances: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Match surpluses to shortages unit by unit within each pool, largest balances first.

    Running sums map senders and receivers to intervals of cumulative units. Every transfer begins
    at an interval start, so forward-filling the sender and receiver over those starts finds all
    transfers without a cross join of stores or processing a whole pool in one task.
    `like` is a cheaper proxy DataFrame used to detect skewed pools.
    """
    is_sender = F.col("balance") > 0
    quantity = F.abs("balance")
    running_totals = with_running_sums(
        balances.withColumn("largest_first", -quantity),
        ["largest_first", "store_id"],
        {
            "given": F.when(is_sender, quantity),
            "received": F.when(~is_sender, quantity),
        },
        by=POOL_KEYS,
        like=like,
    )
    end = F.when(is_sender, F.col("given")).otherwise(F.col("received"))
    interval = F.struct("store_id", end.alias("end"))
    interval_starts = running_totals.select(
        *POOL_KEYS,
        (end - quantity).alias("start"),
        is_sender.alias("gives"),
        F.when(is_sender, interval).alias("giver"),
        F.when(~is_sender, interval).alias("receiver"),
    )
    filled = forward_fill(
        interval_starts,
        ["start", "gives"],
        ["giver", "receiver"],
        by=POOL_KEYS,
        like=like,
    )
    return (
        filled.dropna(subset=["giver", "receiver"])
        .select(
            "day",
            "product_id",
            F.col("giver.store_id").alias("from_store"),
            F.col("receiver.store_id").alias("to_store"),
            "store_region",
            (F.least("giver.end", "receiver.end") - F.col("start")).alias("units"),
        )
        .filter(F.col("units") > 0)
    )


def store_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan end-of-day transfers from overstocked to understocked stores in the same region."""
    inputs = Inputs(spark, data_dir)
    return match_balances(closing_balances(inputs.daily), like=inputs.lines)
