"""Store-level reorders, budget-constrained order selection and reorder backtesting."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import month_start
from crisper.functions.numbers import positive_part, total, units_to_cover
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.columns import union_tables
from crisper.operators.inventory import closing_stock, has_plausible_sales
from crisper.operators.ordering import with_running_sums
from crisper.operators.reorders import recommend_reorders
from crisper.schemas import LISTING_KEYS
from crisper.session import materialize

# Safety stock in standard deviations of demand; 1.65 covers about 95% of days.
SAFETY_FACTOR = 1.65


def listing_reorders(
    daily: DataFrame, safety_factor: float = SAFETY_FACTOR
) -> DataFrame:
    """Compute perishable listings' reorders as mean demand + safety stock - closing stock."""
    shortfall = F.col("mean_demand") + F.col("safety_stock") - F.col("closing_stock")
    return (
        daily.filter(is_perishable() & has_plausible_sales())
        .groupBy(LISTING_KEYS)
        .agg(
            F.max("day").alias("last_day"),
            F.max_by(closing_stock(), "day").alias("closing_stock"),
            F.avg("units_sold").alias("mean_demand"),
            (safety_factor * F.zeroifnull(F.stddev_samp("units_sold"))).alias(
                "safety_stock"
            ),
        )
        .withColumn("recommended_reorder", units_to_cover(shortfall))
    )


def store_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend a reorder quantity for each store and perishable product."""
    return listing_reorders(Inputs(spark, data_dir).daily)


def select_within_budget(reorders: DataFrame, budget_share: float = 0.5) -> DataFrame:
    """Greedily select whole orders to maximize units within a share of their total waste cost.

    The first pass selects orders by unit cost while they fit, which is within one order of the
    fractional knapsack optimum. The second spends the remaining budget on the cheapest unselected
    orders until none fits. Both use running sums, so no single task processes all products.
    """
    cost = F.col("waste_cost")
    candidates = materialize(
        reorders.filter(
            (F.col("status") == "optimal") & (F.col("recommended_reorder") > 0)
        )
        .select("product_id", "recommended_reorder", "mean_temp")
        .withColumn("waste_cost", F.col("recommended_reorder") * F.col("mean_temp"))
    )
    budget = budget_share * candidates.agg(total(cost)).first()[0]

    by_unit_cost = with_running_sums(
        candidates, ["mean_temp", "product_id"], {"spent": cost}
    )
    first_pass = materialize(
        by_unit_cost.withColumn("placed", F.col("spent") <= budget)
    )
    remaining_budget = budget - first_pass.filter("placed").agg(total(cost)).first()[0]

    unplaced_cost = F.when(F.col("placed"), 0).otherwise(cost)
    by_cost = with_running_sums(
        first_pass, ["waste_cost", "product_id"], {"extra": unplaced_cost}
    )
    return by_cost.select(
        "product_id",
        "recommended_reorder",
        "waste_cost",
        F.lit(budget).alias("budget"),
        (F.col("placed") | (F.col("extra") <= remaining_budget)).alias("placed"),
    )


def budgeted_reorders(
    spark: SparkSession, data_dir: str, budget_share: float = 0.5
) -> DataFrame:
    """Flag which recommended reorders to place within a waste cost budget."""
    return select_within_budget(
        recommend_reorders(Inputs(spark, data_dir).fact_groups), budget_share
    )


def monthly_backtest(lots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute each month's reorder from prior months only and compare it with actual sales.

    A product's facts are the cross join of its lots and inventory lines, so mean stock can be
    computed from lots alone and mean sales from lines alone. Running monthly sums of each side
    avoid the join.
    """
    product_month_keys = ["product_id", "month_start"]
    units_sold = F.col("units_sold")
    line_count = F.col("lines")
    actuals = (
        inventory.dropna(subset=["product_id", "units_sold"])
        .groupBy("product_id", month_start("day"), "units_sold")
        .agg(F.count("*").alias("lines"))
    )
    receipts = lots.dropna(subset=["product_id", "date_received"]).select(
        "product_id", month_start("date_received"), "stock_quantity"
    )
    monthly_totals = (
        union_tables(actuals, receipts)
        .groupBy(product_month_keys)
        .agg(
            F.sum(units_sold * line_count).alias("sales_sum"),
            F.sum(line_count).alias("sales_rows"),
            F.sum("stock_quantity").alias("stock_sum"),
            F.count("stock_quantity").alias("stock_rows"),
        )
    )
    prior_window = (
        Window.partitionBy("product_id")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mean_sales, mean_stock = (
        F.try_divide(
            F.sum(f"{metric}_sum").over(prior_window),
            F.sum(f"{metric}_rows").over(prior_window),
        )
        for metric in ("sales", "stock")
    )
    plans = (
        monthly_totals.select(
            *product_month_keys, mean_sales.alias("demand"), mean_stock.alias("stock")
        )
        .dropna()
        .withColumn(
            "recommended_reorder", units_to_cover(F.col("demand") - F.col("stock"))
        )
        .withColumn("supply", F.col("recommended_reorder") + F.col("stock"))
    )
    return (
        plans.join(actuals, product_month_keys)
        .groupBy(*product_month_keys, "recommended_reorder", "supply")
        .agg(
            F.sum(line_count).alias("outcome_rows"),
            F.sum(line_count * positive_part(units_sold - F.col("supply"))).alias(
                "short_units"
            ),
            F.sum(line_count * positive_part(F.col("supply") - units_sold)).alias(
                "surplus_units"
            ),
        )
    )


def reorder_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the reorder rule month by month against actual sales."""
    inputs = Inputs(spark, data_dir)
    return monthly_backtest(inputs.lots, inputs.perishable_lines)
