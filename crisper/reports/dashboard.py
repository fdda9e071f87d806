"""Tables and KPIs for the inventory dashboard.

The dashboard joins the product dimension to show names. This join can fan out: if a product has
two dimension rows, each of its facts is displayed and counted twice.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.numbers import LARGE_INTEGER_TYPE, mean_to_hundredths, total
from crisper.functions.risk import RISK_COLUMN, RISK_LEVELS
from crisper.inputs import Inputs
from crisper.operators.facts import (
    filter_risk,
    low_stock_alerts,
    join_lots_to_inventory,
    sales_aggregates,
    with_product_names,
)
from crisper.operators.reorders import recommend_reorders


def facts_with_product_names(
    lots: DataFrame,
    inventory: DataFrame,
    products: DataFrame,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """Return facts with product names for the selected risk levels (all by default).

    Lots are filtered and enriched before the inventory join, so the facts are never shuffled.
    """
    enriched_lots = with_product_names(filter_risk(lots, levels), products)
    return join_lots_to_inventory(
        enriched_lots, inventory, carry=["product_name"]
    ).select("product_id", "product_name", "stock_quantity", "units_sold", RISK_COLUMN)


def dashboard_inventory_facts(
    spark: SparkSession, data_dir: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Return dashboard facts for `levels` (all by default). An empty selection returns no rows."""
    inputs = Inputs(spark, data_dir)
    return facts_with_product_names(
        inputs.lots, inputs.perishable_lines, inputs.products, levels
    )


def dashboard_facts_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard facts with Medium or High risk."""
    return dashboard_inventory_facts(spark, data_dir, ["Medium", "High"])


def dashboard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-risk, low-stock alerts with product names."""
    inputs = Inputs(spark, data_dir)
    alerts = facts_with_product_names(
        low_stock_alerts(inputs.lots), inputs.perishable_lines, inputs.products
    )
    return alerts.drop("units_sold")


def dashboard_reorders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder recommendations with product names."""
    inputs = Inputs(spark, data_dir)
    reorders = recommend_reorders(inputs.fact_groups).join(
        inputs.products, "product_id", "left"
    )
    return reorders.select(
        "product_id", "product_name", "mean_stock", "recommended_reorder"
    )


def reorder_preview(reorders: DataFrame, bars: int = 10) -> DataFrame:
    """Unpivot the stock and reorder quantities of the first `bars` recommendations.

    Rows are selected in product ID and name order, not ranked by quantity.
    """
    sort_cols = ["product_id", "product_name"]
    first_rows = reorders.orderBy(sort_cols).limit(bars)
    wide_df = first_rows.select(
        F.row_number().over(Window.orderBy(sort_cols)).alias("bar_no"),
        *sort_cols,
        F.col("mean_stock").alias("Stock_Quantity"),
        F.col("recommended_reorder").cast("double"),
    )
    long_df = wide_df.unpivot(["bar_no", *sort_cols], None, "measure", "quantity")
    return long_df.select("bar_no", "measure", *sort_cols, "quantity")


def dashboard_reorder_preview(
    spark: SparkSession, data_dir: str, bars: int = 10
) -> DataFrame:
    """Return the data for the dashboard's reorder chart."""
    return reorder_preview(dashboard_reorders(spark, data_dir), bars)


def lot_weights(lots: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the dashboard rows and stock each inventory line adds, per product and risk level."""
    name_counts = products.groupBy("product_id").agg(F.count("*").alias("names"))
    return (
        lots.groupBy("product_id", RISK_COLUMN)
        .agg(F.count("*").alias("lots"), F.sum("stock_quantity").alias("stock"))
        .join(name_counts, "product_id")
        .select(
            "product_id",
            RISK_COLUMN,
            (F.col("lots").cast(LARGE_INTEGER_TYPE) * F.col("names")).alias(
                "rows_per_line"
            ),
            (F.col("stock").cast(LARGE_INTEGER_TYPE) * F.col("names")).alias(
                "stock_per_line"
            ),
        )
    )


def kpi_sums(weights: DataFrame, sales: DataFrame, *by: str) -> DataFrame:
    """Compute partial KPI sums per risk level from each product's `sales_aggregates`."""
    rows_per_line = F.col("rows_per_line")
    return (
        sales.join(weights, "product_id")
        .groupBy(RISK_COLUMN, *by)
        .agg(
            F.sum(rows_per_line * F.col("fact_rows")).alias("shown_rows"),
            F.sum(F.col("stock_per_line") * F.col("fact_rows")).alias("stock"),
            F.sum(rows_per_line * F.col("sales_rows")).alias("sales_rows"),
            F.sum(rows_per_line * F.col("sales_units")).alias("sales_units"),
        )
    )


def kpi_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute KPIs from the output of `kpi_sums`."""
    return [
        total("shown_rows").cast("bigint").alias("row_count"),
        total("stock").cast("bigint").alias("total_stock"),
        mean_to_hundredths(F.sum("sales_units"), F.sum("sales_rows")).alias(
            "avg_demand"
        ),
    ]


def kpis_by_selection(
    partial_sums: DataFrame, levels: Sequence[str] | None = None
) -> DataFrame:
    """Compute KPIs from `kpi_sums` for the selected risk levels, or for every subset by default."""
    selections = [
        F.struct(
            F.lit("+".join(subset) or "none").alias("selection"),
            F.lit(level).alias(RISK_COLUMN),
        )
        for size in range(len(RISK_LEVELS) + 1)
        for subset in combinations(RISK_LEVELS, size)
        if levels is None or set(subset) == set(levels) & set(RISK_LEVELS)
        for level in subset or [""]
    ]
    high_risk_rows = total(
        F.when(F.col(RISK_COLUMN) == "High", F.col("shown_rows"))
    ).cast("bigint")
    return (
        partial_sums.sparkSession.tvf.inline(F.array(selections))
        .join(partial_sums, RISK_COLUMN, "left")
        .groupBy("selection")
        .agg(*kpi_aggregates(), high_risk_rows.alias("high_risk_items"))
        .drop("row_count")
    )


def inventory_kpis(
    lots: DataFrame, inventory: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute total stock, average demand and high-risk row count per subset of risk levels."""
    sales = inventory.groupBy("product_id").agg(*sales_aggregates())
    return kpis_by_selection(kpi_sums(lot_weights(lots, products), sales))


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs for every risk filter combination."""
    inputs = Inputs(spark, data_dir)
    return inventory_kpis(inputs.lots, inputs.perishable_lines, inputs.products)
