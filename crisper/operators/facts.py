"""The star schema: a risk-labelled fact table with product and date dimensions.

A lot is a receipt joined to that day's weather. A fact is a lot joined to an inventory line on
product alone, regardless of store or day, with no deduplication.

Jobs that only need sums over facts use *fact groups* to avoid the many-to-many join. A fact group
is a lot with three aggregates over its facts: `fact_rows`, `sales_rows` (the count of non-null
units_sold) and `sales_units` (the sum of units_sold).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from crisper.functions.dates import format_date
from crisper.functions.risk import (
    LOW_STOCK,
    RISK_COLUMN,
    should_alert,
    stock_risk,
    weather_risk,
)
from crisper.operators.alignment import rank_rows
from crisper.operators.columns import select_available
from crisper.operators.receipts import PRODUCT_ATTRIBUTES, with_parsed_date
from crisper.operators.skew import inner_join, lookup_join
from crisper.operators.weather import READING_NAMES
from crisper.session import materialize

LOT_COLUMNS = ["category", "date_received", "stock_quantity"]
FACT_COLUMNS = [
    "product_id",
    *LOT_COLUMNS,
    "units_sold",
    *READING_NAMES.values(),
    RISK_COLUMN,
]

# A million weather rows take about 30 MB. Larger tables use a shuffle join.
MAX_BROADCAST_WEATHER_ROWS = 1_000_000


def build_facts(
    sales_df: DataFrame, inventory_df: DataFrame, weather_df: DataFrame | None = None
) -> DataFrame:
    """Build the fact table, with fallbacks for missing input columns.

    Without weather readings, risk is based on stock alone. Without a product key on both sides,
    the inputs are joined on sorted row number, and `row_id` replaces `product_id`.
    """
    if has_product_join_key(sales_df, inventory_df):
        return join_lots_to_inventory(build_lots(sales_df, weather_df), inventory_df)
    return select_available(
        _join_facts_by_rank(sales_df, inventory_df, weather_df),
        ["row_id", *FACT_COLUMNS],
    )


def join_lots_to_inventory(
    lots_df: DataFrame, inventory_df: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Join lots to inventory lines on product, passing through the lot's `carry` columns."""
    lines_df = select_available(inventory_df, ["product_id", "units_sold", "line_no"])
    return select_available(
        inner_join(lines_df, lots_df, ["product_id"]), [*FACT_COLUMNS, *carry]
    )


def build_lots(
    sales_df: DataFrame, weather_df: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Left join receipts to all weather rows for their day, if any, and add the risk level."""
    lot_cols = ["line_no", "product_id", *LOT_COLUMNS, *carry]
    lots_df = select_available(with_parsed_date(sales_df), lot_cols)
    lots_df = lots_df.withColumnRenamed("line_no", "receipt_line_no")
    if has_weather_readings(weather_df) and "date_received" in lots_df.columns:
        renames = {"day": "date_received", **READING_NAMES}
        observation = Observation()
        readings_df = weather_df.select(*renames).withColumnsRenamed(renames)
        readings_df = materialize(
            readings_df.observe(observation, F.count("*").alias("rows"))
        )
        if observation.get["rows"] <= MAX_BROADCAST_WEATHER_ROWS:
            lots_df = lots_df.join(F.broadcast(readings_df), "date_received", "left")
        else:
            lots_df = lookup_join(lots_df, readings_df, ["date_received"])
    return with_risk(lots_df)


def with_risk(df: DataFrame) -> DataFrame:
    """Add the risk level, based on weather if those columns exist and on stock otherwise."""
    has_weather = set(READING_NAMES.values()) <= set(df.columns)
    return df.withColumn(RISK_COLUMN, weather_risk() if has_weather else stock_risk())


def sales_aggregates() -> list[Column]:
    """Return the fact group aggregate expressions, for use on inventory lines or facts."""
    return [
        F.count("*").alias("fact_rows"),
        F.count("units_sold").alias("sales_rows"),
        F.sum("units_sold").alias("sales_units"),
    ]


def fact_groups(lots_df: DataFrame, inventory_df: DataFrame) -> DataFrame:
    """Build one fact group per lot that has facts, pre-aggregating inventory before the shuffle."""
    product_sales_df = inventory_df.groupBy("product_id").agg(*sales_aggregates())
    return lookup_join(lots_df, product_sales_df, ["product_id"], "inner")


def as_fact_groups(facts_df: DataFrame) -> DataFrame:
    """Convert each fact row to a fact group of size one."""
    return facts_df.withColumns(
        {
            "fact_rows": F.lit(1),
            "sales_rows": F.col("units_sold").isNotNull().cast("int"),
            "sales_units": F.col("units_sold"),
        }
    )


def product_totals(fact_groups_df: DataFrame) -> DataFrame:
    """Sum units sold over each product's facts. The total is null if all values are null."""
    return fact_groups_df.groupBy("product_id").agg(
        F.sum("sales_units").alias("total_units_sold")
    )


def product_dimension(sales_df: DataFrame) -> DataFrame:
    """Return distinct product attribute rows. A product with two prices has two rows."""
    return select_available(sales_df, ["product_id", *PRODUCT_ATTRIBUTES]).distinct()


def date_dimension(facts_df: DataFrame) -> DataFrame:
    """Return the distinct receipt dates in the given facts or fact groups."""
    has_date = "date_received" in facts_df.columns
    day = F.col("date_received") if has_date else F.lit(None).cast("date")
    days_df = facts_df.select(day.alias("day")).distinct().dropna()
    return days_df.withColumn("day_text", format_date("day"))


def low_stock_alerts(
    facts_df: DataFrame, stock_threshold: int = LOW_STOCK
) -> DataFrame:
    """Filter to low-stock, high-risk facts, keeping duplicates."""
    return facts_df.filter(should_alert(stock_threshold))


def filter_risk(df: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Filter to the given risk levels. `None` keeps all rows; an empty sequence keeps none."""
    return df if levels is None else df.filter(F.col(RISK_COLUMN).isin(list(levels)))


def with_product_names(df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Left join product names. Rows fan out if a product has several dimension rows."""
    return lookup_join(
        df, products_df.select("product_id", "product_name"), ["product_id"]
    )


def has_product_join_key(sales_df: DataFrame, inventory_df: DataFrame) -> bool:
    """Return whether both inputs have the `product_id` join key."""
    return "product_id" in sales_df.columns and "product_id" in inventory_df.columns


def has_weather_readings(weather_df: DataFrame | None) -> bool:
    """Return whether weather data is present and has the columns needed to classify risk."""
    return weather_df is not None and {"day", *READING_NAMES} <= set(weather_df.columns)


def _join_facts_by_rank(
    sales_df: DataFrame, inventory_df: DataFrame, weather_df: DataFrame | None
) -> DataFrame:
    lots_df = rank_rows(sales_df, "product_name", LOT_COLUMNS)
    facts_df = with_parsed_date(lots_df).join(
        rank_rows(inventory_df, "store_id", ["units_sold"]), "row_id"
    )
    if has_weather_readings(weather_df):
        readings_df = rank_rows(
            weather_df, "day", list(READING_NAMES)
        ).withColumnsRenamed(READING_NAMES)
        facts_df = facts_df.join(readings_df, "row_id", "left")
    return with_risk(facts_df)
