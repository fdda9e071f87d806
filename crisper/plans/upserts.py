"""Upsert current-state tables and build the product attribute history (SCD Type 2)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.operators.promotions import customers_with_targets
from crisper.operators.receipts import PRODUCT_ATTRIBUTES, last_receipt_per_day
from crisper.schemas import LISTING_DAY_KEYS, STOCK_REPORT_SCHEMA
from crisper.sources.latest_rows import LatestRows
from crisper.sources.store import Store
from crisper.streaming.feed import VERSION_COLUMNS, current_versions, feed_rows

DAILY_INVENTORY = "daily_inventory"
CURRENT_PRODUCTS = "current_products"
COMPARED_VALUES = ["inventory_level", "units_sold", "units_ordered", "price"]


def merge_corrections(store: Store, changes: DataFrame) -> None:
    """Upsert current feed rows into the daily inventory, rewriting only affected day partitions.

    Each row stores its source message version and is only replaced by a later one. The merge is
    therefore idempotent: replaying the same changes also preserves the original `outcome`.
    """
    oldest_first = [F.asc_nulls_first(name) for name in (*VERSION_COLUMNS, "outcome")]
    version_window = Window.partitionBy(*LISTING_DAY_KEYS).orderBy(*oldest_first)
    values = F.struct(*COMPARED_VALUES)
    previous_values = F.lag(values).over(version_window)
    outcome = F.coalesce(
        "outcome",
        F.when(previous_values.isNull(), "inserted")
        .when(previous_values == values, "unchanged")
        .otherwise("updated"),
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        is_latest = F.lead(F.lit(True)).over(version_window).isNull()
        flagged_df = df.withColumns({"outcome": outcome, "_newest": is_latest})
        return flagged_df.filter("_newest").drop("_newest")

    null_outcome = F.lit(None).cast("string").alias("outcome")
    incoming = changes.select(
        "day", *STOCK_REPORT_SCHEMA, *VERSION_COLUMNS, null_outcome
    )
    store.merge(DAILY_INVENTORY, incoming, "day", get_latest_records)


def upsert_inventory_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the live feed into the daily inventory, seeding it from the batch file if missing."""
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    if not store.has(DAILY_INVENTORY):
        target = inputs.daily_by_day.select(
            "day", *STOCK_REPORT_SCHEMA, F.lit("kept").alias("outcome")
        )
        store.write_unshuffled(DAILY_INVENTORY, target, "replace", ["day"])
    merge_corrections(store, current_versions(feed_rows(inputs.raw("chunk_messages"))))
    return store.read(DAILY_INVENTORY).select(
        *LISTING_DAY_KEYS, *COMPARED_VALUES, "outcome"
    )


def upsert_products(store: Store, batches: Iterable[DataFrame]) -> DataFrame:
    """Upsert batches of receipts into the current products table and return it.

    The latest receipt per product is kept, so batch order and replays do not affect the result.
    """
    order_columns = ["date_received", "line_no"]
    products = LatestRows(store, CURRENT_PRODUCTS, ["product_id"], order_columns)
    for receipts in batches:
        changes = receipts.select("product_id", *PRODUCT_ATTRIBUTES, *order_columns)
        products.upsert(changes.dropna(subset="product_id"))
    return products.read()


def upsert_product_dimension(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the folder's receipts into the current products table (one row per product)."""
    return upsert_products(Store(spark, store_dir), [Inputs(spark, data_dir).receipts])


def attribute_versions(receipts: DataFrame) -> DataFrame:
    """Build contiguous, non-overlapping versions of each product's name, category and price."""
    window = Window.partitionBy("product_id").orderBy("date_received")
    attributes = F.struct(*PRODUCT_ATTRIBUTES)
    has_changed = ~attributes.eqNullSafe(F.lag(attributes).over(window))
    changes = (
        last_receipt_per_day(receipts)
        .withColumn("changed", has_changed)
        .filter("changed")
    )
    return changes.select(
        "product_id",
        F.row_number().over(window).alias("version_no"),
        *PRODUCT_ATTRIBUTES,
        F.col("date_received").alias("valid_from"),
        F.lead("date_received").over(window).alias("valid_to"),
    )


def product_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product history, so each fact can join to exactly one version."""
    return attribute_versions(Inputs(spark, data_dir).receipts)


def merge_promo_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join promotion customers with the next campaign's targets on customer ID."""
    inputs = Inputs(spark, data_dir)
    return customers_with_targets(
        inputs.raw("promo_customers"), inputs.raw("promo_targets")
    )
