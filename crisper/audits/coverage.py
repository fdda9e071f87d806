"""Coverage audits between inputs: sales vs. inventory, receipts vs. weather, feed vs. batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.columns import union_tables
from crisper.operators.inventory import daily_rows
from crisper.operators.receipts import PRODUCT_ATTRIBUTES
from crisper.schemas import LISTING_DAY_KEYS
from crisper.session import materialize
from crisper.streaming.feed import current_versions, feed_rows

RECONCILED_COUNTS = ["inventory_level", "units_sold", "units_ordered"]


def join_sizes(sales: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return each product's row counts on both sides of the join and in the join output."""
    receipt_counts = sales.groupBy("product_id", *PRODUCT_ATTRIBUTES).agg(
        F.count("*").alias("receipts")
    )
    inventory_counts = inventory.groupBy("product_id").agg(F.count("*").alias("lines"))
    receipt_rows = F.col("receipt_rows")
    inventory_rows = F.col("inventory_rows")
    id_is_null = F.isnull("product_id")
    status = (
        F.when(id_is_null, "no_id")
        .when(inventory_rows == 0, "receipts_only")
        .when(receipt_rows == 0, "inventory_only")
        .otherwise("matched")
    )
    return (
        union_tables(receipt_counts, inventory_counts)
        .groupBy("product_id")
        .agg(
            total("receipts").alias("receipt_rows"),
            total("lines").alias("inventory_rows"),
            F.count("receipts").alias("dim_rows"),
        )
        .withColumn(
            "joined_rows",
            F.when(id_is_null, 0).otherwise(receipt_rows * inventory_rows),
        )
        .withColumn("status", status)
    )


def product_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report dropped rows and fan-out in the join between sales and inventory."""
    inputs = Inputs(spark, data_dir)
    return join_sizes(inputs.sales, inputs.perishable_lines)


def weather_coverage(receipts: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the weather coverage status of each receipt date and each day in the weather range."""
    reading_counts = weather.groupBy("day", "meantemp", "humidity").agg(
        F.count("*").alias("lines")
    )
    date_range = weather.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    ).select(F.date_add("first", "offset").alias("day"))
    receipt_counts = receipts.groupBy(F.col("date_received").alias("day")).agg(
        F.count("*").alias("receipts")
    )
    status = (
        F.when(F.count("lines") == 0, "missing")
        .when(F.sum("lines") == 1, "single")
        .when(F.count("lines") == 1, "repeated")
        .otherwise("conflicting")
    )
    return (
        union_tables(calendar, reading_counts, receipt_counts)
        .dropna(subset="day")
        .groupBy("day")
        .agg(
            total("lines").alias("weather_rows"),
            total("receipts").alias("receipt_rows"),
            status.alias("status"),
        )
    )


def weather_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days where missing or duplicate weather rows silently mislabel or duplicate facts."""
    inputs = Inputs(spark, data_dir)
    return weather_coverage(inputs.receipts, inputs.weather)


def compare_sides(inventory: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare perishable rows in the feed and batch per store and day, for days present in both.

    The number of distinct days is bounded by the calendar, so they are broadcast. Batch days absent
    from the feed (most of the history) are filtered out before any shuffle.
    """

    def select_counts(df: DataFrame, name: str) -> DataFrame:
        counts = F.struct(*RECONCILED_COUNTS).alias(name)
        return df.filter(is_perishable()).select(*LISTING_DAY_KEYS, counts)

    def filter_common_days(df: DataFrame, other: DataFrame) -> DataFrame:
        return df.join(F.broadcast(other.select("day").distinct()), "day", "left_semi")

    feed = materialize(select_counts(current_versions(feed_rows(messages)), "feed"))
    batch = materialize(
        select_counts(daily_rows(filter_common_days(inventory, feed)), "batch")
    )
    return (
        batch.join(filter_common_days(feed, batch), LISTING_DAY_KEYS, "full")
        .groupBy("store_id", "day")
        .agg(
            F.count_if(F.isnull("feed")).alias("batch_only"),
            F.count_if(F.isnull("batch")).alias("feed_only"),
            F.count_if(F.col("batch") == F.col("feed")).alias("equal_rows"),
            F.count_if(F.col("batch") != F.col("feed")).alias("differing_rows"),
            (total("feed.units_sold") - total("batch.units_sold")).alias(
                "units_difference"
            ),
        )
    )


def reconcile_feed_with_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the live feed with the batch inventory file."""
    inputs = Inputs(spark, data_dir)
    return compare_sides(inputs.lines, inputs.raw("chunk_messages"))
