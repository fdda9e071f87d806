"""Detect invalid rows, reporting gaps and sales outliers in the inventory file."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.inputs import Inputs
from crisper.operators.inventory import (
    daily_rows,
    flag_superseded_duplicates,
    listing_row_window,
)
from crisper.operators.skew import lookup_join
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from crisper.session import materialize, run_concurrently
from crisper.sources.store import Store

CLEAN_INVENTORY = "clean_inventory"
QUARANTINE = "quarantined_inventory"


def add_failure_reasons(raw: DataFrame) -> DataFrame:
    """Add a `reasons` column listing each raw row's failed checks (empty for valid rows)."""
    level = F.col("inventory_level")
    sold = F.col("units_sold")
    ordered = F.col("units_ordered")
    has_ids = F.coalesce(
        (F.col("store_id") != "") & (F.col("product_id") != ""), F.lit(False)
    )
    checks = {
        "bad_date": F.col("day").isNull(),
        "missing_id": ~has_ids,
        "missing_count": level.isNull() | sold.isNull(),
        "negative_count": (level < 0) | (sold < 0) | (ordered < 0),
        "oversold": sold > level,
        "bad_price": F.col("price") <= 0,
        "bad_discount": ~F.col("discount").between(0, 100),
        "superseded": F.col("superseded"),
    }
    flagged = flag_superseded_duplicates(
        raw.withColumn("day", parse_date(F.col("inventory_date")))
    )
    known_duplicate = has_ids & F.col("early_copy")

    # Rows that need no further deduplication each get their own window partition to avoid skew.
    needs_dedup = has_ids & F.col("day").isNotNull() & ~known_duplicate
    window = Window.partitionBy(
        *LISTING_DAY_KEYS, F.when(~needs_dedup, F.col("line_no"))
    )
    superseded = (
        known_duplicate | F.lead("line_no").over(window.orderBy("line_no")).isNotNull()
    )
    reasons = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    return flagged.withColumn("superseded", superseded).select(
        *raw.columns, reasons.alias("reasons")
    )


def quarantine_inventory_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split the inventory file into `clean_inventory` and `quarantined_inventory`.

    Returns the line number and failure reasons of each quarantined row.
    """
    store = Store(spark, store_dir)
    checked = materialize(
        add_failure_reasons(Inputs(spark, data_dir).raw("store_inventory"))
    )
    is_clean = F.col("reasons") == ""
    run_concurrently(
        spark,
        lambda: store.write(CLEAN_INVENTORY, checked.filter(is_clean).drop("reasons")),
        lambda: store.write(QUARANTINE, checked.filter(~is_clean)),
    )
    return store.read(QUARANTINE).select("line_no", "reasons")


def reporting_gaps(inventory: DataFrame) -> DataFrame:
    """Find date gaps between a listing's consecutive reports and flag store-wide outages.

    The store reported on the day before the gap, so the whole gap is an outage if and only if the
    store's next report for any product falls on the day the listing resumes.
    """
    gaps = (
        daily_rows(inventory)
        .select(
            *LISTING_DAY_KEYS, F.lead("day").over(listing_row_window()).alias("resumed")
        )
        .filter(F.datediff("resumed", "day") > 1)
    )
    store_window = Window.partitionBy("store_id").orderBy("day")
    outages = (
        inventory.dropna(subset=LISTING_KEYS)
        .select("store_id", "day")
        .distinct()
        .withColumn("resumed", F.lead("day").over(store_window))
        .filter(F.datediff("resumed", "day") > 1)
        .withColumnRenamed("resumed", "store_resumed")
    )
    return lookup_join(gaps, outages, ["store_id", "day"], like=inventory).select(
        *LISTING_KEYS,
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("resumed", 1).alias("gap_end"),
        (F.datediff("resumed", "day") - 1).alias("gap_days"),
        F.col("resumed").eqNullSafe(F.col("store_resumed")).alias("store_outage"),
    )


def inventory_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a store sent no inventory rows for a product."""
    return reporting_gaps(Inputs(spark, data_dir).lines)


def outlying_sales(inventory: DataFrame, deviations: float = 5.0) -> DataFrame:
    """Return daily rows whose sales are more than `deviations` MADs from the product's median.

    The median and the median absolute deviation (MAD) are exact. Both are computed from counts per
    distinct sales value, so even the largest product only requires sorting a small histogram.
    """
    sales = (
        daily_rows(inventory)
        .dropna(subset="units_sold")
        .select(*LISTING_DAY_KEYS, "units_sold")
    )
    abs_deviation = F.abs(F.col("units_sold") - F.col("median_units"))
    outliers = (
        sales.groupBy("product_id", "units_sold")
        .count()
        .withColumn("median_units", _histogram_median(F.col("units_sold")))
        .withColumn("median_deviation", _histogram_median(abs_deviation))
        .filter(F.col("median_deviation") > 0)
        .filter(abs_deviation > deviations * F.col("median_deviation"))
    )
    flagged = lookup_join(
        sales, outliers, ["product_id", "units_sold"], "inner", like=inventory
    )
    return flagged.select(*sales.columns, "median_units", "median_deviation")


def demand_outliers(
    spark: SparkSession, data_dir: str, deviations: float = 5.0
) -> DataFrame:
    """Report per-product sales outliers that would distort reorder quantities."""
    return outlying_sales(Inputs(spark, data_dir).lines, deviations)


def _histogram_median(value: Column) -> Column:
    """Return the per-product median of `value`, weighting each row by `count`."""
    product_window = Window.partitionBy("product_id")
    twice_running_count = 2 * F.sum("count").over(product_window.orderBy(value))
    total_count = F.sum("count").over(product_window)
    lower = F.min(F.when(twice_running_count >= total_count, value)).over(
        product_window
    )
    upper = F.min(F.when(twice_running_count > total_count, value)).over(product_window)
    return lower / 2 + upper / 2
