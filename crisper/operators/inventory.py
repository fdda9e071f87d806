"""Cleaning and deduplication of the stores' daily inventory reports."""

from datetime import date
from statistics import median_high

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.functions.risk import is_perishable
from crisper.operators.columns import evaluated_once, missing_to_null
from crisper.operators.skew import (
    TASK,
    repartition_by_group_size,
    find_frequent_keys,
    count_rows_by_group,
    collect_hot_keys,
    probe,
)
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS

# A listing-day key may be sampled this many times from ordinary duplicates or corrections.
PROBE_HITS_THRESHOLD = 2
# Days below this fraction of the median daily row count are outliers, such as mistyped dates.
MIN_DAY_SHARE = 0.1
# A listing with no report for this many days may have been discontinued.
STALE_AFTER_DAYS = 7


def inventory_lines(raw_df: DataFrame) -> DataFrame:
    """Parse `day` and normalize missing values to null, keeping every inventory line."""
    return missing_to_null(_with_day(raw_df))


def filter_dated_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to lines with a parseable date."""
    return evaluated_once(lines_df, "day", F.col("day")).filter(
        F.col("day").isNotNull()
    )


def perishable_lines(raw_df: DataFrame) -> DataFrame:
    """Return perishable lines with a valid date, including duplicates and lines without IDs.

    The category filter runs before any cleaning to allow predicate pushdown. Missing values are
    normalized last, which makes a scan of all columns several times faster.
    """
    return missing_to_null(
        filter_dated_lines(_with_day(raw_df.filter(is_perishable())))
    )


def keyed_lines(lines_df: DataFrame) -> DataFrame:
    """Filter to lines with a non-null store, product and day."""
    return filter_dated_lines(lines_df.dropna(subset=LISTING_KEYS))


def daily_rows(lines_df: DataFrame, by_day: bool = False) -> DataFrame:
    """Keep the last line per listing and day, since later lines correct earlier ones.

    Shuffles once by listing, so downstream per-listing windows and aggregations need no shuffle.
    This is safe from skew because a listing has one row per calendar day once hot-key duplicates
    are pruned. With `by_day`, shuffles by day instead, so a day-partitioned table needs no
    second shuffle.
    """
    pruned_df = keyed_lines(flag_superseded_duplicates(lines_df)).filter(
        ~F.col("early_copy")
    )
    window = Window.partitionBy(*LISTING_KEYS).orderBy("day", "line_no")
    if by_day:
        pruned_df = repartition_by_group_size(
            pruned_df, "day", count_rows_by_group(lines_df, "day"), *LISTING_KEYS
        )
        window = Window.partitionBy("day", TASK, *LISTING_KEYS).orderBy("line_no")
    next_day = F.lead("day").over(window)
    flagged_df = pruned_df.withColumn("superseded", next_day.eqNullSafe(F.col("day")))
    return flagged_df.filter(~F.col("superseded")).select(lines_df.columns)


def flag_superseded_duplicates(lines_df: DataFrame) -> DataFrame:
    """Add `early_copy`, which flags most lines of each heavily duplicated listing-day key.

    Sampling finds these hot keys and their highest sampled line number. All earlier lines are
    known to be superseded without a shuffle. Unflagged lines may also be superseded.
    """
    max_line_no = F.max("line_no").alias("late_line")
    sample_df = probe(lines_df).dropna(subset=LISTING_DAY_KEYS)
    hot_keys = collect_hot_keys(
        find_frequent_keys(
            sample_df, LISTING_DAY_KEYS, max_line_no, more_than=PROBE_HITS_THRESHOLD
        )
    )
    if not hot_keys.num_rows:
        return lines_df.withColumn("early_copy", F.lit(False))
    cutoffs_df = lines_df.sparkSession.createDataFrame(
        hot_keys.select([*LISTING_DAY_KEYS, "late_line"])
    )
    is_superseded = F.coalesce(F.col("line_no") < F.col("late_line"), F.lit(False))
    joined_df = lines_df.join(F.broadcast(cutoffs_df), LISTING_DAY_KEYS, "left")
    return joined_df.withColumn("early_copy", is_superseded).drop("late_line")


def resolve_planning_day(lines_df: DataFrame, as_of: str = "") -> Column:
    """Return `as_of` (yyyy-MM-dd), defaulting to the latest day with sufficient report volume.

    A day with a single line qualifies only if the median daily count is also one.
    """
    if as_of:
        return F.lit(date.fromisoformat(as_of))
    daily_counts = dict(lines_df.dropna(subset="day").groupBy("day").count().collect())
    median_count = median_high(daily_counts.values()) if daily_counts else 0
    min_count = max(MIN_DAY_SHARE * median_count, min(median_count, 2))
    last_day = max(
        (day for day, count in daily_counts.items() if count >= min_count), default=None
    )
    return F.lit(last_day).cast("date")


def report_age_columns(
    planning_day: Column, last_day_col: str = "last_day"
) -> dict[str, Column]:
    """Return columns for the age of a listing's latest report and its `stale` flag."""
    age_days = F.datediff(planning_day, last_day_col)
    return {"report_age_days": age_days, "stale": age_days >= STALE_AFTER_DAYS}


def listing_row_window() -> WindowSpec:
    """Return a window partitioned by listing and ordered by day."""
    return Window.partitionBy(*LISTING_KEYS).orderBy("day")


def listing_range_window() -> WindowSpec:
    """Like `listing_row_window`, for range frames measured in calendar days."""
    return Window.partitionBy(*LISTING_KEYS).orderBy(F.unix_date("day"))


def pair_consecutive_days(daily_df: DataFrame) -> DataFrame:
    """Add the next calendar day's stock as `next_level`, dropping rows with no next-day report.

    Both inventory levels, units sold and units ordered must be non-null and non-negative.
    """
    lead_cols = {"next_day": "day", "next_level": "inventory_level"}
    paired_df = daily_df.withColumns(
        {
            name: F.lead(column).over(listing_row_window())
            for name, column in lead_cols.items()
        }
    )
    for quantity_col in (
        "inventory_level",
        "units_sold",
        "units_ordered",
        "next_level",
    ):
        paired_df = paired_df.filter(F.col(quantity_col) >= 0)
    return paired_df.filter(F.datediff("next_day", "day") == 1).drop("next_day")


def has_plausible_sales() -> Column:
    """Return whether units sold is between zero and the inventory level, inclusive."""
    return F.col("units_sold").between(0, F.col("inventory_level"))


def closing_stock() -> Column:
    """Return the units in stock at the end of the day."""
    return F.col("inventory_level") - F.col("units_sold")


def net_price() -> Column:
    """Return the discounted price, treating a null discount as zero."""
    return F.col("price") * (1 - F.coalesce("discount", F.lit(0)) / 100)


def _with_day(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumn("day", parse_date(F.col("inventory_date")))
