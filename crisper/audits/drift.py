"""Detect distribution drift in inventory columns, which row-level checks cannot catch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import week_start
from crisper.functions.numbers import finite_or_null, total
from crisper.inputs import Inputs
from crisper.operators.inventory import filter_dated_lines
from crisper.operators.ordering import with_running_sums
from crisper.session import materialize

MONITORED_COLUMNS = (
    "inventory_level",
    "units_sold",
    "units_ordered",
    "demand_forecast",
    "price",
    "discount",
    "competitor_pricing",
)
BASELINE_WEEKS = 4
# Baseline deciles define bins 1 to 10; bin 0 holds missing values.
QUANTILES = 10

_SERIES_KEYS = ["week_start", "column_no"]
# `exact` breaks ties between large integers that lose precision as doubles.
_VALUE_COLUMNS = ["value", "exact"]


def weekly_drift(
    inventory: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute the population stability index (PSI) per week and column vs. the prior four weeks.

    Binning uses exact deciles without looking up their boundaries: a value's bin is derived from
    the number of baseline values below it, computed as a running sum over the distinct values.
    """
    counts = materialize(_value_counts(inventory, columns))
    non_null_count = F.when(F.isnotnull("value"), F.col("in_baseline")).otherwise(0)
    baseline_sizes = counts.groupBy(_SERIES_KEYS).agg(
        F.sum(non_null_count).alias("values")
    )
    ranked = with_running_sums(
        counts, _VALUE_COLUMNS, {"up_to": non_null_count}, by=_SERIES_KEYS
    )
    edges_below = F.expr(
        f"({QUANTILES} * (up_to - in_baseline)) div greatest(values, 1)"
    )
    bin_no = F.when(F.isnull("value"), 0).otherwise(
        1 + F.least(edges_below, F.lit(QUANTILES - 1))
    )

    # Safe to broadcast: there is only one row per calendar week and column.
    binned = ranked.join(F.broadcast(baseline_sizes), _SERIES_KEYS).withColumn(
        "bin", bin_no
    )
    histograms = (
        binned.groupBy(*_SERIES_KEYS, "bin")
        .agg(
            F.sum("in_week").alias("in_week"), F.sum("in_baseline").alias("in_baseline")
        )
        .groupBy(_SERIES_KEYS)
        .agg(
            F.sum("in_week").alias("row_count"),
            F.sum("in_baseline").alias("baseline_rows"),
            _histogram("in_week").alias("week"),
            _histogram("in_baseline").alias("baseline"),
        )
    )

    def psi_term(week_count: Column, baseline_count: Column) -> Column:
        actual = (week_count + 1) / (F.col("row_count") + QUANTILES + 1)
        expected = (baseline_count + 1) / (F.col("baseline_rows") + QUANTILES + 1)
        return (actual - expected) * F.log(actual / expected)

    psi = F.aggregate(
        F.zip_with("week", "baseline", psi_term), F.lit(0.0), lambda acc, x: acc + x
    )
    return histograms.filter("row_count > 0 AND baseline_rows > 0").select(
        "week_start",
        F.lit(list(columns))[F.col("column_no")].alias("column_name"),
        "row_count",
        "baseline_rows",
        F.col("week")[0].alias("missing_rows"),
        psi.alias("drift"),
    )


def monitor_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift (PSI) per numeric inventory column; 0.25 is a common alert threshold."""
    return weekly_drift(filter_dated_lines(Inputs(spark, data_dir).lines))


def _value_counts(inventory: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `in_week` and `in_baseline` counts per value, aggregating before exploding weeks."""
    dtypes = dict(inventory.dtypes)
    values = [
        F.struct(
            F.lit(index).alias("column_no"),
            finite_or_null(F.col(name).cast("double")).alias("value"),
            (F.col(name) if dtypes[name] == "bigint" else F.lit(0))
            .cast("bigint")
            .alias("exact"),
        )
        for index, name in enumerate(columns)
    ]
    week_offset = F.col("weeks_later")
    return (
        inventory.select(week_start("day"), F.inline(F.array(values)))
        .groupBy(*_SERIES_KEYS, *_VALUE_COLUMNS)
        .count()
        .withColumn("weeks_later", F.explode(F.lit(list(range(BASELINE_WEEKS + 1)))))
        .withColumn("week_start", F.date_add("week_start", 7 * week_offset))
        .groupBy(*_SERIES_KEYS, *_VALUE_COLUMNS)
        .agg(
            total(F.when(week_offset == 0, F.col("count"))).alias("in_week"),
            total(F.when(week_offset > 0, F.col("count"))).alias("in_baseline"),
        )
    )


def _histogram(count: str) -> Column:
    bins = range(QUANTILES + 1)
    return F.array(
        [total(F.when(F.col("bin") == bin_no, F.col(count))) for bin_no in bins]
    )
