"""Streaming alerts and metrics on the feed. Each micro-batch recomputes only the affected days."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.functions.risk import LOW_STOCK, RISK_COLUMN, is_perishable
from crisper.inputs import Inputs
from crisper.operators.facts import sales_aggregates
from crisper.operators.weather import READING_NAMES, with_daily_weather
from crisper.reports.dashboard import kpi_aggregates, kpi_sums, lot_weights
from crisper.schemas import LISTING_DAY_KEYS
from crisper.session import materialize
from crisper.sources.store import Store
from crisper.streaming.live_tables import LinesReader, maintain_current_lines
from crisper.streaming.runner import TriggerConfig

LIVE_ALERTS = "live_alerts"
DAILY_KPI_SUMS = "daily_kpi_sums"
LIVE_KPIS = "live_kpis"
ROLLING_SALES = "rolling_sales"

PERIOD_DAYS = 7


def stream_low_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    restate: bool = False,
) -> DataFrame:
    """Maintain alerts for stores with low stock of a perishable product on a hot, humid day.

    An alert is retracted if its corrected row no longer qualifies. Pass `restate` if the weather
    data has changed for days that are already stored.
    """
    store = Store(spark, store_dir)
    daily_weather = Inputs(spark, data_dir).weather_by_day

    def refresh_alerts(days: list[date], read_lines: LinesReader) -> None:
        low_stock_df = read_lines(days).filter(
            is_perishable() & (F.col("inventory_level") < LOW_STOCK)
        )
        alerts_df = with_daily_weather(low_stock_df, daily_weather).filter(
            F.col(RISK_COLUMN) == "High"
        )
        output_cols = [*LISTING_DAY_KEYS, "inventory_level", *READING_NAMES.values()]
        store.replace_partitions(
            LIVE_ALERTS, alerts_df.select(output_cols), "day", days
        )

    value_cols = ["category", "inventory_level"]
    maintain_current_lines(
        store, "alerts", data_dir, value_cols, refresh_alerts, pace, restate
    )
    return store.read(LIVE_ALERTS)


def stream_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    restate: bool = False,
) -> DataFrame:
    """Maintain the dashboard's stock and demand KPIs per risk level.

    Receipts and weather are read once at startup. Pass `restate` if they have changed.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    weights_df = materialize(lot_weights(inputs.lots, inputs.products))

    def refresh_kpis(days: list[date], read_lines: LinesReader) -> None:
        sales_df = (
            read_lines(days)
            .filter(is_perishable())
            .groupBy("product_id", "day")
            .agg(*sales_aggregates())
        )
        store.replace_partitions(
            DAILY_KPI_SUMS, kpi_sums(weights_df, sales_df, "day"), "day", days
        )
        store.write(
            LIVE_KPIS,
            store.read(DAILY_KPI_SUMS).groupBy(RISK_COLUMN).agg(*kpi_aggregates()),
        )

    value_cols = ["category", "units_sold"]
    maintain_current_lines(
        store, "kpis", data_dir, value_cols, refresh_kpis, pace, restate
    )
    return store.read(LIVE_KPIS)


def rolling_periods(lines_df: DataFrame) -> DataFrame:
    """Total rows and sales per product and 7-day window, aggregating by day before exploding."""
    daily_df = lines_df.groupBy("product_id", "day").agg(
        F.count("*").alias("row_count"), F.sum("units_sold").alias("units_sold")
    )
    period_starts = F.array(
        [F.date_sub("day", offset) for offset in range(PERIOD_DAYS)]
    )
    return (
        daily_df.withColumn("period_start", F.explode(period_starts))
        .withColumn("period_end", F.date_add("period_start", PERIOD_DAYS - 1))
        .groupBy("product_id", "period_start", "period_end")
        .agg(
            F.sum("row_count").alias("row_count"),
            total("units_sold").alias("units_sold"),
        )
    )


def stream_rolling_sales(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain rolling 7-day sales totals for each product."""
    store = Store(spark, store_dir)

    def refresh_rolling_sales(days: list[date], read_lines: LinesReader) -> None:
        period_starts = _shift_days(days, range(1 - PERIOD_DAYS, 1))
        lines_df = read_lines(_shift_days(period_starts, range(PERIOD_DAYS)))
        periods_df = rolling_periods(lines_df).filter(
            F.col("period_start").cast("string").isin(period_starts)
        )
        store.replace_partitions(
            ROLLING_SALES, periods_df, "period_start", period_starts
        )

    maintain_current_lines(
        store, "rolling", data_dir, ["units_sold"], refresh_rolling_sales, pace
    )
    return store.read(ROLLING_SALES)


def _shift_days(days: Sequence[date | str], offsets: range) -> list[str]:
    """Shift each day by each offset. Return strings, since a period may start before `date.min`."""
    return sorted(
        {str(np.datetime64(day) + offset) for day in days for offset in offsets}
    )
