"""Dashboard panels built only from stored tables, regardless of which jobs populated them.

As in `dashboard`, each row appears once per matching product dimension row. A missing or empty
table yields an empty panel. `levels` filters by risk level: all by default, none if empty.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import LARGE_INTEGER_TYPE, total
from crisper.functions.risk import RISK_COLUMN
from crisper.inputs import Inputs
from crisper.operators.columns import empty_table, union_tables
from crisper.operators.facts import filter_risk, sales_aggregates, with_product_names
from crisper.plans.fact_table import FACTS
from crisper.plans.handover import load_bundles_from_path
from crisper.plans.star_schema import (
    ALERTS,
    PRODUCTS,
    REORDERS,
    store_alerts,
    store_reorders,
    store_star_schema,
)
from crisper.reports.dashboard import kpis_by_selection, reorder_preview
from crisper.schemas import Columns
from crisper.session import run_concurrently
from crisper.sources.store import Store

NAME_COLUMNS = {"product_id": "string", "product_name": "string"}
ALERT_COLUMNS = {
    "product_id": "string",
    "stock_quantity": "bigint",
    RISK_COLUMN: "string",
}
FACT_COLUMNS = {**ALERT_COLUMNS, "units_sold": "bigint"}
REORDER_COLUMNS = {
    "product_id": "string",
    "mean_stock": "double",
    "recommended_reorder": "bigint",
}


def stored_dashboard_facts(
    spark: SparkSession, store_dir: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Return the stored facts with product names."""
    store = Store(spark, store_dir)
    facts = _join_product_names(
        store, filter_risk(_read_table_or_empty(store, FACTS, FACT_COLUMNS), levels)
    )
    return facts.select(*NAME_COLUMNS, "stock_quantity", "units_sold", RISK_COLUMN)


def stored_dashboard_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the stored alerts with product names."""
    store = Store(spark, store_dir)
    alerts = _join_product_names(
        store, _read_table_or_empty(store, ALERTS, ALERT_COLUMNS)
    )
    return alerts.select(*NAME_COLUMNS, "stock_quantity", RISK_COLUMN)


def stored_dashboard_reorders(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return the stored reorder recommendations from all appended runs, with product names."""
    store = Store(spark, store_dir)
    reorders = _join_product_names(
        store, _read_table_or_empty(store, REORDERS, REORDER_COLUMNS)
    )
    return reorders.select(*NAME_COLUMNS, "mean_stock", "recommended_reorder")


def stored_dashboard_reorder_preview(
    spark: SparkSession, store_dir: str, bars: int = 10
) -> DataFrame:
    """Build the reorder chart data from the stored recommendations."""
    return reorder_preview(stored_dashboard_reorders(spark, store_dir), bars)


def stored_dashboard_kpis(
    spark: SparkSession, store_dir: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Compute KPIs from stored facts for the given risk levels, or every selection by default."""
    store = Store(spark, store_dir)
    dim_counts = (
        _read_table_or_empty(store, PRODUCTS, NAME_COLUMNS)
        .groupBy("product_id")
        .count()
    )
    fan_out = F.coalesce("count", F.lit(1)).cast(LARGE_INTEGER_TYPE)
    totals_by_risk = (
        _read_table_or_empty(store, FACTS, FACT_COLUMNS)
        .groupBy("product_id", RISK_COLUMN)
        .agg(*sales_aggregates(), F.sum("stock_quantity").alias("stock"))
        .withColumnRenamed("fact_rows", "shown_rows")
        .join(dim_counts, "product_id", "left")
        .groupBy(RISK_COLUMN)
        .agg(
            *[
                F.sum(fan_out * F.col(name)).alias(name)
                for name in ("shown_rows", "stock", "sales_rows", "sales_units")
            ]
        )
    )
    return kpis_by_selection(totals_by_risk, levels)


def stored_dashboard_summary(
    spark: SparkSession, store_dir: str, levels: Sequence[str] | None = None
) -> DataFrame:
    """Summarize row counts, high-risk row counts and units by panel, product ID and name.

    Aggregates by product before joining names, so individual facts are not duplicated or shuffled.
    """
    store = Store(spark, store_dir)
    panels = {
        "facts": filter_risk(_read_table_or_empty(store, FACTS, ALERT_COLUMNS), levels),
        "reorders": _read_table_or_empty(store, REORDERS, REORDER_COLUMNS),
        "alerts": _read_table_or_empty(store, ALERTS, ALERT_COLUMNS),
    }
    name_counts = (
        _read_table_or_empty(store, PRODUCTS, NAME_COLUMNS)
        .groupBy(*NAME_COLUMNS)
        .count()
    )
    return (
        union_tables(
            *[df.withColumn("panel", F.lit(panel)) for panel, df in panels.items()]
        )
        .groupBy("panel", "product_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col(RISK_COLUMN) == "High").alias("high"),
            total(F.coalesce("stock_quantity", "recommended_reorder")).alias("units"),
        )
        .join(name_counts, "product_id", "left")
        .fillna({"count": 1})
        .selectExpr(
            "panel",
            *NAME_COLUMNS,
            "rows * count AS row_count",
            "high * count AS high_risk_rows",
            "units * count AS units",
        )
    )


def stored_dashboard_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    levels: Sequence[str] | None = None,
) -> DataFrame:
    """Load the raw files and handover bundles into a store and return its dashboard summary.

    Reorders computed after loading the bundles are appended to those from the initial load.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)

    def refresh_derived_tables(mode: str) -> None:
        run_concurrently(
            spark, partial(store_reorders, store, mode), partial(store_alerts, store)
        )

    store_star_schema(store, inputs.sales, inputs.perishable_lines, inputs.weather)
    refresh_derived_tables("replace")
    load_bundles_from_path(store, data_dir)
    refresh_derived_tables("append")
    return stored_dashboard_summary(spark, store.root, levels)


def _read_table_or_empty(store: Store, table: str, columns: Columns) -> DataFrame:
    """Read the given columns, filling missing ones with null. A missing table yields no rows."""
    empty = empty_table(store.spark, columns)
    return (
        union_tables(empty, store.read(table)).select(*columns)
        if store.has(table)
        else empty
    )


def _join_product_names(store: Store, rows: DataFrame) -> DataFrame:
    return with_product_names(rows, _read_table_or_empty(store, PRODUCTS, NAME_COLUMNS))
