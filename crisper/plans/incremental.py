"""Incremental loads that update a store without rebuilding its fact table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import LARGE_INTEGER_TYPE, total
from crisper.functions.risk import RISK_COLUMN
from crisper.inputs import Inputs
from crisper.operators.columns import union_tables
from crisper.operators.facts import as_fact_groups, product_dimension
from crisper.operators.reorders import recommend_reorders
from crisper.plans.fact_table import FACTS, FactTable
from crisper.plans.star_schema import (
    DATES,
    PRODUCTS,
    REORDERS,
    store_alerts,
    store_star_schema,
)
from crisper.session import materialize, run_concurrently
from crisper.sources.store import LOAD_ID, Store


def apply_increment(
    store: Store, receipts: DataFrame, lines: DataFrame, source: str, name: str = ""
) -> int:
    """Load new receipts and inventory lines, refresh all tables, and return the load number.

    `name` defaults to `source` plus a content hash. Reloading the same rows from the same source
    is therefore idempotent, while different rows are treated as a new load.
    """
    facts = FactTable(store)
    content_hash = _content_hash(receipts, lines)
    load_no = facts.add_load(
        name or f"{source} {content_hash}", content_hash, receipts, lines
    )
    run_concurrently(
        store.spark,
        partial(_append_missing_rows, store, PRODUCTS, product_dimension(receipts)),
        partial(_append_missing_rows, store, DATES, facts.paired_dates()),
        partial(_refresh_reorders_and_alerts, facts),
    )
    return load_no


def load_increment(
    spark: SparkSession, data_dir: str, store_dir: str | None = None, load_id: str = ""
) -> DataFrame:
    """Load a folder of new receipts and inventory lines, and return the updated reorders.

    New facts are enriched with the stored weather. Any weather files in the folder are applied
    afterwards, as in `relabel_late_weather`.
    """
    inputs, facts = Inputs(spark, data_dir), FactTable(store := Store(spark, store_dir))
    weather = inputs.weather if inputs.has_weather else None
    facts.start_empty(inputs.receipts, inputs.perishable_lines, weather)
    apply_increment(
        store, inputs.receipts, inputs.perishable_lines, data_dir.rstrip("/"), load_id
    )
    uses_weather = weather is not None and facts.weather() is not None
    if uses_weather and (changed_days := facts.days_changed_by(weather)):
        facts.restate(weather, changed_days)
        _refresh_reorders_and_alerts(facts)
    return store.read(REORDERS)


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    recent_days: int = 28,
) -> DataFrame:
    """Backfill history, load recent days incrementally, and compare reorders before and after.

    Use `load_increment` for subsequent loads.
    """
    inputs, facts = Inputs(spark, data_dir), FactTable(store := Store(spark, store_dir))
    cutoff = history_cutoff(inputs, recent_days)
    recent_lot = F.coalesce(F.col("date_received") > cutoff, F.lit(False))
    recent_line = F.col("day") > cutoff
    receipts = inputs.receipts
    lines = inputs.perishable_lines

    facts.start_empty(receipts, lines, inputs.weather)
    history_load_no = apply_increment(
        store,
        receipts.filter(~recent_lot),
        lines.filter(~recent_line),
        data_dir,
        "history",
    )
    apply_increment(
        store,
        receipts.filter(recent_lot),
        lines.filter(recent_line),
        data_dir,
        "recent",
    )
    history = store.read_loads(FACTS).filter(F.col(LOAD_ID) <= history_load_no)
    return (
        store.read(REORDERS)
        .alias("after")
        .join(
            recommend_reorders(as_fact_groups(history)).alias("before"),
            "product_id",
            "left",
        )
        .select(
            "product_id",
            F.coalesce("before.fact_rows", F.lit(0)).alias("facts_before"),
            F.col("after.fact_rows").alias("facts_after"),
            F.col("before.recommended_reorder").alias("reorder_before"),
            F.col("after.recommended_reorder").alias("reorder_after"),
        )
    )


def history_cutoff(inputs: Inputs, recent_days: int = 28) -> Column:
    """Return the inclusive history cutoff: the latest inventory date minus `recent_days`."""
    latest_day = inputs.lines.agg(F.max("day")).first()[0]
    return F.date_sub(F.lit(latest_day).cast("date"), recent_days)


def relabel_late_weather(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Restate facts for dates whose weather has changed, and report the risk label changes.

    If the store has no fact table, it is first built using only the older weather file. Reorders
    and alerts are also refreshed.
    """
    inputs, facts = Inputs(spark, data_dir), FactTable(store := Store(spark, store_dir))
    weather = materialize(inputs.weather)
    if not store.has(FACTS):
        older_weather = weather.filter(F.col("file_no") == 0)
        store_star_schema(store, inputs.sales, inputs.perishable_lines, older_weather)

    group_keys = ["product_id", "date_received", RISK_COLUMN]
    days = facts.days_changed_by(weather)

    def count_stored_facts(alias: str) -> DataFrame:
        return facts.of_months(days).groupBy(group_keys).agg(F.count("*").alias(alias))

    counts_before = materialize(count_stored_facts("rows_before"))
    facts.restate(weather, days)
    _refresh_reorders_and_alerts(facts)
    return (
        union_tables(counts_before, count_stored_facts("rows_after"))
        .groupBy(group_keys)
        .agg(
            total("rows_before").alias("rows_before"),
            total("rows_after").alias("rows_after"),
        )
        .filter(F.col("rows_before") != F.col("rows_after"))
    )


def _refresh_reorders_and_alerts(facts: FactTable) -> None:
    run_concurrently(
        facts.store.spark,
        lambda: facts.store.write(REORDERS, recommend_reorders(facts.groups())),
        partial(store_alerts, facts.store),
    )


def _append_missing_rows(store: Store, table: str, rows: DataFrame) -> None:
    """Append the distinct rows that are not already in the dimension table."""
    if store.has(table):
        rows = rows.subtract(store.read(table).select(rows.columns))
    store.write(table, rows, "append")


def _content_hash(*tables: DataFrame) -> str:
    """Compute an order-independent hash of the tables' rows."""
    hashes = union_tables(*[df.select(F.xxhash64("*").alias("hash")) for df in tables])
    return str(hashes.agg(total(F.col("hash").cast(LARGE_INTEGER_TYPE))).first()[0])
