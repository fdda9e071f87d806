"""Export the star schema as a JSON bundle and load bundles from external sources."""

import logging
from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import format_date
from crisper.functions.risk import RISK_COLUMN
from crisper.inputs import Inputs
from crisper.operators.columns import empty_table, select_available, union_tables
from crisper.operators.facts import (
    build_facts,
    build_lots,
    date_dimension,
    fact_groups,
    has_product_join_key,
    product_dimension,
    product_totals,
    with_risk,
)
from crisper.operators.quality import failed_checks
from crisper.plans.fact_table import FACTS, FactTable
from crisper.plans.preprocess import write_transform_inputs
from crisper.plans.star_schema import (
    ALERTS,
    DATES,
    PRODUCTS,
    REORDERS,
    read_transform_inputs,
    store_alerts,
    store_quality_report,
    store_reorders,
)
from crisper.session import materialize, run_concurrently, work_folder
from crisper.sources import files
from crisper.sources.bundles import (
    SECTIONS,
    find_exports,
    is_entry,
    read_bundle_files,
    read_bundle_section,
    read_bundle_status,
    read_export,
    parse_section_entries,
    split_payloads,
    write_bundle,
)
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import Store

log = logging.getLogger(__name__)

SECTION_TABLES = {"fact": FACTS, "dim_products": PRODUCTS, "dim_dates": DATES}
UNUSABLE_BUNDLES = "unusable_bundles"
CLOSING_SUMMARY_SCHEMA = {
    "product_id": "string",
    "fact_rows": "bigint",
    "recommended_reorder": "bigint",
    "alert_rows": "bigint",
    "missing_stock_rows": "bigint",
    "quality_passed": "boolean",
}
STAR_ROW_SCHEMA = {
    "table_name": "string",
    "product_id": "string",
    "product_name": "string",
    "category": "string",
    "unit_price": "string",
    "date_received": "date",
    "stock_quantity": "bigint",
    "units_sold": "bigint",
    "weather_temp": "double",
    "weather_humidity": "double",
    RISK_COLUMN: "string",
}


def export_processed(
    spark: SparkSession,
    processed_dir: str,
    bundle_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Export a processed folder's star schema as a bundle and return a per-product summary.

    A missing input sets the status to `fallback`; missing sales produce an empty bundle. If
    `store_dir` is set, the facts are also appended to that store; append failures are only logged.
    """
    bundle_dir = bundle_dir or work_folder(spark, "bundle")
    sections = _export_bundle(ProcessedFolder(spark, processed_dir), bundle_dir)
    if store_dir and sections:
        try:
            FactTable(Store(spark, store_dir)).append(sections["fact"])
        except Exception:
            log.exception(
                "the bundle is complete, but its facts did not reach %s", store_dir
            )
    return _bundle_summary(spark, bundle_dir)


def export_result_bundle(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Preprocess the raw inputs, then export them as a JSON bundle with `export_processed`."""
    processed = ProcessedFolder(spark, codec=files.SNAPPY)
    write_transform_inputs(Inputs(spark, data_dir), processed)
    return export_processed(spark, processed.path, bundle_dir, store_dir)


def load_bundles(store: Store, bundles: DataFrame) -> dict[str, int]:
    """Append bundle entries to the star schema and return the loaded row count per table.

    IDs of bundles that are not a single complete JSON object are written to `unusable_bundles`.
    Risk is recomputed from each fact's weather. Nothing is written if there are no bundles.
    """
    payloads = materialize(split_payloads(bundles))
    entry_counts = [
        F.sum(F.array_size(F.filter(section, is_entry))).alias(table)
        for section, table in SECTION_TABLES.items()
    ]
    counts = payloads.agg(
        F.count("*").alias("bundles"),
        F.count_if(~F.col("usable")).alias(UNUSABLE_BUNDLES),
        *entry_counts,
    ).first()
    tables = _parse_payload_tables(payloads)
    if counts["bundles"]:
        _append_tables(store, tables)
    loaded_counts = {table: counts[table] or 0 for table in tables}
    log.info("rows loaded from %d bundles: %s", counts["bundles"], loaded_counts)
    return loaded_counts


def load_bundles_from_path(store: Store, folder: str) -> dict[str, int]:
    """Append all bundles at a path to the star schema and return the loaded row count per table.

    The path is either an exported bundle or a folder containing exported bundles, standalone JSON
    files or a `handover_bundles` table. Exports retain their risk labels. All exports are validated
    before any write, so an incomplete export leaves the store unchanged.
    """
    exports = {
        path: read_export(store.spark, path)
        for path in find_exports(store.spark, folder)
    }
    loaded_counts = Counter()
    if folder not in exports:
        loaded_counts.update(
            load_bundles(store, _read_handover_bundles(store.spark, folder))
        )
    for path, (sections, counts) in exports.items():
        _append_tables(
            store, {SECTION_TABLES[name]: df for name, df in sections.items()}
        )
        loaded_counts.update(
            {SECTION_TABLES[name]: count for name, count in counts.items()}
        )
        log.info("rows loaded from %s: %s", path, counts)
    return dict(loaded_counts)


def load_result_bundles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load exported or external bundles and return the stored facts with lineage columns."""
    store = Store(spark, store_dir)
    load_bundles_from_path(store, data_dir)
    fields = {name: data_type for name, (_, data_type) in SECTIONS["fact"].items()}
    facts = empty_table(spark, {"bundle_id": "bigint", "entry_no": "int", **fields})
    return (union_tables(facts, store.read(FACTS)) if store.has(FACTS) else facts).drop(
        RISK_COLUMN
    )


def export_and_load_processed(
    spark: SparkSession,
    processed_dir: str,
    bundle_dir: str | None = None,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Export a processed folder, load the bundle into a store, and run the post-load steps.

    Returns the store's distinct fact and dimension rows, with their occurrence counts in `copies`.
    """
    store = Store(spark, store_dir)
    bundle_dir = bundle_dir or work_folder(spark, "bundle")
    _export_bundle(ProcessedFolder(spark, processed_dir), bundle_dir)
    load_bundles_from_path(store, bundle_dir)
    _finalize_store(store, strict)
    tables = [
        store.read(table)
        .withColumnRenamed("day", "date_received")
        .withColumn("table_name", F.lit(table))
        for table in SECTION_TABLES.values()
    ]
    combined_df = union_tables(empty_table(spark, STAR_ROW_SCHEMA), *tables)
    return combined_df.groupBy(*STAR_ROW_SCHEMA).agg(F.count("*").alias("copies"))


def handover_round_trip_run(
    spark: SparkSession,
    data_dir: str,
    bundle_dir: str | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Preprocess the raw inputs, then load them into a store with `export_and_load_processed`."""
    processed = ProcessedFolder(spark, codec=files.SNAPPY)
    write_transform_inputs(Inputs(spark, data_dir), processed)
    return export_and_load_processed(spark, processed.path, bundle_dir, store_dir)


def bundle_to_alerts_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load bundles, recommend reorders, generate alerts and run data quality checks.

    Returns per-product metrics from the stored tables, with the overall quality result.
    """
    store = Store(spark, store_dir)
    load_bundles_from_path(store, data_dir)
    if not store.has(FACTS):
        return empty_table(spark, CLOSING_SUMMARY_SCHEMA)
    failures = _finalize_store(store, strict)
    combined_df = union_tables(
        store.read(FACTS).select(
            "product_id", F.isnull("stock_quantity").alias("lacks_stock")
        ),
        store.read(REORDERS).select("product_id", "recommended_reorder"),
        store.read(ALERTS).select("product_id", F.lit(True).alias("is_alert")),
    )
    return combined_df.groupBy("product_id").agg(
        F.count("lacks_stock").alias("fact_rows"),
        F.max("recommended_reorder").alias("recommended_reorder"),
        F.count("is_alert").alias("alert_rows"),
        F.count_if("lacks_stock").alias("missing_stock_rows"),
        F.lit(not failures).alias("quality_passed"),
    )


def _finalize_store(store: Store, strict: bool) -> list[str]:
    """Write reorders, alerts and the quality report, and return the names of the failed checks."""
    steps = (store_reorders, store_alerts, partial(store_quality_report, strict=strict))
    *_, report = run_concurrently(
        store.spark, *[partial(step, store) for step in steps]
    )
    failures = failed_checks(report)
    log.info("quality verdict: %s", f"failed {failures}" if failures else "passed")
    return failures


def _export_bundle(processed: ProcessedFolder, bundle_dir: str) -> dict[str, DataFrame]:
    """Export a processed folder as a bundle and return its sections (empty without sales)."""
    if not files.exists(processed.spark, processed.path):
        raise FileNotFoundError(f"there is no folder {processed.path}")
    if missing := [
        name for name in ("sales", "inventory", "weather") if not processed.find(name)
    ]:
        log.warning("%s holds no %s", processed.path, " and no ".join(missing))
    sections = (
        {}
        if "sales" in missing
        else _bundle_sections(*read_transform_inputs(processed))
    )
    write_bundle(processed.spark, bundle_dir, "fallback" if missing else "ok", sections)
    return sections


def _append_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    def append(table: str, df: DataFrame) -> None:
        if table == FACTS:
            FactTable(store).append(df)
        else:
            output_df = (
                df.withColumn("day_text", format_date("day")) if table == DATES else df
            )
            store.write(table, output_df, "append")

    run_concurrently(
        store.spark, *[partial(append, table, df) for table, df in tables.items()]
    )


def _read_handover_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the folder's `handover_bundles` table, falling back to its JSON files."""
    try:
        return Inputs(spark, data_dir).raw("handover_bundles")
    except FileNotFoundError:
        return read_bundle_files(spark, f"{data_dir}/*.json")


def _parse_payload_tables(payloads: DataFrame) -> dict[str, DataFrame]:
    lineage_columns = ["bundle_id", "entry_no"]
    return {
        FACTS: with_risk(parse_section_entries(payloads, "fact")),
        PRODUCTS: parse_section_entries(payloads, "dim_products").drop(
            *lineage_columns
        ),
        DATES: parse_section_entries(payloads, "dim_dates").drop(*lineage_columns),
        UNUSABLE_BUNDLES: payloads.filter(~F.col("usable")).select("bundle_id"),
    }


def _bundle_sections(
    sales: DataFrame, inventory: DataFrame, weather: DataFrame | None
) -> dict[str, DataFrame]:
    key = "product_id" if has_product_join_key(sales, inventory) else "store_id"
    inventory = materialize(select_available(inventory, [key, "units_sold"]))
    facts = build_facts(sales, inventory, weather)
    sections = {"fact": facts, "dim_products": product_dimension(sales)}
    if not {"product_id", "units_sold"} <= set(facts.columns):
        return {**sections, "dim_dates": date_dimension(facts)}
    groups = materialize(fact_groups(build_lots(sales, weather), inventory))
    return {
        **sections,
        "dim_dates": date_dimension(groups),
        "optimized": product_totals(groups),
    }


def _bundle_summary(spark: SparkSession, bundle_dir: str) -> DataFrame:
    facts = read_bundle_section(spark, bundle_dir, "fact")
    fact_counts = facts.groupBy("product_id").agg(F.count("*").alias("fact_rows"))
    return (
        read_bundle_section(spark, bundle_dir, "optimized")
        .join(fact_counts, "product_id", "left")
        .withColumn("status", F.lit(read_bundle_status(spark, bundle_dir)))
    )
