"""Build the star schema and run the jobs downstream of its fact table."""

import logging
import re
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.operators.alignment import zip_rows
from crisper.operators.columns import format_for_display, empty_table, union_tables
from crisper.operators.facts import (
    as_fact_groups,
    build_facts,
    build_lots,
    date_dimension,
    fact_groups,
    low_stock_alerts,
    product_dimension,
)
from crisper.operators.quality import (
    expect_column_exists,
    expect_not_null,
    require_passed,
    run_checks,
    table_counts,
)
from crisper.operators.reorders import REORDER_COLUMNS, recommend_reorders
from crisper.plans.fact_table import FACTS, FactTable, date_dimension_from_inputs
from crisper.plans.preprocess import write_transform_inputs
from crisper.session import materialize, run_concurrently
from crisper.sources import files
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import SAVE_MODES, Store

log = logging.getLogger(__name__)

PRODUCTS = "dim_products"
DATES = "dim_dates"
REORDERS = "optimized_reorders"
ALERTS = "alerts"
QUALITY_REPORT = "fact_quality"
STAR_TABLES = (FACTS, PRODUCTS, DATES, REORDERS, ALERTS)

FACT_CHECKS = (expect_column_exists("product_id"), expect_not_null("stock_quantity"))
# Spark error conditions that indicate a corrupt file rather than a cluster failure.
_UNREADABLE_FILE = re.compile("FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER")


def store_star_schema(
    store: Store,
    sales: DataFrame,
    inventory: DataFrame,
    weather: DataFrame | None,
    mode: str = "replace",
) -> None:
    """Write the facts and both dimensions. Appended data is not joined with earlier inputs."""
    fact_table = FactTable(store)

    def write_dates(sales: DataFrame, inventory: DataFrame) -> None:
        store.write(DATES, date_dimension_from_inputs(sales, inventory), mode)

    def write_facts_and_dates() -> None:
        if mode == "append" and store.has(FACTS):
            fact_table.append(build_facts(sales, inventory, weather))
            write_dates(sales, inventory)
        else:
            fact_table.replace(sales, inventory, weather, meanwhile=write_dates)

    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, not {mode!r}")
    run_concurrently(
        store.spark,
        write_facts_and_dates,
        lambda: store.write(PRODUCTS, product_dimension(sales), mode),
    )


def store_reorders(store: Store, mode: str = "replace") -> DataFrame:
    """Write and return reorder recommendations computed from all stored facts."""
    return store.publish(
        REORDERS, recommend_reorders(as_fact_groups(store.read(FACTS))), mode
    )


def store_alerts(store: Store) -> DataFrame:
    """Recompute alerts from the stored facts and overwrite the table, even if there are none."""
    observation = Observation()
    observed = low_stock_alerts(store.read(FACTS)).observe(
        observation, F.count("*").alias("alerts")
    )
    alerts = store.publish(ALERTS, observed)
    log.info("%d low-stock alerts", observation.get["alerts"])
    return alerts


def store_quality_report(store: Store, strict: bool = False) -> DataFrame:
    """Validate the stored facts and write the results. Failed checks raise only if `strict`."""
    try:
        report = store.publish(
            QUALITY_REPORT, run_checks(store.read(FACTS), FACT_CHECKS, "suite")
        )
    except (AnalysisException, FileNotFoundError, Py4JJavaError) as error:
        if isinstance(error, Py4JJavaError) and not _UNREADABLE_FILE.search(str(error)):
            raise
        log.exception("%s is unreadable, so every check fails", store.path(FACTS))
        empty_df = empty_table(store.spark, {})
        report = store.publish(
            QUALITY_REPORT, run_checks(empty_df, FACT_CHECKS, "suite")
        )
    if strict:
        require_passed(report)
    return report


def read_transform_inputs(
    processed: ProcessedFolder,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Read the processed sales, inventory and optional weather data, located by name pattern."""
    if not processed.find("sales"):
        raise FileNotFoundError(f"{processed.path} holds no sales*.csv")
    return processed.read_sales(), processed.read_inventory(), processed.read_weather()


def transform_processed(
    spark: SparkSession,
    processed_dir: str,
    store_dir: str | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Build and store the star schema from a processed folder, and return the stored facts."""
    store = Store(spark, store_dir)
    store_star_schema(
        store, *read_transform_inputs(ProcessedFolder(spark, processed_dir)), mode
    )
    return store.read(FACTS)


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Preprocess the raw inputs, store their star schema and return the stored facts."""
    processed = ProcessedFolder(spark, codec=files.SNAPPY)
    write_transform_inputs(Inputs(spark, data_dir), processed)
    return transform_processed(spark, processed.path, store_dir, mode)


def optimize_reorders(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    mode: str = "replace",
) -> DataFrame:
    """Write the minimum-cost reorder that covers each product's mean demand."""
    store = _ensure_fact_store(spark, data_dir, store_dir)
    return store_reorders(store, mode).select(REORDER_COLUMNS)


def refresh_low_stock_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite the alerts table with the low-stock, high-risk facts."""
    return store_alerts(_ensure_fact_store(spark, data_dir, store_dir))


def validate_fact_quality(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the data quality suite on the stored facts and return the results."""
    return store_quality_report(_ensure_fact_store(spark, data_dir, store_dir), strict)


def append_star_schema_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    modes: Sequence[str] = ("append", "append", "replace"),
) -> DataFrame:
    """Load the inputs once per entry in `modes` and return table row counts after each run.

    Append mode does not deduplicate, so the default sequence shows that a repeated load creates
    duplicates and that a `replace` load removes them.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    inventory = materialize(inputs.perishable_lines.select("product_id", "units_sold"))
    counts_by_run = []
    for run_no, mode in enumerate(modes, 1):
        store_star_schema(store, inputs.sales, inventory, inputs.weather, mode)
        run_concurrently(
            spark, partial(store_reorders, store, mode), partial(store_alerts, store)
        )
        counts = table_counts({table: store.read(table) for table in STAR_TABLES})
        run_counts = counts.select(
            F.lit(run_no).alias("run_no"), "table_name", "row_count"
        )
        counts_by_run.append(materialize(run_counts))
    return union_tables(*counts_by_run)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: distinct attribute combinations of perishable products."""
    return Inputs(spark, data_dir).products


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension: the distinct lot receipt dates in the facts."""
    inputs = Inputs(spark, data_dir)
    return date_dimension(
        fact_groups(build_lots(inputs.receipts), inputs.perishable_lines)
    )


def star_schema_without_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts without weather data, deriving risk from stock levels."""
    inputs = Inputs(spark, data_dir)
    return build_facts(inputs.receipts, inputs.perishable_lines)


def star_schema_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts by joining on sorted row number, the fallback when product IDs are unusable."""
    inputs = Inputs(spark, data_dir)
    sales = inputs.sales.drop("product_id")
    inventory = inputs.perishable_lines.drop("product_id")
    return build_facts(sales, inventory, inputs.weather)


def join_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join perishable receipts and inventory lines by row position, in file order."""
    inputs = Inputs(spark, data_dir)
    receipts = inputs.sales.select(
        F.col("line_no").alias("receipt_line_no"), "product_name", "stock_quantity"
    )
    inventory = inputs.perishable_lines.select(
        F.col("line_no").alias("inventory_line_no"), "store_id", "units_sold"
    )
    return zip_rows(receipts, ["receipt_line_no"], inventory, ["inventory_line_no"])


def export_blank_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the facts as strings for display, replacing missing values with blanks."""
    return format_for_display(Inputs(spark, data_dir).facts)


def _ensure_fact_store(
    spark: SparkSession, data_dir: str, store_dir: str | None
) -> Store:
    """Return the store, building its fact table from the raw inputs if it does not exist."""
    store = Store(spark, store_dir)
    if not store.has(FACTS):
        FactTable(store).replace(*Inputs(spark, data_dir).fact_inputs)
    return store
