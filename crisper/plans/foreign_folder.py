"""Build the star schema from a directory of files written by external tools."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.functions.risk import RISK_COLUMN, is_perishable
from crisper.inputs import COMBINED_WEATHER_FILE, Inputs
from crisper.operators.columns import empty_table, union_tables
from crisper.operators.quality import table_counts
from crisper.plans.fact_table import FACTS
from crisper.plans.preprocess import write_weather
from crisper.plans.star_schema import store_star_schema
from crisper.sources import files
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import Store

log = logging.getLogger(__name__)

INPUT_REPORT = "input_report"


def transform_external_folder(
    spark: SparkSession, processed_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the star schema from a directory's `sales*.csv`, `inventory*.csv` and `weather*.csv`.

    If a combined weather file exists, a cleaned copy is first written to the same directory.
    Column names come from each file's header. File and row counts per input are written to the
    `input_report` table. Returns the stored facts aggregated by product and risk.
    """
    folder = ProcessedFolder(spark, processed_dir)
    store = Store(spark, store_dir)
    if not folder.find("sales"):
        raise FileNotFoundError(f"{processed_dir} holds no sales*.csv")
    if (raw_inputs := Inputs(spark, processed_dir)).has(COMBINED_WEATHER_FILE):
        write_weather(raw_inputs, folder)

    sales = folder.read_sales()
    inventory = folder.read_inventory()
    weather = folder.read_weather()
    store_star_schema(
        store, _filter_relevant_rows(sales), _filter_relevant_rows(inventory), weather
    )
    datasets = {
        "sales": sales,
        "inventory": inventory,
        "weather": weather or empty_table(spark, {}),
    }
    for row in store.publish(INPUT_REPORT, _input_report(folder, datasets)).collect():
        log.info("%s: %d rows from %d files", row.input, row.row_count, row.files)

    schema_df = empty_table(spark, {"product_id": "string", "units_sold": "bigint"})
    return (
        union_tables(store.read(FACTS), schema_df)
        .groupBy("product_id", RISK_COLUMN)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.isnull("units_sold")).alias("missing_sales_rows"),
            total("units_sold").alias("units_sold"),
        )
    )


def _filter_relevant_rows(rows: DataFrame) -> DataFrame:
    """Keep perishable rows with a non-null `day`, skipping any filter whose column is missing."""
    if "category" in rows.columns:
        rows = rows.filter(is_perishable())
    return rows.dropna(subset="day") if "day" in rows.columns else rows


def _input_report(
    folder: ProcessedFolder, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the number of non-empty `files` and the `row_count` for each input."""
    file_listings = {
        name: files.list_data_files(folder.spark, folder.find(name))
        for name in datasets
    }
    file_counts = table_counts(file_listings).selectExpr(
        "table_name", "row_count AS files"
    )
    report = table_counts(datasets).join(file_counts, "table_name")
    return report.selectExpr("table_name AS input", "files", "row_count")
