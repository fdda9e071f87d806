"""Ingest the processed batch datasets into the data lake."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.operators.columns import empty_table
from crisper.operators.quality import table_counts
from crisper.session import run_concurrently
from crisper.sources.processed import DATASET_SCHEMAS, ProcessedFolder
from crisper.sources.store import Store

log = logging.getLogger(__name__)

BATCH_DATASETS = ("sales_perishables", "weather_daily_clean", "promotions_weekly")


def land_batch_datasets(processed: ProcessedFolder, lake: Store) -> list[str]:
    """Overwrite each batch dataset in the lake and return the names of those written.

    Datasets missing from the processed folder are skipped, leaving any existing lake copy intact.
    """

    def ingest(dataset: str) -> str | None:
        if not processed.has(dataset):
            log.warning("%s is absent and was skipped", processed.location(dataset))
            return None
        lake.write(dataset, processed.read(dataset))
        return dataset

    results = run_concurrently(
        lake.spark, *[partial(ingest, name) for name in BATCH_DATASETS]
    )
    return [name for name in results if name]


def batch_ingest_to_lake(
    spark: SparkSession, processed_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the batch datasets and report each one's status and row count in the lake."""
    lake = Store(spark, lake_dir)
    landed = land_batch_datasets(ProcessedFolder(spark, processed_dir), lake)
    lake_tables = {
        name: (
            lake.read(name)
            if lake.has(name)
            else empty_table(spark, DATASET_SCHEMAS[name])
        )
        for name in BATCH_DATASETS
    }
    return table_counts(lake_tables).select(
        F.col("table_name").alias("dataset"),
        F.when(F.col("table_name").isin(landed), "published")
        .otherwise("skipped")
        .alias("status"),
        F.col("row_count").alias("lake_rows"),
    )
