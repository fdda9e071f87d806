"""Daily pipelines that orchestrate the other jobs and can be restarted after an interruption."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.facts import build_lots, fact_groups
from crisper.operators.quality import (
    DataQualityError,
    failed_checks,
    require_passed,
    table_counts,
)
from crisper.operators.reorders import recommend_reorders
from crisper.plans.fact_table import FACTS
from crisper.plans.lake import BATCH_DATASETS, land_batch_datasets
from crisper.plans.preprocess import write_batch_datasets, write_everything
from crisper.plans.star_schema import (
    ALERTS,
    QUALITY_REPORT,
    REORDERS,
    STAR_TABLES,
    store_alerts,
    store_quality_report,
    store_reorders,
    store_star_schema,
)
from crisper.session import run_concurrently
from crisper.sources import files
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import Store
from crisper.streaming.chunks import ingest_chunk_events, publish_chunks
from crisper.streaming.live_tables import maintain_current_lines

log = logging.getLogger(__name__)

INVENTORY = "inventory"
CONTROL_COLUMNS = {
    "sales_perishables": "stock_quantity",
    INVENTORY: "units_sold",
    FACTS: "units_sold",
    REORDERS: "recommended_reorder",
    ALERTS: "stock_quantity",
}


class RunLog:
    """Tracks the completed stages of a store's latest run so that a restart can skip them.

    An incomplete run is resumed only if its input `fingerprint` is unchanged. Otherwise, a new
    run starts in its own directory.
    """

    def __init__(self, store: Store, fingerprint: str):
        self.spark = store.spark
        run_no = 0
        while files.exists(self.spark, f"{store.root}/_runs/{run_no + 1}"):
            run_no += 1
        self.folder = f"{store.root}/_runs/{run_no}"
        if (
            self.is_done("run")
            or files.read_metadata(self.spark, self._inputs_note) != fingerprint
        ):
            self.folder = f"{store.root}/_runs/{run_no + 1}"
            files.write_metadata(self.spark, self._inputs_note, fingerprint)

    @property
    def _inputs_note(self) -> str:
        return f"{self.folder}/inputs.json"

    def is_done(self, stage: str) -> bool:
        return files.exists(self.spark, f"{self.folder}/{stage}.done")

    def mark_done(self, stage: str) -> None:
        files.write_metadata(self.spark, f"{self.folder}/{stage}.done", True)

    def run(
        self, stage: str, stage_fn: Callable[[], object], needs: str | None = None
    ) -> None:
        """Run a stage unless it has already completed. `stage_fn` must be idempotent."""
        if self.is_done(stage):
            log.info("stage %s is done already", stage)
            return
        if needs and not self.is_done(needs):
            raise RuntimeError(
                f"stage {stage} needs stage {needs}, which is not marked done"
            )
        stage_fn()
        self.mark_done(stage)


def daily_full_run(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the full daily pipeline, from raw files to reorders, alerts and the quality report.

    Returns each stored table's row count and control total. With `strict`, a failed quality suite
    raises an error after all stages complete; writes are not rolled back.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    run_log = RunLog(store, inputs.fingerprint())
    processed = ProcessedFolder(spark, f"{run_log.folder}/processed", files.SNAPPY)
    events_dir = f"{run_log.folder}/events"
    checkpoint_dir = f"{run_log.folder}/offsets"

    def ingest() -> None:
        ingest_chunk_events(store, INVENTORY, events_dir, f"{checkpoint_dir}/ingest")
        if (ingested_count := store.read(INVENTORY).count()) != (
            expected_count := processed.chunk_rows()
        ):
            raise DataQualityError(
                f"{expected_count} inventory rows were chunked, but {ingested_count} ingested"
            )

    def publish() -> None:
        # Compressed files are not splittable, so write one file per event.
        options = {"maxRecordsPerFile": "1", **files.SNAPPY}
        publish_chunks(processed, events_dir, f"{checkpoint_dir}/publish", **options)

    def stream_inventory() -> None:
        run_log.run("publish", publish)
        run_log.run("ingest", ingest)

    def transform() -> None:
        sales = store.read("sales_perishables")
        weather = store.read("weather_daily_clean")
        store_star_schema(store, sales, store.read(INVENTORY), weather)

    def make_downstream_stage(
        stage: str, stage_fn: Callable[[Store], object]
    ) -> Callable[[], None]:
        return partial(run_log.run, stage, partial(stage_fn, store), needs="transform")

    run_log.run("preprocess", lambda: write_everything(inputs, processed))
    land = partial(run_log.run, "land", lambda: land_batch_datasets(processed, store))
    run_concurrently(spark, land, stream_inventory)
    run_log.run("transform", transform, needs="ingest")
    run_concurrently(
        spark,
        make_downstream_stage("reorders", store_reorders),
        make_downstream_stage("alerts", store_alerts),
        make_downstream_stage("quality", store_quality_report),
    )
    run_log.mark_done("run")

    report = store.read(QUALITY_REPORT)
    if strict:
        require_passed(report)
    tables = {
        name: store.read(name) for name in (*BATCH_DATASETS, INVENTORY, *STAR_TABLES)
    }
    quality_passed = F.lit(not failed_checks(report))
    return table_counts(tables, CONTROL_COLUMNS).withColumn(
        "quality_passed", quality_passed
    )


def daily_ingestion_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the short daily pipeline: land batch files, ingest the live feed and refresh reorders.

    Every step overwrites or merges, so an interrupted run can safely be rerun.
    """
    store = Store(spark, store_dir)
    processed = ProcessedFolder(spark)
    write_batch_datasets(Inputs(spark, data_dir), processed)
    land_batch_datasets(processed, store)

    inventory = maintain_current_lines(
        store, "feed", data_dir, ["category", "units_sold"]
    )

    lots = build_lots(
        store.read("sales_perishables"), store.read("weather_daily_clean")
    )
    groups = fact_groups(lots, inventory.filter(is_perishable()))
    return store.publish(REORDERS, recommend_reorders(groups))
