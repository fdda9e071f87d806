"""Append valid feed rows to an inventory table and rejected rows to a dead-letter table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.schemas import CHUNK_SCHEMA
from crisper.session import materialize, run_concurrently
from crisper.sources import files
from crisper.sources.compaction import compact, partition_file_stats
from crisper.sources.store import Store, distinct_values
from crisper.streaming.feed import (
    VERSION_COLUMNS,
    filter_valid_lines,
    parse_envelopes,
    filter_rejected_lines,
    validate_lines,
)
from crisper.streaming.runner import TriggerConfig, consume_feed

FEED_INVENTORY = "feed_inventory"
DEAD_LETTERS = "dead_letters"
SEEN_MESSAGES = "seen_messages"
# A redelivery is identical to the original, so deduplication only scans the same enqueue date.
ENQUEUED_ON = "enqueued_on"


def ingest_batch(store: Store, messages_df: DataFrame) -> None:
    """Append a batch's valid and rejected rows, skipping messages that were already ingested.

    After an interrupted batch, the seen-messages table may be ahead of or behind the output
    tables. In that case, rows are deduplicated against their target table instead.
    """
    commit_marker_path = f"{store.root}/_checkpoints/ingest.finished"
    may_be_replay = not files.read_metadata(store.spark, commit_marker_path)
    files.write_metadata(store.spark, commit_marker_path, False)

    enqueued_on = F.col("enqueued_at").cast("date")
    messages_df = messages_df.withColumn(ENQUEUED_ON, enqueued_on)
    if not may_be_replay:
        messages_df = _filter_new_rows(
            store, SEEN_MESSAGES, messages_df, ENQUEUED_ON, ["message_id"]
        )
    lines_df = materialize(validate_lines(parse_envelopes(messages_df))).withColumn(
        ENQUEUED_ON, enqueued_on
    )

    def append_new_rows(table: str, rows: DataFrame, partition_col: str) -> None:
        new_df = (
            _filter_new_rows(store, table, rows, partition_col, VERSION_COLUMNS)
            if may_be_replay
            else rows
        )
        store.write(table, new_df, "append", partition_col)

    inventory_df = filter_valid_lines(lines_df).select(
        *VERSION_COLUMNS, "file_name", *CHUNK_SCHEMA
    )
    message_ids_df = messages_df.select("message_id", ENQUEUED_ON)
    run_concurrently(
        store.spark,
        lambda: append_new_rows(FEED_INVENTORY, inventory_df, "day"),
        lambda: append_new_rows(
            DEAD_LETTERS, filter_rejected_lines(lines_df, ENQUEUED_ON), ENQUEUED_ON
        ),
        lambda: store.write(SEEN_MESSAGES, message_ids_df, "append", ENQUEUED_ON),
    )
    files.write_metadata(store.spark, commit_marker_path, True)


def stream_ingest_inventory(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest the feed into a table of typed inventory rows, partitioned by day."""
    return _ingest_feed(Store(spark, store_dir), data_dir, pace).read(FEED_INVENTORY)


def stream_dead_letters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest the feed and return all rejected records so that stores can resend them."""
    return (
        _ingest_feed(Store(spark, store_dir), data_dir, pace)
        .read(DEAD_LETTERS)
        .drop(ENQUEUED_ON)
    )


def compact_feed_store(
    spark: SparkSession, store_dir: str, file_bytes: int = 32 * 2**20
) -> DataFrame:
    """Compact the small files left by micro-batches and return daily feed inventory totals.

    Afterwards, each day has at most one file under `file_bytes`. The dead-letter and seen-messages
    tables are compacted too. Stop ingestion while this runs; it resumes where it left off.
    """
    store = Store(spark, store_dir)
    if not store.has(FEED_INVENTORY):
        raise FileNotFoundError(f"{store_dir} holds no {FEED_INVENTORY}")

    def count_files_by_day(output_col: str) -> DataFrame:
        stats_df = partition_file_stats(store, FEED_INVENTORY, file_bytes)
        return materialize(
            stats_df.selectExpr("date(value) AS day", f"files AS {output_col}")
        )

    store.recover(FEED_INVENTORY)
    files_before_df = count_files_by_day("files_before")
    tables = filter(store.has, (FEED_INVENTORY, DEAD_LETTERS, SEEN_MESSAGES))
    run_concurrently(
        spark, *[partial(compact, store, table, file_bytes) for table in tables]
    )
    return (
        feed_totals(store)
        .join(files_before_df, "day")
        .join(count_files_by_day("files_after"), "day")
    )


def feed_totals(store: Store) -> DataFrame:
    """Return the daily row count, message count and units sold in the feed inventory table."""
    return (
        store.read(FEED_INVENTORY)
        .groupBy("day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("messages"),
            total("units_sold").alias("units_sold"),
        )
    )


def _ingest_feed(store: Store, data_dir: str, pace: TriggerConfig) -> Store:
    consume_feed(
        store,
        "ingest",
        data_dir,
        lambda batch_df, _: ingest_batch(store, batch_df),
        pace,
    )
    return store


def _filter_new_rows(
    store: Store, table: str, rows: DataFrame, partition_col: str, keys: list[str]
) -> DataFrame:
    """Return the rows whose keys are not in the table, reading only the matching partitions."""
    if not store.has(table):
        return rows
    store.recover(table)
    existing_df = store.read_partitions(
        table, partition_col, distinct_values(rows, partition_col)
    )
    return rows.join(existing_df, keys, "left_anti")
