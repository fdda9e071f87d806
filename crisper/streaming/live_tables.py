"""Streaming tables that hold the latest version of each feed line, file and listing."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.operators.inventory import closing_stock
from crisper.schemas import CHUNK_SCHEMA, LISTING_KEYS, LISTING_DAY_KEYS
from crisper.sources.latest_rows import LatestRows
from crisper.sources.store import Store, distinct_values
from crisper.streaming.feed import (
    VERSION_COLUMNS,
    filter_valid_lines,
    current_versions,
    feed_rows,
    parse_envelopes,
    validate_lines,
)
from crisper.streaming.runner import TriggerConfig, consume_feed

FILE_VERSIONS = "file_versions"
CURRENT_FILES = "current_files"
LATEST_STOCK = "latest_stock"

STOCK_COUNTS = ["inventory_level", "units_sold"]

LinesReader = Callable[[list[date]], DataFrame]


def maintain_current_lines(
    store: Store,
    job_name: str,
    data_dir: str,
    columns: Sequence[str],
    refresh: Callable[[list[date], LinesReader], object] | None = None,
    pace: TriggerConfig = TriggerConfig(),
    restate: bool = False,
) -> DataFrame:
    """Upsert the latest line per listing and day into `<job_name>_lines` and return the table.

    After each batch, `refresh` is called with the affected days and a function that reads the lines
    for any days. `restate` first refreshes all stored days; use it when inputs other than the feed
    have changed.
    """
    table = f"{job_name}_lines"
    read_lines = partial(store.read_partitions, table, "day")

    def process_batch(messages: DataFrame, _: int) -> None:
        updates = feed_rows(messages).select(
            *LISTING_DAY_KEYS, *VERSION_COLUMNS, *columns
        )
        affected_days = store.merge(table, updates, "day", current_versions)
        if refresh:
            refresh(affected_days, read_lines)

    if refresh and restate and store.has(table):
        refresh(distinct_values(store.read(table), "day"), read_lines)
    consume_feed(store, job_name, data_dir, process_batch, pace)
    return store.read(table)


def replace_resent_files(store: Store, messages: DataFrame) -> None:
    """Replace the stored rows of each file in the batch with that file's latest version.

    Both tables are partitioned by the date in the file name, which is the same for all versions.
    """
    file_name_date = F.regexp_substr("file_name", F.lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    file_day = F.coalesce(file_name_date, F.lit("undated")).alias("file_day")
    envelopes = parse_envelopes(messages).filter("usable")

    arrivals = envelopes.select("file_name", "message_id", file_day)
    affected_days = store.merge(
        FILE_VERSIONS, arrivals, "file_day", lambda df: df.distinct()
    )
    latest_versions = (
        store.read_partitions(FILE_VERSIONS, "file_day", affected_days)
        .groupBy("file_name")
        .agg(F.max("message_id").alias("message_id"), F.count("*").alias("versions"))
        .drop("file_name")
    )

    lines = filter_valid_lines(validate_lines(envelopes)).select(
        *VERSION_COLUMNS, "file_name", *CHUNK_SCHEMA, file_day
    )
    if store.has(CURRENT_FILES):
        store.recover(CURRENT_FILES)
        existing_lines = store.read_partitions(
            CURRENT_FILES, "file_day", affected_days
        ).drop("versions")
        lines = lines.unionByName(
            existing_lines.join(arrivals, "message_id", "left_anti")
        )
    store.replace_partitions(
        CURRENT_FILES,
        lines.join(latest_versions, "message_id"),
        "file_day",
        affected_days,
    )


def stream_replace_resent_chunks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain an inventory table with the latest version of each daily file."""
    store = Store(spark, store_dir)
    consume_feed(
        store,
        "files",
        data_dir,
        lambda messages, _: replace_resent_files(store, messages),
        pace,
    )
    return store.read(CURRENT_FILES).select(
        "file_name",
        "line_pos",
        "message_id",
        "versions",
        "day",
        *LISTING_KEYS,
        *STOCK_COUNTS,
    )


def stream_latest_stock(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest stock for each listing. A late file never overwrites a newer day."""
    store = Store(spark, store_dir)
    latest_stock = LatestRows(
        store, LATEST_STOCK, LISTING_KEYS, ["day", *VERSION_COLUMNS]
    )

    def upsert_batch(messages: DataFrame, _: int) -> None:
        latest_stock.upsert(
            feed_rows(messages).select(
                *LISTING_DAY_KEYS, *VERSION_COLUMNS, *STOCK_COUNTS
            )
        )

    consume_feed(store, "stock", data_dir, upsert_batch, pace)
    return latest_stock.read().select(
        *LISTING_DAY_KEYS,
        "message_id",
        *STOCK_COUNTS,
        closing_stock().alias("closing_stock"),
    )
