"""Publish the daily chunks as events and decode those events losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.functions.text import UNLIMITED_STRING_OPTIONS, split_csv_records
from crisper.inputs import Inputs
from crisper.operators.columns import empty_table
from crisper.schemas import CHUNK_SCHEMA
from crisper.session import work_folder
from crisper.sources import files
from crisper.sources.csv_files import cast_field
from crisper.sources.processed import ProcessedFolder, chunk_file_name
from crisper.sources.store import LOAD_ID, Store
from crisper.streaming.feed import split_lines
from crisper.streaming.runner import TriggerConfig


def encode_chunk_events(files_df: DataFrame) -> DataFrame:
    """Encode each row of a whole-file text scan as a JSON `{file, data}` event in `value`."""
    event = F.struct(chunk_file_name().alias("file"), F.col("value").alias("data"))
    return files_df.select(F.to_json(event).alias("value"))


def decode_chunk_events(events: DataFrame) -> DataFrame:
    """Decode events into typed records, each with its source `file`.

    Unlike the stores' feed, these files are well-formed, so quoted line breaks are preserved and no
    record is rejected, even if its IDs are missing. An event that cannot be decoded fails the job.
    """
    payload = F.from_json(
        "value",
        "file string, data string",
        {**UNLIMITED_STRING_OPTIONS, "mode": "FAILFAST"},
    )
    csv_text = F.coalesce("data", F.raise_error("a published event holds no data"))
    records_df = split_lines(
        events.select(F.inline_outer(F.array(payload))), split_csv_records(csv_text)
    )
    typed_cols = [
        cast_field(F.col(f"{name}_text"), dtype).alias(name)
        for name, dtype in CHUNK_SCHEMA.items()
    ]
    return records_df.dropna(subset="line_pos").select("file", *typed_cols)


def publish_chunks(
    processed_folder: ProcessedFolder,
    sink_path: str,
    checkpoint_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    sink_format: str = "text",
    **sink_options: str,
) -> None:
    """Publish one event for each chunk file not yet recorded in the checkpoint.

    The default sink is a JSON Lines directory that receives each file exactly once. Any other
    streaming sink that accepts a `value` column can be used instead.
    """
    reader = processed_folder.spark.readStream.options(**pace.source_options)
    events = encode_chunk_events(
        reader.text(processed_folder.chunk_pattern, wholetext=True)
    )
    pace.run(
        events.writeStream.format(sink_format).options(path=sink_path, **sink_options),
        checkpoint_dir,
    )


def ingest_chunk_events(
    store: Store,
    table: str,
    events_dir: str,
    checkpoint_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Ingest chunk events into `table`. Starting from a new checkpoint truncates the table.

    The table is partitioned by day, which needs no shuffle because each event covers one day.
    """
    if not files.exists(store.spark, checkpoint_dir):
        empty_df = empty_table(store.spark, {**CHUNK_SCHEMA, LOAD_ID: "string"})
        store.write_unshuffled(table, empty_df, "replace", ["day", LOAD_ID])

    def append_batch(events: DataFrame, batch_id: int) -> None:
        store.append_once(
            table, decode_chunk_events(events).drop("file"), str(batch_id), "day"
        )

    stream_df = store.spark.readStream.options(**pace.source_options).text(events_dir)
    pace.run(stream_df.writeStream.foreachBatch(append_batch), checkpoint_dir)


def publish_processed(
    spark: SparkSession,
    processed_dir: str,
    sink_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Watch a processed folder, publish its chunks, and return daily totals of the sink's events.

    The checkpoint is stored in the sink, so restarting with the same sink publishes only new files.
    """
    sink_dir = sink_dir or work_folder(spark, "events")
    publish_chunks(
        ProcessedFolder(spark, processed_dir), sink_dir, f"{sink_dir}/_checkpoint", pace
    )
    return (
        decode_chunk_events(spark.read.text(sink_dir))
        .groupBy("day")
        .agg(
            F.count("*").alias("data_rows"),
            total("units_sold").alias("units_sold"),
            F.count_distinct("file").alias("event_count"),
        )
    )


def stream_publish_chunks(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str | None = None,
    sink_dir: str | None = None,
) -> DataFrame:
    """Split the inventory into daily chunks and publish each file as one event, exactly once.

    Subsequent runs keep existing files and publish only new rows.
    """
    processed_folder = ProcessedFolder(spark, processed_dir)
    processed_folder.add_chunks(Inputs(spark, data_dir).perishable_lines)
    return publish_processed(spark, processed_folder.path, sink_dir)
