"""Run streaming queries and pass their micro-batches to a job's handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crisper.operators.columns import empty_table
from crisper.schemas import RAW_TABLE_SCHEMAS, to_ddl
from crisper.sources.store import Store

BatchHandler = Callable[[DataFrame, int], object]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size limits for a streaming query.

    Without an `interval`, such as "1 minute", a job processes the available data and returns. With
    one, it runs until stopped. Batch size is limited by `max_files` if set, otherwise by `max_bytes`.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 2**30

    @property
    def source_options(self) -> dict[str, int]:
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes}

    def run(self, writer: DataStreamWriter, checkpoint_dir: str) -> bool:
        """Run a query from its checkpoint until it terminates, and return whether it read any rows."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_dir)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return any(progress["numInputRows"] for progress in query.recentProgress)


def consume_feed(
    store: Store,
    job_name: str,
    data_dir: str,
    handler: BatchHandler,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Hand each new batch of the folder's `chunk_messages.parquet` to `handle`.

    The checkpoint lies in the store, so that it always describes the tables beside it. If nothing
    is new, `handle` gets one empty batch, so that a job's tables exist before its first message.
    """
    schema = RAW_TABLE_SCHEMAS["chunk_messages"]
    reader = store.spark.readStream.schema(to_ddl(schema)).options(
        **pace.source_options
    )
    # Use a glob so the path can be either a single file or a directory that receives new files.
    messages = reader.parquet(f"{data_dir}/{{chunk_messages.parquet}}")
    if not pace.run(
        messages.writeStream.foreachBatch(handler),
        f"{store.root}/_checkpoints/{job_name}",
    ):
        handler(empty_table(store.spark, schema), -1)
