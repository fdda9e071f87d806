"""Small-file compaction for tables partitioned by a single column."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.operators.quality import DataQualityError
from crisper.sources import files
from crisper.sources.store import Store


def partition_file_stats(store: Store, table: str, file_bytes: int) -> DataFrame:
    """Return each partition's file count, total size and number of files under `file_bytes`."""
    [partition_col] = store.layout(table)
    partition_value = F.regexp_extract(
        "path", f"/{partition_col}=([^/]+)/[^/]+$", 1
    ).alias("value")
    return (
        files.list_data_files(store.spark, [store.path(table)])
        .groupBy(partition_value)
        .agg(
            F.count("*").alias("files"),
            F.sum("length").alias("size"),
            F.count_if(F.col("length") < file_bytes).alias("small"),
        )
    )


def compact(store: Store, table: str, file_bytes: int) -> None:
    """Compact partitions until each has at most one file smaller than `file_bytes`.

    Rows are staged and their counts validated before the old files are replaced. An interrupted
    compaction is completed by the next write to the table. Compacted files may be smaller than
    estimated, in which case they are compacted again, into fewer files on each pass.
    """
    store.recover(table)
    while (
        fragmented := partition_file_stats(store, table, file_bytes)
        .filter("small > 1")
        .collect()
    ):
        num_files = [
            max(min(row.size // (2 * file_bytes), row.files - 1), 1)
            for row in fragmented
        ]
        _rewrite_partitions(store, table, [row.value for row in fragmented], num_files)


def _rewrite_partitions(
    store: Store, table: str, values: list[str], num_files: list[int]
) -> None:
    """Rewrite the given partitions, with `num_files` giving the maximum file count for each."""
    [partition_col] = store.layout(table)
    source = store.read_partitions(table, partition_col, values)
    before, after = (
        df.groupBy(partition_col).count() for df in (source, store.stage(table, source))
    )
    if sorted(before.collect()) != sorted(after.collect()):
        raise DataQualityError(
            f"the staged rows of {table} differ in number; nothing was replaced"
        )

    plan = F.broadcast(
        store.spark.createDataFrame(pa.table({"_value": values, "_pieces": num_files}))
    )

    def repartition_staged(staged: DataFrame) -> DataFrame:
        joined = staged.join(
            plan, F.col(partition_col).cast("string") == F.col("_value")
        )
        bucket = F.pmod(F.xxhash64(*staged.columns), "_pieces")
        return joined.repartition(sum(num_files), partition_col, bucket).select(
            staged.columns
        )

    store.swap(table, values, repartition_staged)
