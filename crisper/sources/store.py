"""A store of named tables, kept as plain Parquet directories that any tool can read.

    <root>/<table>/...            data files
    <root>/_tables/<table>.json   schema and partition columns, so empty tables keep their types
    <root>/_staging/<table>/...   staged data for the latest partition swap

Assumes a single writer per table at a time.
"""

import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crisper.operators.columns import union_tables
from crisper.operators.skew import TASK, repartition_by_group_size, count_rows_by_group
from crisper.session import materialize, work_folder
from crisper.sources import files

SAVE_MODES = {"replace": "overwrite", "append": "append"}
LOAD_ID = "load_id"
MONTH = "month_no"

_BEING_REPLACED = "being replaced"
# Shuffle staged data in runs of 2**10 consecutive rows so the files compress as well as before.
_RUN_BITS = 10

Transform = Callable[[DataFrame], DataFrame]


class Store:
    """Manages tables under a root on any Hadoop file system. Defaults to a new, empty store."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.root = root or work_folder(spark, "store")
        self.file_format = file_format

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def has(self, table: str) -> bool:
        """Return whether the table exists. A partially overwritten table counts as missing."""
        return (
            files.exists(self.spark, self.path(table))
            and self._note(table) != _BEING_REPLACED
        )

    def read(self, table: str) -> DataFrame:
        """Read a table, dropping the internal partition columns."""
        return self.read_loads(table).drop(LOAD_ID, MONTH)

    def read_loads(self, table: str) -> DataFrame:
        """Read a table, including `load_id` and `month_no` if present."""
        schema, _ = self._description(table)
        df = self.spark.read.load(self.path(table), self.file_format, schema)
        return df.select(schema.names) if schema else df

    def read_partitions(
        self, table: str, partition_col: str, values: Sequence[Any]
    ) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        schema, partition_cols = self._description(table)
        if partition_cols[:1] != [partition_col]:
            raise ValueError(
                f"{table} is partitioned by {partition_cols}, not by {[partition_col]}"
            )
        paths = [self._partition_path(table, partition_col, value) for value in values]
        existing_paths = [path for path in paths if files.exists(self.spark, path)]
        return self._read_paths(table, existing_paths, schema)

    def layout(self, table: str) -> list[str]:
        """Return the table's partition columns."""
        return self._description(table)[1]

    def write(
        self,
        table: str,
        df: DataFrame,
        mode: str = "replace",
        partition_by: str | None = None,
    ) -> None:
        """Overwrite or append to a table, creating it if needed. Empty input still overwrites."""
        partition_cols = [partition_by] if partition_by else []
        if mode == "append" and not partition_cols:
            partition_cols = [name for name in self.layout(table) if name != LOAD_ID]
        self.write_unshuffled(
            table, _cluster_by_partition(df, partition_cols), mode, partition_cols
        )

    def write_unshuffled(
        self, table: str, df: DataFrame, mode: str, partition_cols: list[str]
    ) -> None:
        """Write without a shuffle. Use only with few partitions, as each task may write to all."""
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}, not {mode!r}")
        self.recover(table)
        if mode == "append":
            self._extend_description(table, df.schema, partition_cols)
        else:
            files.write_metadata(self.spark, self._note_path(table), _BEING_REPLACED)
        df.write.save(
            self.path(table),
            self.file_format,
            SAVE_MODES[mode],
            partition_cols,
            partitionOverwriteMode="static",
        )
        if mode == "replace":
            self._describe(table, df.schema, partition_cols)

    def publish(self, table: str, df: DataFrame, mode: str = "replace") -> DataFrame:
        """Write `df` and return the rows just written, excluding any pre-existing rows."""
        if mode == "replace":
            self.write(table, df)
            return self.read(table)
        df = materialize(df)
        self.write(table, df, mode)
        return df

    def append_once(
        self,
        table: str,
        df: DataFrame,
        load_id: int | str,
        partition_by: str | None = None,
    ) -> None:
        """Append a load idempotently. Rerunning the same load overwrites its rows."""
        partition_cols = [partition_by, LOAD_ID] if partition_by else [LOAD_ID]
        load_df = df.withColumn(LOAD_ID, F.lit(load_id))
        self.recover(table)
        self._extend_description(table, load_df.schema, partition_cols)
        self._overwrite_partitions(table, load_df, partition_cols)

    def replace_partitions(
        self, table: str, df: DataFrame, partition_col: str, values: Sequence[Any]
    ) -> None:
        """Overwrite the given partitions with `df`, leaving all others untouched.

        `df` may derive from the table itself. It is staged before any file is replaced, so the
        next write to the table completes an interrupted swap. If the table is also partitioned by
        `load_id`, a partition that stays non-empty must retain rows from each of its loads.
        """
        self.recover(table)
        is_new = not self.has(table)
        partition_cols = (
            [partition_col, LOAD_ID] if LOAD_ID in df.columns else [partition_col]
        )
        self._extend_description(table, df.schema, partition_cols)
        if is_new:
            self._overwrite_partitions(
                table, _cluster_by_partition(df, [partition_col]), partition_cols
            )
        elif values:
            self.stage(table, df)
            self.swap(table, values)

    def stage(self, table: str, df: DataFrame) -> DataFrame:
        """Write `df` to the staging directory for `swap` and return the staged copy."""
        self.recover(table)
        df.write.save(self._staging(table), self.file_format, "overwrite")
        return self.spark.read.load(self._staging(table), self.file_format, df.schema)

    def swap(
        self, table: str, values: Sequence[Any], repartition_fn: Transform | None = None
    ) -> None:
        """Swap staged rows into the given partitions; `repartition_fn` assigns them to tasks."""
        files.write_metadata(
            self.spark,
            self._swap_path(table),
            list(map(_format_partition_value, values)),
        )
        self.recover(table, repartition_fn)

    def merge(
        self, table: str, updates_df: DataFrame, partition_col: str, merge_fn: Transform
    ) -> list[Any]:
        """Merge updates into the affected partitions and return those partitions' values.

        `merge_fn` receives the union of existing rows and updates and returns the rows to keep. It
        must be idempotent so that an interrupted merge can be retried.
        """
        self.recover(table)
        if not self.has(table):
            self.replace_partitions(table, merge_fn(updates_df), partition_col, [])
            return distinct_values(self.read(table), partition_col)
        updates_df = materialize(updates_df)
        affected_values = distinct_values(updates_df, partition_col)
        combined_df = union_tables(
            self.read_partitions(table, partition_col, affected_values), updates_df
        )
        self.replace_partitions(
            table, merge_fn(combined_df), partition_col, affected_values
        )
        return affected_values

    def recover(self, table: str, repartition_fn: Transform | None = None) -> None:
        """Complete the table's pending partition swap, if any."""
        values = files.read_metadata(self.spark, self._swap_path(table))
        if not values:
            return
        schema, partition_cols = self._description(table)
        partition_col = partition_cols[0]
        staged_df = self.spark.read.load(self._staging(table), self.file_format, schema)
        row_counts = count_rows_by_group(staged_df, partition_col)
        run_id = F.shiftright(F.monotonically_increasing_id(), _RUN_BITS)
        output_df = (
            repartition_fn(staged_df)
            if repartition_fn
            else repartition_by_group_size(
                staged_df, partition_col, row_counts, run_id
            ).drop(TASK)
        )
        self._overwrite_partitions(table, output_df, partition_cols)
        for value in set(values) - set(row_counts):
            if files.exists(
                self.spark, path := self._partition_path(table, partition_col, value)
            ):
                staged_df.drop(partition_col).filter(F.lit(False)).write.save(
                    path, self.file_format, "overwrite"
                )
        files.write_metadata(self.spark, self._swap_path(table), [])

    def _read_paths(
        self, table: str, paths: list[str], schema: StructType
    ) -> DataFrame:
        df = self.spark.read.load(
            paths, self.file_format, schema, basePath=self.path(table)
        )
        return df.select(schema.names)

    def _overwrite_partitions(
        self, table: str, df: DataFrame, partition_cols: list[str]
    ) -> None:
        df.write.save(
            self.path(table),
            self.file_format,
            "overwrite",
            partition_cols,
            partitionOverwriteMode="dynamic",
        )

    def _description(self, table: str) -> tuple[StructType | None, list[str]]:
        if (metadata := self._note(table)) == _BEING_REPLACED:
            raise FileNotFoundError(f"{self.path(table)} is not completely written")
        return (
            (StructType.fromJson(metadata["schema"]), metadata["layout"])
            if metadata
            else (None, [])
        )

    def _describe(
        self, table: str, schema: StructType, partition_cols: list[str]
    ) -> None:
        metadata = {"schema": schema.jsonValue(), "layout": partition_cols}
        files.write_metadata(self.spark, self._note_path(table), metadata)

    def _extend_description(
        self, table: str, schema: StructType, partition_cols: list[str]
    ) -> None:
        """Write metadata for a new table, or add new columns to an existing table's schema."""
        if not self.has(table):
            self._describe(table, schema, partition_cols)
            return
        stored_schema, stored_partition_cols = self._description(table)
        if stored_partition_cols != partition_cols:
            raise ValueError(
                f"{table} is partitioned by {stored_partition_cols}, not by {partition_cols}"
            )
        stored_schema = stored_schema or self.read_loads(table).schema
        if new_fields := [
            field for field in schema if field.name not in stored_schema.names
        ]:
            self._describe(
                table, StructType([*stored_schema, *new_fields]), partition_cols
            )

    def _note(self, table: str) -> Any:
        return files.read_metadata(self.spark, self._note_path(table))

    def _note_path(self, table: str) -> str:
        return f"{self.root}/_tables/{table}.json"

    def _partition_path(self, table: str, partition_col: str, value: Any) -> str:
        return f"{self.path(table)}/{partition_col}={_format_partition_value(value)}"

    def _staging(self, table: str) -> str:
        return f"{self.root}/_staging/{table}"

    def _swap_path(self, table: str) -> str:
        return f"{self.root}/_tables/{table}.swap.json"


def distinct_values(df: DataFrame, partition_col: str) -> list[Any]:
    """Collect the distinct partition values: one per partition, regardless of row count."""
    return [row[0] for row in df.select(partition_col).distinct().collect()]


def _format_partition_value(value: Any) -> str:
    """Format a partition value as Spark does in paths, rejecting values Spark would escape."""
    if value is None or not re.fullmatch("[A-Za-z0-9_-]+", str(value)):
        raise ValueError(
            f"partitions to replace must be days, numbers or plain words: {value!r}"
        )
    return str(value)


def _cluster_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns, splitting large partitions across several tasks."""
    return df.hint("rebalance", *partition_cols) if partition_cols else df
