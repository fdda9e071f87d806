"""CSV I/O for the processed folder: three cleaned batch datasets and daily inventory chunks.

    sales_perishables.csv
    weather_daily_clean.csv
    promotions_weekly.csv
    inventory/chunk=inventory_chunk_<n>_<yyyy-MM-dd>.csv

Each is written as a directory of part files, but can also be read from a single file. Files that
external tools write to the top level are read too: `inventory_chunk_*` as chunks and, for the star
schema, every `sales*.csv`, `inventory*.csv` and `weather*.csv`.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.operators.columns import (
    empty_table,
    missing_to_null,
    row_bytes,
    select_available,
    union_tables,
)
from crisper.schemas import (
    CHUNK_SCHEMA,
    CHUNK_HEADERS,
    CLEAN_WEATHER_SCHEMA,
    COMBINED_WEATHER_SCHEMA,
    SALES_SCHEMA,
    WEEKLY_PROMOTIONS_SCHEMA,
)
from crisper.session import materialize, work_folder
from crisper.sources import files
from crisper.sources.csv_files import read_csv, write_csv

DATASET_SCHEMAS = {
    "sales_perishables": SALES_SCHEMA,
    "weather_daily": COMBINED_WEATHER_SCHEMA,
    "weather_daily_clean": CLEAN_WEATHER_SCHEMA,
    "promotions_weekly": WEEKLY_PROMOTIONS_SCHEMA,
}
CHUNK_PREFIX = "inventory_chunk_"
# Approximate size limit for a chunk file, since each file is published as a single event.
CHUNK_FILE_BYTES = 10 * 2**20
# Use enough runs of normal-sized rows to spread the long rows between them evenly across files.
RUNS_PER_FILE = 500


class ProcessedFolder:
    """Reads and writes a processed folder. Defaults to a new one in the shared work directory.

    `codec` (e.g. `files.GZIP`) sets the compression for written chunks. Reads accept any codec.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        codec: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path or work_folder(spark, "processed")
        self.codec = codec

    def location(self, dataset: str) -> str:
        return f"{self.path}/{dataset}.csv"

    def has(self, dataset: str) -> bool:
        return files.exists(self.spark, self.location(dataset))

    def read(self, dataset: str) -> DataFrame:
        return missing_to_null(
            read_csv(self.spark, self.location(dataset), DATASET_SCHEMAS[dataset])
        )

    def write(self, dataset: str, rows: DataFrame) -> None:
        """Overwrite a dataset."""
        write_csv(
            select_available(rows, DATASET_SCHEMAS[dataset]), self.location(dataset)
        )

    def find(self, kind: str) -> list[str]:
        """List the sales, inventory or weather paths. `x_clean.csv` supersedes `x.csv`."""
        paths = files.glob_paths(self.spark, f"{self.path}/{kind}*.csv")
        if kind == "inventory":
            return sorted({*paths, *self.chunk_paths()})
        return [
            path
            for path in paths
            if f"{path.removesuffix('.csv')}_clean.csv" not in paths
        ]

    def read_sales(self) -> DataFrame:
        """Read all sales files into one DataFrame."""
        return missing_to_null(read_csv(self.spark, self.find("sales"), SALES_SCHEMA))

    def read_inventory(self) -> DataFrame:
        """Read the chunks and all other inventory files into one DataFrame."""
        return self._read_lines(self.find("inventory"))

    def read_weather(self) -> DataFrame | None:
        """Read all weather files into one DataFrame, or return None if there are none."""
        if not (paths := self.find("weather")):
            return None
        df = read_csv(
            self.spark, paths, {**CLEAN_WEATHER_SCHEMA, "weather_date": "date"}
        )
        if date_cols := select_available(df, ["day", "weather_date"]).columns:
            df = df.withColumn("day", F.coalesce(*date_cols)).drop("weather_date")
        return missing_to_null(df)

    @property
    def chunk_folder(self) -> str:
        return f"{self.path}/inventory"

    @property
    def chunk_pattern(self) -> str:
        """Glob pattern that matches exactly the chunk paths."""
        managed_globs = f"inventory/chunk={CHUNK_PREFIX}*,inventory/delivery_*/chunk={CHUNK_PREFIX}*"
        return f"{self.path}/{{{CHUNK_PREFIX}*,{managed_globs}}}"

    def chunk_paths(self) -> list[str]:
        """List the paths of all chunks."""
        return files.glob_paths(self.spark, self.chunk_pattern)

    def read_chunks(self) -> DataFrame:
        """Read all chunks, adding `chunk_name`. Return an empty, typed DataFrame if none exist."""
        chunk_name = F.substring_index(chunk_file_name(), "/", 1)
        return self._read_lines(self.chunk_paths(), chunk_name=chunk_name)

    def write_chunks(
        self, lines_df: DataFrame, file_bytes: int = CHUNK_FILE_BYTES
    ) -> None:
        """Overwrite the chunks with dated rows, one chunk per day, numbered by first appearance."""
        if external_paths := files.glob_paths(
            self.spark, f"{self.path}/{CHUNK_PREFIX}*"
        ):
            raise FileExistsError(
                f"{external_paths[0]} would be read along with the new chunks"
            )
        self._deliver(lines_df, {"names": {}, "rows": 0, "deliveries": 0}, file_bytes)

    def add_chunks(
        self, lines_df: DataFrame, file_bytes: int = CHUNK_FILE_BYTES
    ) -> None:
        """Append the dated rows that are not already in the chunks, writing them to new files.

        Duplicates are preserved: given three identical rows, one is added if two are stored.
        Committed files are never rewritten, and an interrupted call is safe to retry.
        """
        manifest = files.read_metadata(self.spark, self._chunk_note)
        if manifest is None:
            self.write_chunks(lines_df, file_bytes)
            return
        days = {
            row[0]
            for row in lines_df.select(F.col("day").cast("string")).distinct().collect()
        }
        uncommitted_dir = f"/delivery_{manifest['deliveries']}/"
        paths = [
            path
            for path in self.chunk_paths()
            if uncommitted_dir not in path
            and path.removesuffix(".csv").rpartition("_")[2] in days
        ]
        incoming_df = _align_to_chunk_schema(lines_df)
        new_df = incoming_df.exceptAll(_align_to_chunk_schema(self._read_lines(paths)))
        self._deliver(
            materialize(new_df).withColumn("line_no", F.lit(0)), manifest, file_bytes
        )

    def chunk_rows(self) -> int:
        """Return the total number of rows written to the chunks."""
        return files.read_metadata(self.spark, self._chunk_note)["rows"]

    @property
    def _chunk_note(self) -> str:
        return f"{self.chunk_folder}/_chunks.json"

    def _read_lines(self, paths: list[str], **scan_cols: Column) -> DataFrame:
        managed_paths = [path for path in paths if f"/chunk={CHUNK_PREFIX}" in path]
        path_groups = (
            (managed_paths, list(CHUNK_HEADERS.values())),
            (sorted({*paths} - {*managed_paths}), None),
        )
        dfs = [
            read_csv(self.spark, group, CHUNK_SCHEMA, scan_cols, header)
            for group, header in path_groups
            if group
        ]
        if not dfs:
            return empty_table(
                self.spark, {**dict.fromkeys(scan_cols, "string"), **CHUNK_SCHEMA}
            )
        return missing_to_null(union_tables(*dfs))

    def _deliver(self, lines_df: DataFrame, manifest: Mapping, file_bytes: int) -> None:
        """Write the rows as the next delivery, then commit it by updating the manifest.

        Collects one row per calendar day to the driver. Rebalancing produces a single file for a
        small day and splits a large day across several tasks.
        """
        df = _align_to_chunk_schema(lines_df)
        stats_df = lines_df.groupBy(F.col("day").cast("string").alias("day")).agg(
            F.min("line_no").alias("first_line"),
            F.count("*").alias("lines"),
            F.sum(row_bytes(select_available(lines_df, CHUNK_SCHEMA))).alias("size"),
        )
        daily_stats = sorted(
            stats_df.collect(), key=lambda stats: (stats.first_line or 0, stats.day)
        )
        chunk_names = dict(manifest["names"])
        for stats in daily_stats:
            chunk_names.setdefault(
                stats.day, f"{CHUNK_PREFIX}{len(chunk_names)}_{stats.day}.csv"
            )
        lookup_table = pa.table(
            {"day": [*chunk_names], "chunk": [*chunk_names.values()]}
        )
        lookup_df = self.spark.createDataFrame(lookup_table, "day string, chunk string")
        df = df.hint("rebalance", "day").withColumn("day", F.col("day").cast("string"))
        df = df.join(F.broadcast(lookup_df), "day")
        # Files are split by row count, so leave headroom and interleave long rows to limit size.
        max_avg_row_bytes = max(
            (stats.size / stats.lines for stats in daily_stats), default=1
        )
        rows_per_file = math.ceil(0.8 * file_bytes / max_avg_row_bytes)
        if any(stats.lines > rows_per_file for stats in daily_stats):
            df = _interleave_long_rows(df, rows_per_file, file_bytes)
        delivery_id = manifest["deliveries"]
        output_dir = (
            f"{self.chunk_folder}/delivery_{delivery_id}"
            if delivery_id
            else self.chunk_folder
        )
        write_csv(
            df.withColumnsRenamed(CHUNK_HEADERS),
            output_dir,
            "chunk",
            rows_per_file,
            self.codec,
        )
        total_rows = manifest["rows"] + sum(stats.lines for stats in daily_stats)
        new_manifest = {
            "names": chunk_names,
            "rows": total_rows,
            "deliveries": delivery_id + 1,
        }
        files.write_metadata(self.spark, self._chunk_note, new_manifest)


def chunk_file_name() -> Column:
    """Return the source file path, starting at the chunk name, for a scan of chunk files."""
    suffix = F.substring_index("_metadata.file_path", CHUNK_PREFIX, -1)
    return F.concat(F.lit(CHUNK_PREFIX), suffix)


def _interleave_long_rows(
    rows: DataFrame, rows_per_file: int, file_bytes: int
) -> DataFrame:
    """Sort by chunk and spread out long rows. Other rows stay in runs, which sort much faster."""
    row_id = F.monotonically_increasing_id()
    is_long = row_bytes(rows.drop("chunk", "day")) > file_bytes / rows_per_file
    run_id = F.floor(F.col("_place") / math.ceil(rows_per_file / RUNS_PER_FILE))
    sort_key = F.when(is_long, F.hash("_place")).otherwise(F.hash(run_id))
    keyed_df = rows.withColumn("_place", row_id).withColumn("_place", sort_key)
    return keyed_df.sortWithinPartitions("chunk", "_place").drop("_place")


def _align_to_chunk_schema(df: DataFrame) -> DataFrame:
    """Select the chunk schema's columns, filling any missing ones with nulls."""
    missing_cols = {
        name: dtype for name, dtype in CHUNK_SCHEMA.items() if name not in df.columns
    }
    null_cols = {name: F.lit(None).cast(dtype) for name, dtype in missing_cols.items()}
    return df.withColumns(null_cols).select(*CHUNK_SCHEMA)
