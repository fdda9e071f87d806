"""Read and write CSV with headers, preserving commas, quotes, newlines and surrounding spaces.

Quoted newlines make a file non-splittable, so a single task must read it. Large inputs should
therefore be directories of files, like the outputs written here. If raw files are known to have
no quoted newlines, set `splittable` to let multiple tasks read each file.
"""

import csv
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date, parse_iso_day
from crisper.functions.numbers import NUMBER_PATTERN, INTEGER_PATTERN
from crisper.operators.columns import empty_table, match_headers, union_tables
from crisper.schemas import Columns, to_ddl, quoted
from crisper.session import materialize
from crisper.sources import files

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
HEADER_METADATA_FILE = "_header.json"

# Maps each column kind returned by `infer_kinds` to its Spark data type.
KIND_TYPES = {"integer": "bigint", "float": "double", "date": "date", "text": "string"}


def write_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    max_rows_per_file: int = files.MAX_ROWS_PER_FILE,
    codec: Mapping[str, str] | None = None,
) -> None:
    """Write CSV files with headers, overwriting the output directory."""
    writer = df.write.options(
        header=True, maxRecordsPerFile=max_rows_per_file, **CSV_OPTIONS
    )
    writer = writer.options(**(codec or {}))
    writer.save(path, "csv", "overwrite", partition_by, partitionOverwriteMode="static")
    header = [name for name in df.columns if name != partition_by]
    files.write_metadata(df.sparkSession, f"{path}/{HEADER_METADATA_FILE}", header)


def read_header_metadata(spark: SparkSession, path: str) -> list[str] | None:
    """Return the header of a directory written by `write_csv`, or None for any other path."""
    return files.read_metadata(spark, f"{path}/{HEADER_METADATA_FILE}")


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    columns: Columns,
    scan_columns: Mapping[str, Column] | None = None,
    header: Sequence[str] | None = None,
    splittable: bool = False,
) -> DataFrame:
    """Read and cast the declared columns that appear in at least one file.

    Columns are matched against each file's own header. Missing columns and invalid values become
    null, and empty files yield no rows. `scan_columns` adds columns that may reference `_metadata`.
    Passing a `header` shared by all files skips header discovery; it is still validated.
    """
    paths = [path] if isinstance(path, str) else path
    extra_cols = [column.alias(name) for name, column in (scan_columns or {}).items()]
    reader = _csv_reader(spark).option("multiLine", not splittable)
    if header is None and len(paths) == 1:
        header = read_header_metadata(spark, paths[0])
    if header is None:
        return _read_mixed_headers(spark, reader, paths, columns, extra_cols)

    mapping = match_headers(header, columns)
    double_fields = {
        field for name, field in mapping.items() if columns[name] == "double"
    }
    schema = {
        field: "double" if field in double_fields else "string" for field in header
    }
    df = reader.option("enforceSchema", False).schema(to_ddl(schema)).csv(paths)
    casts = [
        cast_field(F.col(quoted(mapping[name])), columns[name]).alias(name)
        for name in mapping
    ]
    return df.select(*extra_cols, *casts)


def cast_field(field: Column, dtype: str) -> Column:
    """Cast a CSV field to `dtype`, or null if invalid. Integers may be formatted as `12.0`."""
    if dtype == "date":
        return parse_date(field)
    if dtype in ("int", "bigint"):
        without_fraction = F.regexp_replace(field, r"\.0*\z", "")
        return (
            F.when(field.contains("."), without_fraction)
            .otherwise(field)
            .try_cast(dtype)
        )
    return field.try_cast(dtype)


def read_text_columns(spark: SparkSession, path: str) -> DataFrame:
    """Read all columns as strings, keeping their original header names."""
    return _csv_reader(spark).csv(path)


def infer_kinds(raw_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each string column's non-null values, in a single pass.

    Spark's inference is more permissive: it reads `1d` as a number and `2024-1-5` as a timestamp.
    """
    int_flag = 1
    float_flag = 2
    date_flag = 4
    text_flag = 8

    def get_type_flag(text: Column) -> Column:
        return (
            F.when(text.isNull(), 0)
            .when(text.isin("Infinity", "-Infinity"), float_flag)
            .when(text >= "A", text_flag)
            .when(text.rlike(INTEGER_PATTERN), int_flag)
            .when(text.rlike(NUMBER_PATTERN), float_flag)
            .when(parse_iso_day(text).isNotNull(), date_flag)
            .otherwise(text_flag)
        )

    type_mask = F.bit_or(get_type_flag(F.col("text")))
    kind = (
        F.when(type_mask == int_flag, "integer")
        .when(type_mask.isin(float_flag, int_flag | float_flag), "float")
        .when(type_mask == date_flag, "date")
        .otherwise("text")
    )
    names = raw_df.columns
    fields = raw_df.select(
        F.posexplode(F.array(*map(quoted, names))).alias("position", "text")
    )
    headers = raw_df.sparkSession.tvf.posexplode(F.lit(names)).toDF("position", "name")
    return (
        union_tables(fields, headers)
        .groupBy((F.col("position") + 1).alias("column_no"))
        .agg(
            kind.alias("kind"),
            F.count("text").alias("filled_rows"),
            F.count_if(F.isnull("name")).alias("row_count"),
        )
        .select(
            F.element_at(F.lit(names), F.col("column_no")).alias("column_name"), "*"
        )
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files, inferring the schema from all rows.

    Integers that overflow bigint are read as decimals, or as strings beyond 38 digits.
    """
    raw_df = read_text_columns(spark, path)
    kinds = infer_kinds(raw_df).select("column_name", "kind").collect()
    dtypes = {name: KIND_TYPES[kind] for name, kind in kinds}

    def infer_integer_type(name: str) -> Column:
        text = F.col(quoted(name))
        candidates = [
            F.when(F.count(text.try_cast(dtype)) == F.count(text), dtype)
            for dtype in ("bigint", "decimal(38,0)", "string")
        ]
        return F.coalesce(*candidates)

    if integer_cols := [name for name, kind in kinds if kind == "integer"]:
        dtypes.update(
            zip(
                integer_cols, raw_df.agg(*map(infer_integer_type, integer_cols)).first()
            )
        )
    return raw_df.select(
        [F.col(quoted(name)).cast(dtypes[name]) for name in raw_df.columns]
    )


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(header=True, multiLine=True, **CSV_OPTIONS)


def _read_mixed_headers(
    spark: SparkSession,
    reader: DataFrameReader,
    paths: list[str],
    columns: Columns,
    extra_cols: list[Column],
) -> DataFrame:
    """Read all files positionally, then map positions to columns using each file's header."""
    lines = spark.read.text(paths).filter(F.trim("value") != "")
    numbered = lines.select(
        F.col("_metadata.file_path").alias("_path"),
        "value",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    headers = materialize(
        numbered.groupBy("_path").agg(F.min_by("value", "place").alias("header"))
    )
    header_lines = sorted(
        row.header for row in headers.select("header").distinct().collect()
    )
    if not header_lines:
        empty = reader.schema("unused string").csv([]).select(*extra_cols)
        return union_tables(empty, empty_table(spark, columns))
    layouts = [next(csv.reader([line], strict=True)) for line in header_lines]
    mappings = [match_headers(layout, columns) for layout in layouts]
    fields = [f"_field_{position}" for position in range(max(map(len, layouts)))]

    def resolve_column(name: str) -> Column:
        candidates = [
            F.when(
                F.col("_layout") == index, F.col(fields[layout.index(mapping[name])])
            )
            for index, (layout, mapping) in enumerate(zip(layouts, mappings), 1)
            if name in mapping
        ]
        return cast_field(F.coalesce(*candidates), columns[name]).alias(name)

    df = reader.schema(to_ddl(dict.fromkeys(fields, "string"))).csv(paths)
    df = df.select(*extra_cols, *fields, F.col("_metadata.file_path").alias("_path"))
    layout_index = F.array_position(F.lit(header_lines), F.col("header"))
    file_layouts = headers.select("_path", layout_index.alias("_layout"))
    matched_cols = [
        name for name in columns if any(name in mapping for mapping in mappings)
    ]
    # Safe to broadcast: one row per file is smaller than Spark's own file listing for the scan.
    joined = df.join(F.broadcast(file_layouts), "_path")
    return joined.select(
        *df.columns[: len(extra_cols)], *map(resolve_column, matched_cols)
    )
