"""Read raw input tables, each stored as a `<table>.parquet` or `<table>.csv` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.operators.columns import match_headers, select_available
from crisper.operators.ordering import with_row_number
from crisper.schemas import RAW_TABLE_SCHEMAS, Columns, quoted
from crisper.session import materialize
from crisper.sources import files
from crisper.sources.csv_files import read_csv

# Set to true to split each raw CSV file across tasks. Only safe without quoted line breaks.
SPLITTABLE_SETTING = "spark.crisper.splittableCsv"


def has_raw(spark: SparkSession, raw_dir: str, table: str) -> bool:
    """Return whether the table exists in `raw_dir` as Parquet or CSV."""
    return any(
        files.exists(spark, f"{raw_dir}/{table}.{ext}") for ext in ("parquet", "csv")
    )


def read_raw(
    spark: SparkSession, raw_dir: str, table: str, schema: Columns | None = None
) -> DataFrame:
    """Read a raw table with standardized column names, omitting columns missing from the source.

    CSV rows without line numbers are numbered by file name, then by position within the file.
    """
    schema = schema or RAW_TABLE_SCHEMAS[table]
    if files.exists(spark, path := f"{raw_dir}/{table}.parquet"):
        df = spark.read.parquet(path)
        headers = match_headers(df.columns, schema)
        return df.selectExpr(
            *[
                f"cast({quoted(header)} as {schema[name]}) {name}"
                for name, header in headers.items()
            ]
        )
    if not files.exists(spark, path := f"{raw_dir}/{table}.csv"):
        raise FileNotFoundError(
            f"{raw_dir} holds neither {table}.parquet nor {table}.csv"
        )
    order_cols = {
        "_file": F.col("_metadata.file_path"),
        "_block_start": F.col("_metadata.file_block_start"),
        "_place": F.monotonically_increasing_id(),
    }
    splittable = spark.conf.get(SPLITTABLE_SETTING, "false").lower() == "true"
    df = read_csv(spark, path, schema, order_cols, splittable=splittable)
    if "line_no" in schema and "line_no" not in df.columns:
        df = with_row_number(materialize(df), list(order_cols), "line_no")
    return select_available(df, schema)
