"""Helpers for column renaming, selection, unions and null normalization."""

import re
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.schemas import COLUMN_ALIASES, Columns, quoted

# Maps source headers to the column names used in files exchanged with other systems.
EXCHANGE_NAMES = {
    "Catagory": "Category",
    "Product ID": "Product_ID",
    "Stock Quantity": "Stock_Quantity",
    "Units Sold": "Units_Sold",
    "Date": "Date_Received",
}


def match_headers(
    headers: Iterable[str], canonical_names: Iterable[str]
) -> dict[str, str]:
    """Map each canonical column name to its first matching header, omitting unmatched names.

    Matching ignores case, treats spaces and slashes as underscores, and accepts known aliases.
    """
    header_pairs = [(re.sub("[ /]", "_", header.lower()), header) for header in headers]
    matches = {
        name: [
            header
            for normalized, header in header_pairs
            if normalized in (name, COLUMN_ALIASES.get(name))
        ]
        for name in canonical_names
    }
    return {name: candidates[0] for name, candidates in matches.items() if candidates}


def normalize_columns(
    rows: DataFrame, renames: Mapping[str, str] = EXCHANGE_NAMES
) -> DataFrame:
    """Rename columns, skipping any that are missing or whose target name already exists."""
    input_cols = rows.columns
    safe_renames = {old: new for old, new in renames.items() if new not in input_cols}
    return rows.toDF(*[safe_renames.get(name, name) for name in input_cols])


def select_available(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that are missing."""
    input_cols = set(rows.columns)
    return rows.select([quoted(name) for name in columns if name in input_cols])


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_table(spark: SparkSession, schema: Columns) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        [F.lit(None).cast(dtype).alias(name) for name, dtype in schema.items()]
    )


def records_to_dataframe(
    spark: SparkSession, records: list[dict[str, Any]]
) -> DataFrame:
    """Convert a few records, such as job metrics, to a DataFrame. Arrow avoids Python tasks."""
    return spark.createDataFrame(pa.Table.from_pylist(records)).coalesce(1)


def row_bytes(rows: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, assuming string and fixed-width columns."""
    fixed_bytes = F.lit(8 * (len(rows.columns) + 1)).cast("bigint")
    string_bytes = [
        F.zeroifnull(F.octet_length(name))
        for name, dtype in rows.dtypes
        if dtype == "string"
    ]
    return sum(string_bytes, fixed_bytes)


def missing_to_null(rows: DataFrame) -> DataFrame:
    """Replace empty strings and NaN with null, the only missing value the operators handle.

    This matters for NaN, which Spark treats as greater than any threshold.
    """
    sql_templates = {
        "string": "nullif({}, '')",
        "double": "nanvl({}, null)",
        "float": "nanvl({}, null)",
    }
    return rows.withColumns(
        {
            name: F.expr(sql_templates[dtype].format(quoted(name)))
            for name, dtype in rows.dtypes
            if dtype in sql_templates
        }
    )


def format_for_display(rows: DataFrame) -> DataFrame:
    """Cast all columns to string for display, replacing missing values with empty strings."""
    string_cols = [F.col(quoted(name)).cast("string") for name in rows.columns]
    return missing_to_null(rows).select(string_cols).fillna("")


def evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, so that it is evaluated only once.

    Spark inlines a plain column's expression into every filter that references it. The output of
    `explode` is not inlined, so downstream filters reuse the computed value.
    """
    return rows.withColumn(name, F.explode_outer(F.array(value)))
