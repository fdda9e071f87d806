"""Detect perishable goods that all jobs filter out because their category is misspelled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.functions.text import ascii_lower
from crisper.inputs import Inputs
from crisper.operators.columns import evaluated_once, union_tables
from crisper.schemas import PERISHABLE_CATEGORIES


def misspelled_categories(rows: DataFrame) -> DataFrame:
    """Return the row count and total `units` per `dataset` and misspelled perishable category.

    Only detects differences in case, whitespace, or "and" versus "&".
    """

    def normalize(text: Column) -> Column:
        return F.regexp_replace(
            F.replace(ascii_lower(text), F.lit("&"), F.lit("and")), r"\s", ""
        )

    normalized = normalize(F.col("category"))
    matches = [
        F.when(normalized == normalize(F.lit(name)), name)
        for name in PERISHABLE_CATEGORIES
    ]
    return (
        rows.groupBy("dataset", "category")
        .agg(F.count("*").alias("row_count"), total("units").alias("units"))
        .transform(evaluated_once, "meant", F.coalesce(*matches))
        .filter(F.col("category") != F.col("meant"))
        .select("dataset", "category", "meant", "row_count", "units")
    )


def audit_category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the received stock and store sales missed by the exact-match perishable filter."""
    inputs = Inputs(spark, data_dir)
    sources = [
        ("sales", "product_receipts", "stock_quantity"),
        ("inventory", "store_inventory", "units_sold"),
    ]
    tagged = [
        inputs.raw(table).withColumns(
            {"dataset": F.lit(dataset), "units": F.col(units_col)}
        )
        for dataset, table, units_col in sources
    ]
    return misspelled_categories(union_tables(*tagged))
