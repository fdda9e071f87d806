"""Audit the header layouts sent by stores and the fact columns each one provides."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.text import text_lines
from crisper.inputs import Inputs
from crisper.operators.columns import EXCHANGE_NAMES
from crisper.streaming.feed import parse_envelopes

# Fact table columns, as named in exchange files.
FACT_HEADERS = [
    "Product_ID",
    "Category",
    "Stock_Quantity",
    "Units_Sold",
    "meantemp",
    "humidity",
    "Date_Received",
]


def header_layouts(messages: DataFrame) -> DataFrame:
    """Return the message count, normalized names and available fact columns per distinct header."""
    names = F.split("header", ",")
    rename_map = F.map_from_arrays(
        F.lit([*EXCHANGE_NAMES]), F.lit([*EXCHANGE_NAMES.values()])
    )

    def rename(name: Column) -> Column:
        return F.when(
            ~F.array_contains(names, rename_map[name]), rename_map[name]
        ).otherwise(name)

    normalized = F.transform(names, rename)
    available = F.filter(
        F.lit(FACT_HEADERS), lambda name: F.array_contains(normalized, name)
    )
    return (
        parse_envelopes(messages)
        .filter("usable")
        .groupBy(text_lines(F.col("data"), 2)[0].alias("header"))
        .agg(F.count("*").alias("messages"))
        .withColumn("normalized", F.array_join(normalized, ","))
        .withColumn("available", F.array_join(available, ","))
    )


def normalize_chunk_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header layout in the feed to the standard column names."""
    return header_layouts(Inputs(spark, data_dir).raw("chunk_messages"))
