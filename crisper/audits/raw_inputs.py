"""Data quality checks that run on the raw files before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import detect_date_format, format_date, parse_date
from crisper.inputs import Inputs
from crisper.operators.columns import records_to_dataframe, union_tables
from crisper.operators.quality import (
    expect_none,
    expect_unique,
    require_passed,
    run_checks,
)
from crisper.schemas import RAW_TABLE_SCHEMAS
from crisper.session import run_concurrently
from crisper.sources.store import Store

RAW_QUALITY = "raw_quality"
RAW_COLUMNS = "raw_columns"


def _either_missing(first: Column, second: Column) -> Column:
    return first.isNull() | second.isNull()


def _is_invalid_date(date_text: Column) -> Column:
    return parse_date(date_text).isNull()


def _listing_day_key(store: Column, product: Column, date_text: Column) -> list[Column]:
    return [store, product, parse_date(date_text)]


RAW_CHECKS = {
    "sales": [
        expect_none("id_missing", F.isnull, "product_id"),
        expect_none("stock_missing", F.isnull, "stock_quantity"),
        expect_none("stock_negative", lambda stock: stock < 0, "stock_quantity"),
        expect_none("date_unreadable", _is_invalid_date, "date_received"),
    ],
    "inventory": [
        expect_none("id_missing", _either_missing, "store_id", "product_id"),
        expect_none("date_unreadable", _is_invalid_date, "inventory_date"),
        expect_none("sold_negative", lambda sold: sold < 0, "units_sold"),
        expect_none(
            "sold_above_level",
            lambda sold, level: sold > level,
            "units_sold",
            "inventory_level",
        ),
        expect_unique(
            "key_repeated", _listing_day_key, "store_id", "product_id", "inventory_date"
        ),
    ],
    "weather": [
        expect_none("date_unreadable", _is_invalid_date, "weather_date"),
        expect_none("reading_missing", _either_missing, "meantemp", "humidity"),
        expect_none(
            "humidity_range", lambda humidity: ~humidity.between(0, 100), "humidity"
        ),
    ],
    "promotions": [
        expect_none("tenure_missing", F.isnull, "card_tenure"),
        expect_none("resp_invalid", lambda resp: ~resp.isin(0, 1), "resp"),
    ],
}
DATASET_TABLES = {
    "sales": ["product_receipts"],
    "inventory": ["store_inventory"],
    "weather": ["weather_history", "weather_recent"],
    "promotions": ["promo_customers"],
}
DATE_COLUMNS = {
    "sales": "date_received",
    "inventory": "inventory_date",
    "weather": "weather_date",
}


def validate_raw_inputs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Check the four raw inputs for nulls, invalid dates, out-of-range values and duplicates.

    Writes the returned report to `raw_quality` and the column presence checks to `raw_columns`.
    A failed check in either report raises an error only if `strict` is set.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir)
    value_reports, column_results = [], []
    for dataset, table_names in DATASET_TABLES.items():
        tables = {name: inputs.raw(name) for name in table_names}
        report = run_checks(union_tables(*tables.values()), RAW_CHECKS[dataset])
        value_reports.append(report.select(F.lit(dataset).alias("dataset"), "*"))
        column_results += [
            {
                "dataset": name,
                "check_name": f"{column}_exists",
                "passed": column in df.columns,
            }
            for name, df in tables.items()
            for column in RAW_TABLE_SCHEMAS[name]
        ]
    quality_report, column_report = run_concurrently(
        spark,
        lambda: store.publish(RAW_QUALITY, union_tables(*value_reports)),
        lambda: store.publish(RAW_COLUMNS, records_to_dataframe(spark, column_results)),
    )
    if strict:
        require_passed(union_tables(column_report, quality_report))
    return quality_report


def date_forms(date_strings: DataFrame) -> DataFrame:
    """Count `text` values per `dataset` and date format, parsing each distinct value once."""
    day = parse_date(F.col("text"))
    return (
        date_strings.groupBy("dataset", "text")
        .count()
        .groupBy("dataset", detect_date_format(F.col("text")).alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            format_date(F.min(day)).alias("first_day"),
            format_date(F.max(day)).alias("last_day"),
        )
    )


def audit_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each date column by format, including unparseable values."""
    inputs = Inputs(spark, data_dir)
    date_dfs = [
        inputs.raw(table).select(
            F.lit(dataset).alias("dataset"), F.col(column).alias("text")
        )
        for dataset, column in DATE_COLUMNS.items()
        for table in DATASET_TABLES[dataset]
    ]
    return date_forms(union_tables(*date_dfs))
