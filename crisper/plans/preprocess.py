"""Preprocess the raw inputs and write them to the processed folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.functions.numbers import total
from crisper.functions.risk import is_perishable
from crisper.inputs import Inputs
from crisper.operators.columns import union_tables
from crisper.operators.promotions import weekly_promotions
from crisper.operators.quality import DataQualityError
from crisper.operators.weather import with_row_no
from crisper.session import run_concurrently
from crisper.sources import files
from crisper.sources.csv_files import write_csv
from crisper.sources.processed import CHUNK_PREFIX, ProcessedFolder

UNDATED_INVENTORY = "undated_inventory"


def combine_weather_files(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """Concatenate the older and newer weather files into `weather_daily`."""
    processed = ProcessedFolder(spark, processed_dir)
    processed.write("weather_daily", with_row_no(Inputs(spark, data_dir).weather_lines))
    return processed.read("weather_daily")


def preprocess_weather(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write weather data with dates parsed and nulls filled; `strict` raises on invalid dates."""
    processed = ProcessedFolder(spark, processed_dir)
    write_weather(Inputs(spark, data_dir), processed, strict)
    return processed.read("weather_daily_clean")


def preprocess_sales(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """Write the perishable sales rows, correcting the misspelled category column name."""
    processed = ProcessedFolder(spark, processed_dir)
    write_sales(Inputs(spark, data_dir), processed)
    return processed.read("sales_perishables")


def preprocess_promotions_weekly(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """Write the promotion records aggregated into ten card tenure bins."""
    processed = ProcessedFolder(spark, processed_dir)
    write_promotions(Inputs(spark, data_dir), processed)
    return processed.read("promotions_weekly")


def preprocess_inventory_chunks(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Partition the perishable inventory into daily chunks and return a summary of each chunk."""
    processed = ProcessedFolder(spark, processed_dir)
    write_inventory(Inputs(spark, data_dir), processed, strict)
    chunks = (
        processed.read_chunks()
        .groupBy("day", "chunk_name")
        .agg(F.count("*").alias("row_count"), total("units_sold").alias("units_sold"))
    )
    chunk_no = F.regexp_extract("chunk_name", f"{CHUNK_PREFIX}([0-9]+)", 1).try_cast(
        "int"
    )
    return chunks.select(
        "day", chunk_no.alias("chunk_no"), "chunk_name", "row_count", "units_sold"
    )


def scan_chunk_folder(
    spark: SparkSession, data_dir: str, processed_dir: str | None = None
) -> DataFrame:
    """Write the daily chunks and return all their rows, each tagged with its chunk name."""
    processed = ProcessedFolder(spark, processed_dir)
    write_inventory(Inputs(spark, data_dir), processed)
    return processed.read_chunks()


def preprocess_all_inputs(
    spark: SparkSession,
    data_dir: str,
    processed_dir: str | None = None,
    strict: bool = False,
    plain_chunks: bool = False,
) -> DataFrame:
    """Write all processed datasets and report their input and output row counts.

    Daily chunk files are gzipped unless `plain_chunks` is set.
    """
    inputs = Inputs(spark, data_dir)
    processed = ProcessedFolder(
        spark, processed_dir, None if plain_chunks else files.GZIP
    )
    write_everything(inputs, processed, strict)

    def summarize(dataset: str, raw: DataFrame, output: DataFrame) -> DataFrame:
        n_chunks = (
            F.count_distinct("chunk_name")
            if "chunk_name" in output.columns
            else F.lit(None)
        )
        return union_tables(
            raw.agg(F.count("*").alias("rows_in")),
            output.agg(
                F.count("*").alias("rows_out"), n_chunks.cast("bigint").alias("chunks")
            ),
        ).withColumn("dataset", F.lit(dataset))

    metrics = union_tables(
        summarize(
            "sales", inputs.raw("product_receipts"), processed.read("sales_perishables")
        ),
        summarize("inventory", inputs.lines, processed.read_chunks()),
        summarize(
            "weather", inputs.weather_lines, processed.read("weather_daily_clean")
        ),
        summarize(
            "promotions",
            inputs.raw("promo_customers"),
            processed.read("promotions_weekly"),
        ),
    )
    return metrics.groupBy("dataset").agg(
        *[F.max(name).alias(name) for name in ("rows_in", "rows_out", "chunks")]
    )


def write_everything(
    inputs: Inputs, processed: ProcessedFolder, strict: bool = False
) -> None:
    """Write the inventory chunks and the three batch datasets."""
    run_concurrently(
        inputs.spark,
        lambda: write_inventory(inputs, processed, strict),
        lambda: write_batch_datasets(inputs, processed, strict),
    )


def write_batch_datasets(
    inputs: Inputs, processed: ProcessedFolder, strict: bool = False
) -> None:
    """Write sales, weather and promotions."""
    run_concurrently(
        inputs.spark,
        lambda: write_sales(inputs, processed),
        lambda: write_weather(inputs, processed, strict),
        lambda: write_promotions(inputs, processed),
    )


def write_transform_inputs(inputs: Inputs, processed: ProcessedFolder) -> None:
    """Write the star schema inputs: sales, weather and inventory chunks."""
    run_concurrently(
        inputs.spark,
        lambda: write_inventory(inputs, processed),
        lambda: write_sales(inputs, processed),
        lambda: write_weather(inputs, processed),
    )


def write_sales(inputs: Inputs, processed: ProcessedFolder) -> None:
    processed.write("sales_perishables", inputs.sales)


def write_promotions(inputs: Inputs, processed: ProcessedFolder) -> None:
    processed.write(
        "promotions_weekly", weekly_promotions(inputs.raw("promo_customers"))
    )


def write_weather(
    inputs: Inputs, processed: ProcessedFolder, strict: bool = False
) -> None:
    if strict:
        _require_valid_dates(
            inputs.weather_lines.filter(parse_date(F.col("weather_date")).isNull()),
            "weather",
        )
    processed.write("weather_daily_clean", inputs.weather)


def write_inventory(
    inputs: Inputs, processed: ProcessedFolder, strict: bool = False
) -> None:
    """Write the chunks. Quarantine perishable rows with invalid dates, or raise if `strict`."""
    undated = inputs.lines.filter(is_perishable() & F.col("day").isNull()).drop("day")
    if strict:
        _require_valid_dates(undated, "inventory")
    run_concurrently(
        inputs.spark,
        lambda: processed.write_chunks(inputs.perishable_lines),
        lambda: write_csv(
            undated.hint("rebalance"), processed.location(UNDATED_INVENTORY)
        ),
    )


def _require_valid_dates(invalid_df: DataFrame, dataset: str) -> None:
    count, first_line = invalid_df.agg(F.count("*"), F.min("line_no")).first()
    if count:
        raise DataQualityError(
            f"{count} {dataset} dates are unreadable, as on line {first_line}"
        )
