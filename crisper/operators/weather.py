"""Operators to combine and clean daily weather files and join weather to other tables by date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.functions.risk import RISK_COLUMN, weather_risk
from crisper.operators.columns import missing_to_null, select_available, union_tables
from crisper.operators.ordering import forward_fill, with_row_number
from crisper.schemas import CLEAN_WEATHER_SCHEMA

FILE_ORDER = ["file_no", "line_no"]

# Column names for the weather readings when joined to other tables.
READING_NAMES = {"meantemp": "weather_temp", "humidity": "weather_humidity"}


def union_weather_files(*dfs: DataFrame) -> DataFrame:
    """Union the weather files, given oldest first, keeping overlapping and duplicate days."""
    numbered_dfs = [
        df.withColumn("file_no", F.lit(file_no)) for file_no, df in enumerate(dfs)
    ]
    return missing_to_null(union_tables(*numbered_dfs))


def forward_fill_weather(weather: DataFrame) -> DataFrame:
    """Parse dates, forward-fill missing dates and readings in file order, and add `row_no`."""
    parsed_df = weather.withColumn("day", parse_date(F.col("weather_date")))
    fill_columns = select_available(parsed_df, CLEAN_WEATHER_SCHEMA).columns
    return forward_fill(
        parsed_df.select(*FILE_ORDER, *fill_columns),
        FILE_ORDER,
        fill_columns,
        number_as="row_no",
    )


def with_row_no(weather: DataFrame) -> DataFrame:
    """Replace the file and line numbers with a sequential `row_no` across all files."""
    return with_row_number(weather, FILE_ORDER, "row_no").drop(*FILE_ORDER)


def weather_by_day(weather: DataFrame) -> DataFrame:
    """Deduplicate to one row per day, keeping the readings from each day's last row."""
    sort_key = F.struct(*select_available(weather, ["row_no", *FILE_ORDER]).columns)
    readings = [
        F.max_by(source, sort_key).alias(name) for source, name in READING_NAMES.items()
    ]
    return weather.dropna(subset="day").groupBy("day").agg(*readings)


def with_daily_weather(
    df: DataFrame, daily_weather: DataFrame, on: str = "day"
) -> DataFrame:
    """Add weather readings and spoilage risk by date without dropping or duplicating rows.

    `daily_weather` must have at most one row per calendar day, which bounds the broadcast size.
    """
    weather_lookup = F.broadcast(daily_weather.withColumnRenamed("day", on))
    return df.join(weather_lookup, on, "left").withColumn(RISK_COLUMN, weather_risk())
