"""Load the tables of a raw data directory and apply the cleaning shared by all jobs."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crisper.operators import facts, inventory, receipts, weather
from crisper.operators.columns import empty_table
from crisper.schemas import RAW_TABLE_SCHEMAS
from crisper.session import run_concurrently
from crisper.sources import files
from crisper.sources.raw import has_raw, read_raw
from crisper.sources.store import Store

DAILY_ROWS_SETTING = "spark.crisper.dailyRowsStore"
DAILY_ROWS = "daily_rows"
WEATHER_FILES = ("weather_history", "weather_recent")
COMBINED_WEATHER_FILE = "weather_daily"


class Inputs:
    """Lazy views over a raw data directory. Each table is loaded on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._opened: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        """Return the raw table with standardised column names."""
        if table not in self._opened:
            self._opened[table] = read_raw(self.spark, self.data_dir, table)
        return self._opened[table]

    def has(self, table: str) -> bool:
        """Return whether the table exists in the data directory."""
        return has_raw(self.spark, self.data_dir, table)

    def optional(self, table: str) -> DataFrame:
        """Like `raw`, but return an empty DataFrame if the table is missing."""
        return (
            self.raw(table)
            if self.has(table)
            else empty_table(self.spark, RAW_TABLE_SCHEMAS[table])
        )

    def fingerprint(self) -> str:
        """Return a directory-specific fingerprint that changes when any table file changes."""
        tables = ",".join([*RAW_TABLE_SCHEMAS, COMBINED_WEATHER_FILE])
        return files.fingerprint(
            self.spark, f"{self.data_dir}/{{{tables}}}.{{parquet,csv}}"
        )

    @property
    def has_weather(self) -> bool:
        """Whether weather data exists, as separate files or a combined file."""
        return self.has(WEATHER_FILES[0]) or self.has(COMBINED_WEATHER_FILE)

    @cached_property
    def lines(self) -> DataFrame:
        """All inventory lines, with a parsed `day` column."""
        return inventory.inventory_lines(self.raw("store_inventory"))

    @cached_property
    def perishable_lines(self) -> DataFrame:
        """Dated inventory lines for perishable goods, including duplicates."""
        return inventory.perishable_lines(self.raw("store_inventory"))

    @cached_property
    def daily(self) -> DataFrame:
        """Inventory deduplicated to the last line per store, product and day.

        If the session sets `DAILY_ROWS_SETTING` to a storage path, the result is cached there and
        reused by every job until the inventory files change.
        """
        if not (root := self.spark.conf.get(DAILY_ROWS_SETTING, None)):
            return inventory.daily_rows(self.lines)
        store = Store(self.spark, root)
        metadata_path = f"{root}/_tables/{DAILY_ROWS}.source.json"
        source_fingerprint = files.fingerprint(
            self.spark, f"{self.data_dir}/store_inventory.{{parquet,csv}}"
        )
        if files.read_metadata(self.spark, metadata_path) != source_fingerprint:
            files.write_metadata(self.spark, metadata_path, None)
            store.write(DAILY_ROWS, inventory.daily_rows(self.lines))
            files.write_metadata(self.spark, metadata_path, source_fingerprint)
        return store.read(DAILY_ROWS)

    @cached_property
    def daily_by_day(self) -> DataFrame:
        """The rows of `daily`, with each day in as few partitions as its size allows."""
        if self.spark.conf.get(DAILY_ROWS_SETTING, None):
            return self.daily.hint("rebalance", "day")
        return inventory.daily_rows(self.lines, by_day=True)

    @cached_property
    def sales(self) -> DataFrame:
        """Perishable receipts, with dates as unparsed strings."""
        return receipts.perishable_sales(self.raw("product_receipts"))

    @cached_property
    def receipts(self) -> DataFrame:
        """Perishable receipts, with `date_received` parsed."""
        return receipts.with_parsed_date(self.sales)

    @cached_property
    def weather_lines(self) -> DataFrame:
        """The union of both weather files before forward fill. Falls back to the combined file."""
        if not self.has(WEATHER_FILES[0]) and self.has(COMBINED_WEATHER_FILE):
            schema = RAW_TABLE_SCHEMAS[WEATHER_FILES[1]]
            combined_df = read_raw(
                self.spark, self.data_dir, COMBINED_WEATHER_FILE, schema
            )
            return weather.union_weather_files(combined_df)
        return weather.union_weather_files(*map(self.raw, WEATHER_FILES))

    @cached_property
    def weather(self) -> DataFrame:
        """Forward-filled weather readings. A day may have multiple rows."""
        return weather.forward_fill_weather(self.weather_lines)

    @cached_property
    def weather_by_day(self) -> DataFrame:
        """Daily weather readings, taken from the last row of each day."""
        return weather.weather_by_day(self.weather)

    @cached_property
    def lots(self) -> DataFrame:
        """Perishable receipts enriched with the weather and risk for their receipt date."""
        return facts.build_lots(self.receipts, self.weather)

    @cached_property
    def fact_inputs(self) -> list[DataFrame]:
        """The fact table inputs (receipts, inventory lines and weather), loaded concurrently."""
        loaders = (
            lambda: self.receipts,
            lambda: self.perishable_lines,
            lambda: self.weather,
        )
        return run_concurrently(self.spark, *loaders)

    @cached_property
    def facts(self) -> DataFrame:
        """The row-level fact table."""
        return facts.build_facts(*self.fact_inputs)

    @cached_property
    def fact_groups(self) -> DataFrame:
        """The fact table aggregated by lot, for jobs that do not need row-level facts."""
        return facts.fact_groups(self.lots, self.perishable_lines)

    @cached_property
    def products(self) -> DataFrame:
        """The product dimension."""
        return facts.product_dimension(self.sales)
