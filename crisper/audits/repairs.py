"""Row numbering and forward filling of missing values for the inventory file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.operators.inventory import keyed_lines
from crisper.operators.ordering import forward_fill, with_row_number
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS

FILL_COLUMNS = ["inventory_level", "price", "competitor_pricing"]


def inventory_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive row numbers to the inventory, ordered by day, store and product."""
    sort_keys = ["day", *LISTING_KEYS, "line_no"]
    numbered = with_row_number(
        Inputs(spark, data_dir).lines.select(sort_keys), sort_keys
    )
    return numbered.select("line_no", "day", "row_id")


def forward_fill_by_listing(inventory: DataFrame) -> DataFrame:
    """Forward-fill stock levels and prices per listing, dropping rows with incomplete keys."""
    null_count = sum(F.isnull(name).cast("int") for name in FILL_COLUMNS)
    series = keyed_lines(inventory).select(
        "line_no", *LISTING_DAY_KEYS, *FILL_COLUMNS, null_count.alias("gaps")
    )
    filled = forward_fill(series, ["day", "line_no"], FILL_COLUMNS, by=LISTING_KEYS)
    return filled.withColumn("filled_cells", F.col("gaps") - null_count).drop("gaps")


def forward_fill_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing stock levels and prices per store and product."""
    return forward_fill_by_listing(Inputs(spark, data_dir).lines)


def forward_fill_by_file_order(inventory: DataFrame) -> DataFrame:
    """Forward-fill `day` and `seasonality` in file order, recording each date's source line."""
    source_line = F.when(F.col("day").isNotNull(), F.col("line_no")).alias(
        "day_from_line"
    )
    projected = inventory.select("line_no", "day", "seasonality", source_line)
    return forward_fill(projected, ["line_no"], ["day", "seasonality", "day_from_line"])


def forward_fill_file_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing dates and seasons in the inventory file from preceding lines."""
    return forward_fill_by_file_order(Inputs(spark, data_dir).lines)
