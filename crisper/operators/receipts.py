"""Cleaning steps for the sales file, which lists centrally received lots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.functions.dates import parse_date
from crisper.functions.risk import is_perishable
from crisper.operators.columns import missing_to_null, normalize_columns
from crisper.operators.ordering import latest

PRODUCT_ATTRIBUTES = ["product_name", "category", "unit_price"]


def perishable_sales(raw_df: DataFrame) -> DataFrame:
    """Keep perishable rows, accepting either category column spelling. Dates remain strings."""
    normalized_df = normalize_columns(raw_df, {"catagory": "category"})
    return missing_to_null(normalized_df.filter(is_perishable()))


def with_parsed_date(sales: DataFrame) -> DataFrame:
    """Parse `date_received` if it is present as a string column. Invalid dates become null."""
    if dict(sales.dtypes).get("date_received") != "string":
        return sales
    return sales.withColumn("date_received", parse_date(F.col("date_received")))


def last_receipt_per_day(receipts: DataFrame) -> DataFrame:
    """Deduplicate receipts by product and date, keeping the last row in file order."""
    keys = ["product_id", "date_received"]
    return latest(receipts.dropna(subset=keys), keys, ["line_no"])
