"""Purchasing and planning master data, in which later rows override earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.operators.columns import missing_to_null, select_available
from crisper.operators.ordering import latest
from crisper.operators.skew import lookup_join

# Default shelf life for products without terms, including the day of arrival.
SHELF_LIFE_DAYS = 3


def latest_valid_lines(
    df: DataFrame, key: str, numeric_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key among those whose numeric columns are all non-null and >= 1."""
    valid_df = missing_to_null(df).dropna(subset=key)
    for name in select_available(df, numeric_columns).columns:
        valid_df = valid_df.filter(F.col(name) >= 1)
    return latest(valid_df, [key], ["line_no"])


def with_shelf_life(lots: DataFrame, product_terms: DataFrame) -> DataFrame:
    """Add each lot's `shelf_life_days` from its product terms, defaulting to `SHELF_LIFE_DAYS`."""
    numeric_columns = ["shelf_life_days", "purchase_cents", "sale_cents"]
    latest_terms = latest_valid_lines(product_terms, "product_id", numeric_columns)
    joined_df = lookup_join(
        lots, latest_terms.select("product_id", "shelf_life_days"), ["product_id"]
    )
    return joined_df.fillna({"shelf_life_days": SHELF_LIFE_DAYS})
