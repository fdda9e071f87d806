"""Trace spoiled lots to the stores that may have sold them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import positive_part, total
from crisper.inputs import Inputs
from crisper.operators.columns import missing_to_null
from crisper.operators.inventory import closing_stock
from crisper.operators.receipts import with_parsed_date
from crisper.operators.skew import inner_join, lookup_join
from crisper.operators.terms import with_shelf_life
from crisper.session import materialize

RECEIPT_KEYS = ["product_id", "date_received"]


def store_exposures(
    lots: DataFrame, daily: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Summarize each store's sales and stock of each lot's product during the lot's shelf life.

    Lots are deduplicated by product and receipt date before the range join, so each daily row is
    compared with at most one interval per receipt date. `like` is passed to `lookup_join`.
    """
    intervals = lots.select(*RECEIPT_KEYS, "shelf_life_days").distinct()
    within_shelf_life = F.datediff("day", "date_received").between(
        0, F.col("shelf_life_days") - 1
    )
    inventory = daily.select(
        "store_id", "product_id", "day", "inventory_level", "units_sold"
    )
    exposures = (
        lookup_join(
            inventory, intervals, ["product_id"], "inner", within_shelf_life, like
        )
        .groupBy("store_id", *RECEIPT_KEYS)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            total(positive_part(F.col("units_sold"))).alias("units_sold"),
            F.max_by(closing_stock(), "day").alias("closing_stock"),
        )
    )
    lot_exposures = inner_join(
        materialize(exposures),
        lots.select("receipt_line_no", *RECEIPT_KEYS),
        RECEIPT_KEYS,
    )
    return lot_exposures.select("receipt_line_no", *exposures.columns)


def trace_spoiled_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stores that carried a spoiled lot's product during its shelf life, for a recall.

    Stores do not report lot numbers, so the same sales are attributed to every overlapping lot.
    """
    inputs = Inputs(spark, data_dir)
    receipts = with_parsed_date(missing_to_null(inputs.raw("product_receipts")))
    valid_receipts = receipts.select(
        F.col("line_no").alias("receipt_line_no"), *RECEIPT_KEYS
    ).dropna()
    spoiled_labels = inputs.raw("spoilage_labels").filter(F.col("spoiled") == 1)
    spoiled_receipts = valid_receipts.join(
        spoiled_labels, "receipt_line_no", "left_semi"
    )
    lots = materialize(
        with_shelf_life(spoiled_receipts, inputs.optional("product_terms"))
    )
    return store_exposures(lots, inputs.daily, like=inputs.lines)
