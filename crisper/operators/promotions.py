"""Aggregations and joins for promotion records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.functions.numbers import is_finite, total
from crisper.operators.columns import missing_to_null
from crisper.operators.skew import full_join
from crisper.schemas import CARD_HOLDER_SCHEMA


def with_equal_width_bins(
    df: DataFrame, input_col: str, output_col: str, num_bins: int = 10
) -> DataFrame:
    """Keep rows with a finite value and assign each an equal-width bin from 1 to `num_bins`.

    A value on an edge goes to the lower bin. If all values are equal, they get the middle bin.
    """
    finite_df = df.filter(is_finite(input_col))
    low, high = finite_df.agg(F.min(input_col), F.max(input_col)).first()
    if low == high:
        return finite_df.withColumn(output_col, F.lit((num_bins + 1) // 2))
    edges = [low + i * ((high - low) / num_bins) for i in range(1, num_bins)]
    above_edge_flags = [(F.col(input_col) > edge).cast("int") for edge in edges]
    return finite_df.withColumn(output_col, sum(above_edge_flags, F.lit(1)))


def weekly_promotions(customers: DataFrame, num_weeks: int = 10) -> DataFrame:
    """Compute total responses, total offers and mean balance per week.

    The records have no date, so card tenure bins are used as synthetic weeks.
    """
    binned_df = with_equal_width_bins(
        missing_to_null(customers), "card_tenure", "synthetic_week", num_weeks
    )
    return binned_df.groupBy("synthetic_week").agg(
        total("resp").alias("resp"),
        total("num_promoted").alias("num_promoted"),
        F.avg("avg_bal").alias("avg_bal"),
    )


def customers_with_targets(customers: DataFrame, targets: DataFrame) -> DataFrame:
    """Full outer join promoted customers with the next campaign's targets.

    `found_in` indicates which inputs contain the customer. Rows are not deduplicated, and every
    input row appears at least once.
    """
    target_renames = {name: f"target_{name}" for name in CARD_HOLDER_SCHEMA}
    targets = targets.withColumnsRenamed(target_renames)
    joined_df = full_join(
        missing_to_null(customers).withColumn("_promoted", F.lit(True)),
        missing_to_null(targets).withColumn("_target", F.lit(True)),
        "customer_id",
    )
    found_in = (
        F.when(F.col("_promoted") & F.col("_target"), "both")
        .when(F.col("_promoted"), "promoted")
        .otherwise("target")
    )
    return joined_df.select(
        "customer_id",
        found_in.alias("found_in"),
        "resp",
        *CARD_HOLDER_SCHEMA,
        *target_renames.values(),
    )
