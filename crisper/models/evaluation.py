"""Holdout splits and model evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS = 14


def in_last_days(df: DataFrame, days: int = HELD_OUT_DAYS) -> Column:
    """Return a predicate for the last `days` calendar days, ending on the latest day in `df`."""
    latest_day = F.lit(df.agg(F.max("day")).first()[0]).cast("date")
    return F.datediff(latest_day, "day") < days


def evaluate_classifier(
    df: DataFrame, probability: Column, label: str
) -> dict[str, float | None]:
    """Compute ROC AUC and calibration metrics over the rows with a non-null binary label.

    Probabilities are rounded to four decimals, so at most 10,001 bins are collected to the driver.
    """
    histogram = (
        df.dropna(subset=label)
        .groupBy((F.rint(probability * 10_000) / 10_000).alias("probability"))
        .agg(
            F.count("*").alias("size"),
            F.sum(F.col(label).cast("int")).alias("positives"),
        )
        .collect()
    )
    positives = negatives = concordant_pairs = expected_positives = 0
    for bin_probability, bin_size, bin_positives in sorted(histogram):
        concordant_pairs += bin_positives * (negatives + (bin_size - bin_positives) / 2)
        positives += bin_positives
        negatives += bin_size - bin_positives
        expected_positives += bin_probability * bin_size
    count = positives + negatives
    return {
        "rows": count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": expected_positives / count if count else None,
        "observed_share": positives / count if count else None,
    }
