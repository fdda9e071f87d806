"""A daily demand index that controls for which listings report on each day.

Sales are modelled as a per-listing level times a per-day index, fitted to match every listing
total and daily total. The fit uses iterative proportional fitting (IPF; Deming and Stephan, 1940)
with Anderson acceleration (Walker and Ni, 2011). Listing data stays on the executors; each
iteration exchanges only per-day vectors with the driver.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.schemas import LISTING_KEYS
from crisper.session import materialize

TOLERANCE = 1e-11
MAX_ITERATIONS = 2000
ACCELERATION_HISTORY_SIZE = 100


def demand_index(daily: DataFrame) -> DataFrame:
    """Return the row count, units sold and demand index for each day with sales.

    The index averages 1 within each connected component of days linked by shared listings.
    """
    listings = materialize(
        daily.filter(F.col("units_sold") > 0)
        .groupBy(LISTING_KEYS)
        .agg(
            F.sort_array(F.collect_list(F.struct("day", "units_sold"))).alias("sales"),
            F.sum("units_sold").alias("units"),
        )
        .drop(*LISTING_KEYS)
    )
    daily_totals = materialize(
        listings.select(F.inline("sales"))
        .groupBy("day")
        .agg(F.count("*").alias("row_count"), F.sum("units_sold").alias("units_sold"))
    )
    calendar = np.array(
        sorted(daily_totals.select(F.unix_date("day"), "units_sold").collect())
    )
    if not calendar.size:
        return daily_totals.withColumn("demand_index", F.lit(1.0))

    def get_day_position(day: Column) -> Column:
        position = F.array_position(
            _array_literal(calendar[:, 0], "int"), F.unix_date(day)
        )
        return (position - 1).cast("int")

    # Listings that report on the same days can be pooled, so each iteration reads them as one row.
    patterns = materialize(
        listings.groupBy(F.col("sales.day").alias("days"))
        .agg(F.sum("units").alias("units"))
        .select(F.transform("days", get_day_position).alias("slots"), "units")
    )
    daily_units = calendar[:, 1].astype(float)
    index = np.exp(
        _solve_fixed_point(
            lambda log_index: _rescale(patterns, daily_units, log_index), len(calendar)
        )
    )
    _, component_ids = np.unique(
        _day_components(patterns, len(calendar)), return_inverse=True
    )
    index /= (np.bincount(component_ids, index) / np.bincount(component_ids))[
        component_ids
    ]
    return daily_totals.withColumn(
        "demand_index",
        F.get(_array_literal(index, "double"), get_day_position(F.col("day"))),
    )


def like_for_like_demand_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily demand index, controlling for missing store days and assortment changes."""
    return demand_index(Inputs(spark, data_dir).daily)


def _rescale(
    patterns: DataFrame, daily_units: np.ndarray, log_index: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run one IPF iteration: fit the levels to the index, then the index to the levels.

    Return the updated log index and the loss of the input `log_index`.
    """
    index = _array_literal(np.exp(log_index), "double")
    exposure = F.aggregate(
        "slots", F.lit(0.0), lambda acc, position: acc + F.get(index, position)
    )
    fitted = patterns.withColumn("exposure", exposure).select(
        "slots",
        (F.col("units") / F.col("exposure")).alias("level"),
        (F.col("units") * F.log("exposure") / F.size("slots")).alias("misfit"),
    )
    levels, losses = _aggregate_by_day(fitted, F.sum("level"), F.sum("misfit"))
    loss = (losses.sum() - daily_units @ log_index) / daily_units.sum()
    return np.log(daily_units / levels), loss


def _solve_fixed_point(
    step: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int
) -> np.ndarray:
    """Iterate `step` to convergence with Anderson acceleration, restarting if the loss rises."""
    estimate, best_loss = np.zeros(size), np.inf
    results, residuals = [], []
    for _ in range(MAX_ITERATIONS):
        result, loss = step(estimate)
        if np.abs(result - estimate).max() < TOLERANCE:
            return result
        if len(results) > 1 and loss > best_loss + 1e-12:
            estimate = results[-1]
            results = results[-1:]
            residuals = residuals[-1:]
            continue
        best_loss = loss
        results = [*results, result][-ACCELERATION_HISTORY_SIZE:]
        residuals = [*residuals, result - estimate][-ACCELERATION_HISTORY_SIZE:]
        coefficients = np.linalg.lstsq(
            np.diff(residuals, axis=0).T, residuals[-1], rcond=None
        )[0]
        correction = np.diff(results, axis=0).T @ coefficients
        estimate = result - correction / max(1.0, np.abs(correction).max())
    raise RuntimeError(
        f"the demand index did not settle within {MAX_ITERATIONS} passes"
    )


def _day_components(patterns: DataFrame, size: int) -> np.ndarray:
    """Label each day with the earliest day in its connected component (via shared listings)."""
    labels = np.arange(size)
    while labels.any():
        label_array = _array_literal(labels, "int")
        min_label = F.array_min(
            F.transform("slots", lambda position: F.get(label_array, position))
        )
        [new_labels] = _aggregate_by_day(
            patterns.withColumn("reach", min_label), F.min("reach")
        )
        if np.array_equal(new_labels, labels):
            break
        np.minimum.at(labels, labels.copy(), new_labels)
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _aggregate_by_day(patterns: DataFrame, *aggregates: Column) -> np.ndarray:
    """Aggregate over the patterns that include each day, returning one vector per aggregate."""
    by_day = (
        patterns.withColumn("slot", F.explode("slots")).groupBy("slot").agg(*aggregates)
    )
    return np.array(sorted(by_day.collect()))[:, 1:].T


def _array_literal(values: np.ndarray, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(values.tolist())), f"array<{kind}>")
