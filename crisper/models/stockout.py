"""Same-day stockout prediction for each listing, as of store opening."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisper.functions.numbers import finite_or_null, positive_part
from crisper.inputs import Inputs
from crisper.models.evaluation import evaluate_classifier, in_last_days
from crisper.models.linear import (
    LinearModel,
    clipped_feature,
    fit_logistic,
    indicator_feature,
)
from crisper.schemas import LISTING_KEYS, LISTING_DAY_KEYS
from crisper.session import materialize, run_concurrently
from crisper.sources.store import Store

MODEL_NAME = "stockout_risk"
HISTORIES_TABLE = "stockout_histories"


def build_stockout_features(daily_df: DataFrame) -> DataFrame:
    """Build each daily row's `sold_out` label and point-in-time features as of store opening.

    The main features compare opening stock with three estimates of the day's demand.
    """
    history_window, weekday_window = (
        Window.partitionBy(keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
        for keys in (LISTING_KEYS, [*LISTING_KEYS, F.weekday("day")])
    )
    history_cols = {name: agg.over(history_window) for name, agg in _history().items()}
    enriched_df = daily_df.withColumns(
        {
            **history_cols,
            "usual_for_weekday": F.avg(_capped_sales()).over(weekday_window),
        }
    )
    features = {"sold_out": _is_sold_out(), **_features()}
    return enriched_df.withColumns(features).select(*LISTING_DAY_KEYS, *features)


def build_listing_histories(daily_df: DataFrame) -> DataFrame:
    """Aggregate the historical statistics that the features require for each listing."""
    weekday_means = [
        F.avg(F.when(F.weekday("day") == weekday, _capped_sales()))
        for weekday in range(7)
    ]
    history_aggs = [agg.alias(name) for name, agg in _history().items()]
    return daily_df.groupBy(LISTING_KEYS).agg(
        *history_aggs, F.array(weekday_means).alias("usual_by_weekday")
    )


def features_from_histories(rows: DataFrame, histories_df: DataFrame) -> DataFrame:
    """Like `build_stockout_features`, for rows dated after the histories. Keeps input columns."""
    enriched_df = (
        rows.join(histories_df, LISTING_KEYS, "left")
        .fillna({"past_days": 0, "past_stockouts": 0})
        .withColumn("usual_for_weekday", F.get("usual_by_weekday", F.weekday("day")))
    )
    return enriched_df.withColumns({"sold_out": _is_sold_out(), **_features()})


def score_stockout_risk(model: LinearModel, features_df: DataFrame) -> DataFrame:
    """Score the output of `build_stockout_features`. Same-day sales may still be unknown."""
    probability = model.probability().alias("stockout_probability")
    return features_df.select(*LISTING_DAY_KEYS, "sold_out", probability)


def learn_stockout_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train on all but the last 14 days and return stockout probabilities for that holdout.

    Saves the model and each listing's training-period history for `stream_score_feed`.
    """
    store = Store(spark, store_dir)
    has_valid_counts = (F.col("inventory_level") >= 0) & (F.col("units_sold") >= 0)
    daily_df = Inputs(spark, data_dir).daily.filter(has_valid_counts)
    features_df = materialize(build_stockout_features(daily_df))
    feature_cols = features_df.drop(*LISTING_DAY_KEYS, "sold_out").columns
    is_holdout = in_last_days(features_df)
    model, _ = run_concurrently(
        spark,
        lambda: fit_logistic(features_df.filter(~is_holdout), feature_cols, "sold_out"),
        lambda: store.write(
            HISTORIES_TABLE, build_listing_histories(daily_df.filter(~is_holdout))
        ),
    )
    scored_df = score_stockout_risk(model, features_df.filter(is_holdout))
    metrics = evaluate_classifier(scored_df, F.col("stockout_probability"), "sold_out")
    model.save(store, MODEL_NAME, metrics)
    return scored_df


def _is_sold_out() -> Column:
    return F.col("units_sold") >= F.col("inventory_level")


def _capped_sales() -> Column:
    return F.when(_is_sold_out(), F.col("inventory_level")).otherwise(
        F.col("units_sold")
    )


def _history() -> dict[str, Column]:
    return {
        "usual": F.avg(_capped_sales()),
        "past_days": F.count(_is_sold_out()),
        "past_stockouts": F.count_if(_is_sold_out()),
    }


def _features() -> dict[str, Column]:
    opening_stock = F.col("inventory_level")
    forecast = positive_part(finite_or_null(F.col("demand_forecast")))

    def stock_coverage(*demand_estimates: Column | str) -> Column:
        return clipped_feature(
            F.log((opening_stock + 0.5) / (F.coalesce(*demand_estimates) + 0.5)), 3
        )

    return {
        "cover_of_usual": stock_coverage("usual", forecast),
        "cover_of_weekday": stock_coverage("usual_for_weekday", "usual", forecast),
        "cover_of_forecast": stock_coverage(forecast, "usual"),
        "stockout_habit": F.log(
            (F.col("past_stockouts") + 1) / (F.col("past_days") + 10)
        ),
        "shelf_size": clipped_feature(F.log1p(opening_stock), 10),
        "empty_shelf": indicator_feature(opening_stock == 0),
        "markdown": clipped_feature(
            F.when(F.col("discount").between(0, 99), F.col("discount") / 100), 1
        ),
        "promotion": indicator_feature(F.col("holiday_promotion") == 1),
    }
