"""Spoilage classifier trained on inspection labels to replace the rule-based risk level."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.risk import MEDIUM_RISK_WEATHER, RISK_COLUMN, RISK_LEVELS
from crisper.inputs import Inputs
from crisper.models.evaluation import evaluate_classifier
from crisper.models.linear import (
    LinearModel,
    cross_fit,
    clipped_feature,
    indicator_feature,
)
from crisper.operators.weather import with_daily_weather
from crisper.schemas import PERISHABLE_CATEGORIES
from crisper.session import materialize
from crisper.sources.store import Store

MODEL = "spoilage_risk"


def spoilage_features() -> dict[str, Column]:
    """Return features for a lot's category, size, weather and rule-based risk level."""
    temp_threshold, humidity_threshold = MEDIUM_RISK_WEATHER
    scaled_temp = clipped_feature((F.col("weather_temp") - temp_threshold) / 10, 3)
    scaled_humidity = clipped_feature(
        (F.col("weather_humidity") - humidity_threshold) / 10, 3
    )
    return {
        "heat": scaled_temp,
        "damp": scaled_humidity,
        "heat_and_damp": scaled_temp * scaled_humidity,
        "no_weather": indicator_feature(F.isnull("weather_temp")),
        "medium_by_rule": indicator_feature(F.col(RISK_COLUMN) == "Medium"),
        "high_by_rule": indicator_feature(F.col(RISK_COLUMN) == "High"),
        "lot_size": clipped_feature(F.col("stock_quantity") / 100, 5),
        "no_lot_size": indicator_feature(F.isnull("stock_quantity")),
        **{
            f"category_{index}": indicator_feature(F.col("category") == category)
            for index, category in enumerate(PERISHABLE_CATEGORIES[1:], 1)
        },
    }


def score_receipts(
    model: LinearModel, receipts_df: DataFrame, daily_weather_df: DataFrame
) -> DataFrame:
    """Add `spoil_probability` to new receipts using a saved model."""
    lots_df = with_daily_weather(receipts_df, daily_weather_df, on="date_received")
    return lots_df.withColumns(spoilage_features()).select(
        *receipts_df.columns, model.probability().alias("spoil_probability")
    )


def learn_spoilage_risk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train and save the model, and return out-of-fold predictions for every perishable lot."""
    inputs = Inputs(spark, data_dir)
    features = spoilage_features()
    labels_df = inputs.raw("spoilage_labels").filter(F.col("spoiled").isin(0, 1))
    lots_df = materialize(
        with_daily_weather(inputs.receipts, inputs.weather_by_day, on="date_received")
        .join(labels_df, F.col("line_no") == F.col("receipt_line_no"), "left")
        .withColumns(features)
        .select("line_no", "spoiled", F.col(RISK_COLUMN).alias("rule_risk"), *features)
    )
    probability, model = cross_fit(lots_df, list(features), "spoiled")
    rule_score = F.array_position(F.lit(list(RISK_LEVELS)), F.col("rule_risk")) / len(
        RISK_LEVELS
    )
    metrics = evaluate_classifier(lots_df, probability, "spoiled")
    metrics["rule_auc"] = evaluate_classifier(lots_df, rule_score, "spoiled")["auc"]
    model.save(Store(spark, store_dir), MODEL, metrics)
    return lots_df.select(
        "line_no", "spoiled", "rule_risk", probability.alias("spoil_probability")
    )
