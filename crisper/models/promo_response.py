"""Card holder response model trained on past promotions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.models.evaluation import evaluate_classifier
from crisper.models.linear import (
    LinearModel,
    cross_fit,
    clipped_feature,
    indicator_feature,
)
from crisper.operators.columns import missing_to_null, union_tables
from crisper.schemas import CARD_HOLDER_SCHEMA
from crisper.session import materialize
from crisper.sources.store import Store

MODEL_NAME = "promo_response"


def response_features() -> dict[str, Column]:
    """Return tenure, prior offer and balance features. Balance is log-scaled to dampen outliers."""
    balance = F.col("avg_bal")
    return {
        "tenure_years": clipped_feature(F.col("card_tenure") / 12, 50),
        "earlier_offers": clipped_feature(F.col("num_promoted"), 10),
        "credit": clipped_feature(F.log1p(F.when(balance > 0, balance)), 12),
        "overdrawn": indicator_feature(balance <= 0),
        **{
            f"no_{name}": indicator_feature(F.isnull(name))
            for name in CARD_HOLDER_SCHEMA
        },
    }


def score_customers(model: LinearModel, customers_df: DataFrame) -> DataFrame:
    """Add `response_probability` to each card holder using a saved model."""
    features_df = missing_to_null(customers_df).withColumns(response_features())
    return features_df.select(
        *customers_df.columns, model.probability().alias("response_probability")
    )


def learn_promo_response(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then score promoted customers (out of fold) and all targets."""
    inputs = Inputs(spark, data_dir)
    features = response_features()
    label = F.when(F.col("resp").isin(0, 1), F.col("resp"))
    promoted_df = materialize(
        missing_to_null(inputs.raw("promo_customers"))
        .withColumns({**features, "resp": label})
        .select("customer_id", "resp", *features)
    )
    probability, model = cross_fit(promoted_df, list(features), "resp")
    model.save(
        Store(spark, store_dir),
        MODEL_NAME,
        evaluate_classifier(promoted_df, probability, "resp"),
    )
    return union_tables(
        promoted_df.withColumns(
            {"dataset": F.lit("promoted"), "response_probability": probability}
        ),
        score_customers(model, inputs.raw("promo_targets")).withColumn(
            "dataset", F.lit("target")
        ),
    ).select("dataset", "customer_id", "resp", "response_probability")
