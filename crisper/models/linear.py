"""Linear and logistic models fitted with MLlib, saved as JSON and scored as column expressions."""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from statistics import fmean

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.functions.numbers import clamp
from crisper.session import run_concurrently
from crisper.sources import files
from crisper.sources.store import Store

log = logging.getLogger(__name__)

# Just enough L2 regularization to keep collinear features from making least squares singular.
RIDGE_PENALTY = 1e-4
# Prior standard deviation of a logistic coefficient on a standardized feature. The prior
# stabilizes fits with few labels and has less influence as the number of labels grows.
WEIGHT_SPREAD = 0.5
FOLDS = 3


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def score(self) -> Column:
        terms = [f"{weight!r}D * {name}" for name, weight in self.weights.items()]
        return F.expr(" + ".join([f"{self.intercept!r}D", *terms]))

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-self.score()))

    def save(self, store: Store, name: str, metrics: Mapping[str, object]) -> None:
        """Save the model with its holdout metrics, and log the metrics."""
        files.write_metadata(
            store.spark, _model_path(store, name), {**asdict(self), "quality": metrics}
        )
        log.info("held-out quality of %s: %s", name, metrics)

    @classmethod
    def load(cls, store: Store, name: str) -> "LinearModel":
        model_data = _read_model_json(store, name)
        return cls(model_data["intercept"], model_data["weights"])


def load_model_metrics(store: Store, name: str) -> dict:
    """Load the holdout metrics saved with a model."""
    return _read_model_json(store, name)["quality"]


def clipped_feature(value: Column, limit: float) -> Column:
    """Clip a feature to [-`limit`, `limit`], replacing null and NaN with 0."""
    return clamp(
        F.nanvl(F.coalesce(value.cast("double"), F.lit(0.0)), F.lit(0.0)), -limit, limit
    )


def indicator_feature(condition: Column) -> Column:
    """Encode a condition as a binary feature: 1 if true, otherwise 0."""
    return F.when(condition, 1.0).otherwise(0.0)


def fit_least_squares(
    rows: DataFrame, features: Sequence[str], label: Column, weight: Column
) -> LinearModel:
    """Fit weighted least squares using the normal equations. Requires at least one row."""
    training = rows.select(
        _assemble_features(features), label.alias("label"), weight.alias("weight")
    )
    mllib_model = LinearRegression(
        solver="normal", regParam=RIDGE_PENALTY, weightCol="weight"
    ).fit(training)
    return _from_mllib(mllib_model, features)


def fit_logistic(rows: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit a logistic regression on the rows with a non-null binary label.

    If either class is absent, return an intercept-only model of the smoothed positive rate.
    """
    training = rows.dropna(subset=label).select(
        _assemble_features(features), F.col(label).cast("double").alias("label")
    )
    count, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, count):
        log_odds = math.log((positives + 1) / (count - positives + 1))
        return LinearModel(log_odds, dict.fromkeys(features, 0.0))
    estimator = LogisticRegression(regParam=WEIGHT_SPREAD**-2 / count, tol=1e-3)
    mllib_model = estimator.fit(training)
    if mllib_model.summary.totalIterations >= estimator.getMaxIter():
        log.warning(
            "the logistic fit ended on its limit of %d steps", estimator.getMaxIter()
        )
    return _from_mllib(mllib_model, features)


def cross_fit(
    rows: DataFrame, features: Sequence[str], label: str
) -> tuple[Column, LinearModel]:
    """Return an out-of-fold probability for every row and a model for scoring new data.

    Each row is scored by a model trained on the other folds. Folds are assigned by hashing the
    features, so duplicate rows share a fold and cannot leak their label. The returned model
    averages the parameters of the per-fold models.
    """
    fold = F.pmod(F.xxhash64(*features), F.lit(FOLDS)).cast("int")
    fit_tasks = [
        partial(fit_logistic, rows.filter(fold != k), features, label)
        for k in range(FOLDS)
    ]
    models = run_concurrently(rows.sparkSession, *fit_tasks)
    mean_model = LinearModel(
        fmean(model.intercept for model in models),
        {name: fmean(model.weights[name] for model in models) for name in features},
    )
    return F.get(F.array([model.probability() for model in models]), fold), mean_model


def _assemble_features(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*features)).alias("features")


def _from_mllib(mllib_model, features: Sequence[str]) -> LinearModel:
    weights = mllib_model.coefficients.toArray().tolist()
    return LinearModel(mllib_model.intercept, dict(zip(features, weights)))


def _model_path(store: Store, name: str) -> str:
    return f"{store.root}/models/{name}.json"


def _read_model_json(store: Store, name: str) -> dict:
    model_data = files.read_metadata(store.spark, _model_path(store, name))
    if model_data is None:
        raise FileNotFoundError(f"there is no model at {_model_path(store, name)}")
    return model_data
