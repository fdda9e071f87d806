"""Score the streaming feed with a saved stockout model."""

from pyspark.sql import DataFrame, SparkSession

from crisper.models.linear import LinearModel
from crisper.models.stockout import (
    HISTORIES_TABLE,
    MODEL_NAME,
    features_from_histories,
    learn_stockout_risk,
)
from crisper.schemas import LISTING_DAY_KEYS
from crisper.sources.store import Store
from crisper.streaming.feed import VERSION_COLUMNS, current_versions, feed_rows
from crisper.streaming.runner import TriggerConfig, consume_feed

STOCKOUT_SCORES = "stockout_scores"


def score_feed(
    store: Store,
    data_dir: str,
    model_store: Store,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert one score per listing and day. A corrected line replaces the previous score.

    The model and listing histories are read from `model_store`, where `learn_stockout_risk` saved
    them. Neither is updated from the feed, so scores do not depend on message order.
    """
    model = LinearModel.load(model_store, MODEL_NAME)
    histories = model_store.read(HISTORIES_TABLE)
    probability = model.probability().alias("stockout_probability")

    def score_batch(messages: DataFrame, _: int) -> None:
        features = features_from_histories(
            current_versions(feed_rows(messages)), histories
        )
        scores = features.select(
            *LISTING_DAY_KEYS, *VERSION_COLUMNS, "sold_out", probability
        )
        store.merge(STOCKOUT_SCORES, scores, "day", current_versions)

    consume_feed(store, "scores", data_dir, score_batch, pace)
    return store.read(STOCKOUT_SCORES).drop("line_pos")


def stream_score_feed(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    store_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the stockout probability of each feed line using the model in `model_dir`.

    If `model_dir` is not set, a model is first trained on the inventory history in `data_dir`.
    """
    model_store = Store(spark, model_dir)
    if not model_dir:
        learn_stockout_risk(spark, data_dir, model_store.root)
    return score_feed(Store(spark, store_dir), data_dir, model_store, pace)
