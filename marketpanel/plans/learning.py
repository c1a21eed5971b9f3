"""Training jobs: fit a model on stored data, save it to the store and report holdout metrics."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import long_enough
from marketpanel.operators.scores import current_scores
from marketpanel.research import direction, language
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import SCORING_MODEL
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    PANEL_KEY,
    POST_KEY,
    TableSchema,
    typed_columns,
)
from marketpanel.sources.store import Store

log = logging.getLogger(__name__)

CLASSIFIER_WEIGHTS = TableSchema(
    name="classifier_weights",
    columns={"token": "string", **typed_columns("double", *language.LABELS)},
    required=("token",),
    key=("token",),
)

# Posts whose timestamp is divisible by this value are held out of training to measure accuracy.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class TrainingResult:
    """A model's out-of-sample predictions, evaluation metrics and saved path."""

    predictions: DataFrame
    quality: dict[str, float | None]
    model_path: str | None


def train_classifier(store: Store, teacher: str = SCORING_MODEL) -> TrainingResult:
    """Train a text classifier on the `teacher` model's labels and classify the remaining posts."""
    scores = current_scores(store.scores.read(), store.runs.read(), teacher)
    posts = (
        store.posts.read()
        .filter(long_enough("text_body"))
        .join(scores, list(POST_LOOKUP_KEY), "left")
        .withColumn("label", language.score_to_label(F.col("compound")))
    )
    is_training = F.col("label").isNotNull() & (F.col("post_ts") % HOLD_OUT_EVERY != 0)
    weights_table = store.table(CLASSIFIER_WEIGHTS)
    weights_table.rebuild(language.fit_classifier(posts.filter(is_training)))

    unseen_posts = posts.filter(~is_training).select(*POST_KEY, "label", "text_body")
    predictions = checkpoint(classify_posts(store, unseen_posts))
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    metrics = predictions.agg(F.avg(is_correct).alias("accuracy")).first().asDict()
    log.info("text classifier on held-out posts: %s", metrics)
    return TrainingResult(predictions, metrics, weights_table.path)


def classify_posts(store: Store, texts: DataFrame) -> DataFrame:
    """Label texts with the store's most recently trained classifier."""
    return language.classify(texts, store.table(CLASSIFIER_WEIGHTS).read())


def train_direction_model(store: Store) -> TrainingResult:
    """Fit the direction model on earlier panel rows and test it against a sentiment baseline."""
    train_df, test_df = direction.split_by_time(store.panel.read())
    model = direction.fit_direction(train_df)
    predicted = direction.predict_direction(test_df, model)
    eval_df = checkpoint(
        predicted.select(*PANEL_KEY, "went_up", "prob_up", "sentiment_mean")
    )
    predictions = eval_df.drop("sentiment_mean")
    if model is None:
        log.warning("the panel has too few clean bars to train a direction model")
        return TrainingResult(predictions, {"auc": None, "sentiment_auc": None}, None)

    path = f"{store.root}/direction_models/{uuid.uuid4().hex}"
    auc, sentiment_auc, _ = run_concurrently(
        store.spark,
        lambda: direction.area_under_curve(eval_df, "prob_up"),
        lambda: direction.area_under_curve(eval_df, "sentiment_mean"),
        lambda: model.save(path),
    )
    metrics = {"auc": auc, "sentiment_auc": sentiment_auc}
    log.info("direction model saved to %s; on later bars: %s", path, metrics)
    return TrainingResult(predictions, metrics, path)
