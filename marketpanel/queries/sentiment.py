"""Queries for scoring posts and aggregating sentiment scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import mentions, scores, sentiment
from marketpanel.plans import learning, scoring
from marketpanel.plans import sentiment as jobs
from marketpanel.plans.post_table import insert_posts
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.research import language
from marketpanel.settings import DAY, SCORING_MODEL
from marketpanel.sources.schemas import (
    ASSET_UNIVERSE,
    LEXICON,
    POLARITY,
    POST_KEY,
    POST_SCORES,
    POSTS,
    SCORES,
    SCORING_RUNS,
    SENTIMENT_BARS,
    SENTIMENT_CHANGES,
)

SCORE_TABLES = (POSTS, POST_SCORES, SCORING_RUNS)


def score_posts_lexicon(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, run_id: str = "lexicon-1"
) -> DataFrame:
    """Score the stored posts with the lexicon, record the run and return its scores."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return scoring.score_posts(
        store, scoring.lexicon_scorer(snapshot.read(LEXICON)), run_id, as_of
    )


def score_posts_model(
    spark: SparkSession,
    data_dir: str,
    as_of: int = AS_OF,
    run_id: str = "model-1",
    scorer: scoring.Scorer | None = None,
) -> DataFrame:
    """Score the stored posts with a text model, by default a lexicon-based softmax model."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    scorer = scorer or scoring.word_list_scorer(snapshot.read(LEXICON))
    return scoring.score_posts(store, scorer, run_id, as_of)


def scoring_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts not yet scored by the study model, including those that failed scoring."""
    return scores.get_unscored_posts(*map(Snapshot(spark, data_dir).read, SCORE_TABLES))


def scoring_queue(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Load posts in three batches, process two models' scoring queues, and return every attempt.

    The lexicon scorer runs after each batch. The softmax model runs from the second batch onward.
    """
    store, snapshot = create_scratch_store(spark, data_dir)
    lexicon = snapshot.read(LEXICON)
    lexicon_scorer = scoring.lexicon_scorer(lexicon)
    model_scorer = scoring.word_list_scorer(lexicon)
    after_cutoff_flags = (
        (F.col("ingested_at") > as_of - days * DAY).cast("int") for days in (4, 3)
    )
    posts = snapshot.posts().withColumn("load", 1 + sum(after_cutoff_flags))
    for batch_id in (1, 2, 3):
        insert_posts(store, posts.filter(F.col("load") == batch_id))
        scoring.process_scoring_queue(
            store, lexicon_scorer, f"lexicon-{batch_id}", as_of
        )
        if batch_id > 1:
            scoring.process_scoring_queue(
                store, model_scorer, f"model-{batch_id}", as_of
            )
    attempts = scores.with_attempt_numbers(store.scores.read(), store.runs.read())
    return attempts.select(*POST_KEY, "run_id", "attempt", *SCORES)


def scoring_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each run's counts to the run log, and return them with the unknown runs and posts."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    return scoring.audit_runs(store)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between scoring models on the posts that both scored."""
    return scores.model_agreement(Snapshot(spark, data_dir).scored_posts())


def sentiment_bars(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Write the sentiment bars, and return each bar's count, mean, median and standard deviation."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    stat_columns = ("post_count", "sentiment_mean", "sentiment_median", "sentiment_std")
    return jobs.build_bars(store, as_of).select(
        *SENTIMENT_BARS.key, *stat_columns, "computed_at"
    )


def sentiment_velocity(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Write the sentiment bars, and return the rate of change of mean sentiment at each bar."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    bars = jobs.build_bars(store, as_of)
    return bars.select(*SENTIMENT_BARS.key, "sentiment_mean", *SENTIMENT_CHANGES)


def sentiment_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the engagement-weighted post count and mean sentiment for each bar."""
    bars = sentiment.levels(Snapshot(spark, data_dir).scored_posts())
    weighted_columns = ("weighted_post_count", "sentiment_weighted")
    return bars.select(*SENTIMENT_BARS.key, "post_count", *weighted_columns)


def sentiment_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of bullish and bearish posts and their polarization for each bar."""
    bars = sentiment.levels(Snapshot(spark, data_dir).scored_posts())
    return bars.select(*SENTIMENT_BARS.key, "post_count", *POLARITY)


def sentiment_bars_refresh(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, days_between: int = 4
) -> DataFrame:
    """Build the bars as of an earlier time, refresh them, and return the affected bars."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    built_at = as_of - days_between * DAY
    jobs.build_bars(store, built_at, known_at=built_at)
    return jobs.refresh_bars(store, built_at, as_of)


def sentiment_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each sentiment bar's point-in-time versions as posts and scores arrived."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    return jobs.build_vintages(store)


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-bar sentiment and attention share, attributing posts to all mentioned assets."""
    snapshot = Snapshot(spark, data_dir)
    symbols = (
        snapshot.read(ASSET_UNIVERSE)
        .select("asset")
        .union(snapshot.bars().select("asset"))
    )
    posts, *score_tables = map(snapshot.read, SCORE_TABLES)
    return mentions.build_mention_bars(
        posts, scores.current_scores(*score_tables, SCORING_MODEL), symbols
    )


def sentiment_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each asset's full sentiment history with a one-day half-life."""
    return sentiment.compute_decayed_sentiment(
        Snapshot(spark, data_dir).scored_posts(SCORING_MODEL)
    )


def platform_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentiment divergence between Reddit and Twitter, per asset and bar."""
    return sentiment.platform_divergence(
        Snapshot(spark, data_dir).scored_posts(SCORING_MODEL)
    )


def sentiment_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each asset's daily sentiment."""
    return sentiment.daily_quantiles(
        Snapshot(spark, data_dir).scored_posts(SCORING_MODEL)
    )


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a lightweight text classifier, and label the held-out and unscored posts."""
    store, _ = create_scratch_store(spark, data_dir, *SCORE_TABLES)
    return learning.train_classifier(store).predictions


def lexicon_induction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn word valences from the study model's scores, for use in extending the lexicon."""
    snapshot = Snapshot(spark, data_dir)
    return language.induce_lexicon(
        snapshot.scored_posts(SCORING_MODEL), snapshot.read(LEXICON)
    )
