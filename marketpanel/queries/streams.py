"""Queries that run each streaming job until all available input in a data folder is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators.prices import SYNCED_COLUMNS
from marketpanel.plans.prices import sync_panel
from marketpanel.queries.replay import Replay
from marketpanel.queries.snapshot import AS_OF, create_scratch_store
from marketpanel.sources.schemas import (
    BARS,
    LEXICON,
    PANEL_KEY,
    POST_SCORES,
    POSTS,
    SCORING_RUNS,
)
from marketpanel.streaming import panel, posts, prices, scored_bars, sentiment


def stream_bars_upsert(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Stream candle pages into the bar table, and return the final price panel."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    prices.follow_candles(store, snapshot, clock=lambda: as_of).awaitTermination()
    # No micro-batch runs if there are no pages, but existing bars must still be synced to the panel.
    sync_panel(store, as_of)
    return store.panel.read().select(*PANEL_KEY, *SYNCED_COLUMNS)


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream candle pages, and return the latest candle for each series."""
    store, snapshot = create_scratch_store(spark, data_dir)
    prices.follow_board(store, snapshot).awaitTermination()
    return store.table(prices.PRICE_BOARD).read()


def stream_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bars, and return the price and time gap alerts still active when the stream ends."""
    store, snapshot = create_scratch_store(spark, data_dir)
    prices.follow_gaps(store, snapshot).awaitTermination()
    return store.table(prices.GAP_ALERTS).read()


def stream_posts_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all four post sources into the post table, and return the newly inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    posts.follow_posts(store, snapshot, snapshot.assets()).awaitTermination()
    inserted_posts = store.posts.read(notes=True).filter(F.col("seq").isNotNull())
    return inserted_posts.select(*POSTS.columns)


def stream_post_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream posts, and return each asset's volume and engagement per 24-hour sliding window."""
    store, snapshot = create_scratch_store(spark, data_dir)
    posts.follow_volume(store, snapshot).awaitTermination()
    return store.table(posts.POST_VOLUME).read()


def stream_sentiment_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed posts to the stored scores, and return the final sentiment bars."""
    store, snapshot = create_scratch_store(spark, data_dir, POST_SCORES, SCORING_RUNS)
    scored_bars.follow_sentiment(store, snapshot).awaitTermination()
    return store.table(scored_bars.LIVE_SENTIMENT).read().drop("sentiment_median")


def stream_scored_bars(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Stream posts and scores in three batches, with restarts, and return the sentiment bars.

    Posts and score rows are each split in two by hash, so some scores arrive before their posts,
    some arrive after, and some replace a score already aggregated into a written bar.
    """
    store, snapshot = create_scratch_store(spark, data_dir, SCORING_RUNS)
    is_early_post, is_early_score = (
        F.hash(*schema.key) % 2 == 0 for schema in (POSTS, POST_SCORES)
    )
    batches = [
        {POSTS: is_early_post, POST_SCORES: is_early_score},
        {POSTS: ~is_early_post},
        {POST_SCORES: ~is_early_score},
    ]
    landing = Replay(snapshot)
    for batch_filters in batches:
        landing.land(batch_filters)
        scored_bars.follow_scored_bars(
            store, landing, clock=lambda: as_of
        ).awaitTermination()
    return store.sentiment_bars.read()


def stream_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream score rows, and return each post's current score and attempts per model."""
    store, snapshot = create_scratch_store(spark, data_dir, SCORING_RUNS)
    sentiment.follow_scores(store, snapshot).awaitTermination()
    return store.table(sentiment.CURRENT_SCORES).read()


def stream_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream candles and live tweets, and return the panel of close prices and tweet sentiment."""
    store, snapshot = create_scratch_store(spark, data_dir)
    panel.follow_panel(store, snapshot, snapshot.read(LEXICON)).awaitTermination()
    return store.table(panel.LIVE_PANEL).read()
