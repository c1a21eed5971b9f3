"""Queries that build and update the research panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.panel import clean_rows
from marketpanel.plans import panel as jobs
from marketpanel.plans import prices, scoring
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.settings import DAY
from marketpanel.sources.schemas import (
    BARS,
    LEXICON,
    PANEL,
    POST_SCORES,
    POSTS,
    SCORING_RUNS,
)


def research_panel(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Build the sentiment bars and the full panel from stored bars, posts and scores."""
    store, _ = create_scratch_store(
        spark, data_dir, BARS, POSTS, POST_SCORES, SCORING_RUNS
    )
    return jobs.rebuild(store, as_of)


def landing_to_panel(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, run_id: str = "lexicon-1"
) -> DataFrame:
    """Load landed candles and posts, score the posts with the lexicon and build the panel."""
    store, snapshot = create_scratch_store(spark, data_dir)
    scorer = scoring.lexicon_scorer(snapshot.read(LEXICON))
    return jobs.build_from_landing(
        store, snapshot, snapshot.assets(), scorer, run_id, as_of
    )


def research_update(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, days_between: int = 3
) -> DataFrame:
    """Build a scored store, update it with all landed data, and return its panel."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS, POSTS)
    scorer = scoring.lexicon_scorer(snapshot.read(LEXICON))
    built_at = as_of - days_between * DAY
    scoring.score_posts(store, scorer, "lexicon-1", built_at)
    jobs.rebuild(store, built_at, scorer.model_name)
    return jobs.update(store, snapshot, snapshot.assets(), scorer, "lexicon-2", as_of)


def panel_sentiment_merge(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Merge the latest sentiment into the stored panel, and return the panel."""
    store, _ = create_scratch_store(
        spark, data_dir, PANEL, POSTS, POST_SCORES, SCORING_RUNS
    )
    jobs.merge_sentiment(store, as_of)
    return store.panel.read()


def panel_merge(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Merge prices, then sentiment, into the stored panel, each preserving the other's columns."""
    store, _ = create_scratch_store(
        spark, data_dir, PANEL, BARS, POSTS, POST_SCORES, SCORING_RUNS
    )
    prices.sync_panel(store, as_of)
    jobs.merge_sentiment(store, as_of)
    return store.panel.read()


def panel_returns_fill(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Fill the stored panel's missing forward returns, and return the updated rows."""
    store, _ = create_scratch_store(spark, data_dir, PANEL, BARS)
    return jobs.fill_returns(store, as_of)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel rows that have a price, sentiment and enough posts for analysis."""
    return clean_rows(Snapshot(spark, data_dir).panel())
