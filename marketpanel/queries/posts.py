"""Queries that load, select and tag posts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import audience, mentions, posts, reddit, threads, tweets
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.plans import intake
from marketpanel.plans import posts as jobs
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.settings import ARCHIVE_DAYS, DAY, HOUR, RECENT_HOURS
from marketpanel.sources.schemas import (
    ASSET_UNIVERSE,
    POSTS,
    REDDIT_COMMENTS,
    REDDIT_SUBMISSIONS,
    TWEETS_API,
    TWEETS_ARCHIVE,
)

log = logging.getLogger(__name__)


def reddit_ingest(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Ingest landed submissions, tagged by asset, and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_submissions(store, snapshot, snapshot.assets(), as_of)


def reddit_comments_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Ingest landed top-level comments and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_comments(store, snapshot, snapshot.assets(), as_of)


def tweet_archive_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Ingest 30 days of liked English tweets and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_archive_tweets(store, snapshot, as_of)


def tweet_recent_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Ingest the last four hours of English tweets and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_live_tweets(store, snapshot, as_of)


def reddit_feed_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Ingest each subreddit's 100 hottest submissions and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_submissions(store, snapshot, snapshot.assets(), as_of, feed="hot")


def reddit_top_comments_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Ingest the first comments of the hottest threads and return the inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_comments(
        store, snapshot, snapshot.assets(), as_of, hot_threads_only=True
    )


def tweet_search_ingest(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Backfill tweets by keyword, tagged with the first matching asset; return inserted posts."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    return jobs.load_archive_tweets(
        store, snapshot, as_of, search_for=snapshot.assets()
    )


def posts_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four sources into one table, keeping each post's first version, and return it."""
    store, snapshot = create_scratch_store(spark, data_dir)
    return jobs.load_all_posts(store, snapshot, snapshot.assets())


def posts_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert landed posts with new keys, leave existing rows unchanged, and return the table."""
    store, snapshot = create_scratch_store(spark, data_dir, POSTS)
    jobs.load_all_posts(store, snapshot, snapshot.assets())
    return store.posts.read()


def post_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid post payloads and return the reject reason for each."""
    store, snapshot = create_scratch_store(spark, data_dir)
    payloads = {
        source: intake.read_payloads(store, snapshot, source.shape)
        for source in posts.POST_SOURCES
    }
    rejected = intake.quarantine_posts(store, payloads)
    for source_name, reason, count in intake.count_rejects(store).collect():
        log.info("%s: %d payloads rejected as %s", source_name, count, reason)
    return rejected.drop("payload")


def reddit_submissions_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid landed submissions as posts, deduplicated by id, without writing them."""
    return _normalize_posts(Snapshot(spark, data_dir), posts.SUBMISSIONS)


def reddit_comments_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid landed comments of any depth as posts, deduplicated by id, without writing."""
    return _normalize_posts(Snapshot(spark, data_dir), posts.COMMENTS)


def tweets_archive_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid archived tweets as posts, deduplicated by id, without writing them."""
    return _normalize_posts(Snapshot(spark, data_dir), posts.ARCHIVE_TWEETS)


def tweets_api_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid live tweets as posts, deduplicated by id, without writing them."""
    return _normalize_posts(Snapshot(spark, data_dir), posts.LIVE_TWEETS)


def reddit_feed(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Return the first 100 submissions in each subreddit's hot, new and top feeds."""
    feeds = reddit.feeds(Snapshot(spark, data_dir).read(REDDIT_SUBMISSIONS), as_of)
    return feeds.select("subreddit", "feed", "feed_rank", "id", "created_utc", "score")


def reddit_asset_feeds(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Count the usable hot submissions in each asset's subreddits."""
    snapshot = Snapshot(spark, data_dir)
    submissions = snapshot.read(REDDIT_SUBMISSIONS)
    universe = snapshot.read(ASSET_UNIVERSE)
    return reddit.count_feed_posts_per_asset(submissions, universe, as_of)


def reddit_top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 top-level comments of each subreddit's 50 hottest submissions."""
    snapshot = Snapshot(spark, data_dir)
    return reddit.top_comments(
        snapshot.read(REDDIT_SUBMISSIONS), snapshot.read(REDDIT_COMMENTS)
    )


def comment_thread_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the size, depth, score and authors of the reply tree under each root comment."""
    return threads.roll_up_threads(Snapshot(spark, data_dir).read(REDDIT_COMMENTS))


def tweet_search_history(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the liked tweets among each asset's latest 1,000 keyword matches in the archive."""
    snapshot = Snapshot(spark, data_dir)
    since = as_of - ARCHIVE_DAYS * DAY
    return tweets.search_archive(
        snapshot.read(TWEETS_ARCHIVE), snapshot.assets(), since, as_of
    )


def tweet_backfill_counts(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Count the tweets a keyword backfill matches, submits for insert and attributes per asset."""
    snapshot = Snapshot(spark, data_dir)
    since = as_of - ARCHIVE_DAYS * DAY
    return tweets.backfill_counts(
        snapshot.read(TWEETS_ARCHIVE), snapshot.assets(), since, as_of
    )


def tweet_search_recent(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the latest 500 tweets in the last four hours matching each asset's first keywords."""
    snapshot = Snapshot(spark, data_dir)
    since = as_of - RECENT_HOURS * HOUR
    return tweets.search_live(snapshot.read(TWEETS_API), snapshot.assets(), since)


def asset_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each landed comment with its primary asset and all tracked assets it mentions."""
    snapshot = Snapshot(spark, data_dir)
    comments = repartition_small_input(
        snapshot.read(REDDIT_COMMENTS).select("seq", "body")
    )
    tagged = mentions.tag_assets(comments, "body", snapshot.assets())
    return tagged.select("seq", "asset", "all_assets").distinct()


def posts_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored Reddit posts whose tag would change under the current asset list."""
    snapshot = Snapshot(spark, data_dir)
    return mentions.find_retagged_posts(snapshot.posts(), snapshot.assets())


def asset_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-mentions of tracked assets and compute their lift over chance."""
    snapshot = Snapshot(spark, data_dir)
    return mentions.count_comentions(snapshot.posts(), snapshot.assets())


def frequent_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent cashtags and hashtags, and whether the asset list covers them."""
    snapshot = Snapshot(spark, data_dir)
    return mentions.find_frequent_tags(snapshot.posts(), snapshot.assets())


def distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each asset's distinct author count per day, per month and overall."""
    return audience.estimate_distinct_authors(Snapshot(spark, data_dir).posts())


def post_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where an asset's post volume spikes relative to the preceding week."""
    return audience.detect_volume_spikes(Snapshot(spark, data_dir).posts())


def _normalize_posts(snapshot: Snapshot, source: posts.PostSource) -> DataFrame:
    assets = () if "asset" in source.fields else snapshot.assets()
    deduplicated = posts.deduplicate_source_posts(
        source, snapshot.read(source.shape), assets
    )
    return deduplicated.select(*POSTS.columns)
