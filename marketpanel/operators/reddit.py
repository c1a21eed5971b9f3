"""Rebuild subreddit feeds and top comments from raw payloads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import get_latest_payloads
from marketpanel.operators.posts import SUBMISSIONS, reject_reason
from marketpanel.operators.ranking import top_n_per_group
from marketpanel.settings import DAY, HOUR

# Lookback window of each top feed, in seconds.
TOP_FEEDS = {
    "top_hour": HOUR,
    "top_day": DAY,
    "top_week": 7 * DAY,
    "top_month": 30 * DAY,
}
FEEDS = ("hot", "new", *TOP_FEEDS)
FEED_LIMIT = 100


def feeds(
    submissions: DataFrame,
    as_of: int,
    feed_names: Sequence[str] = FEEDS,
    limit: int = FEED_LIMIT,
    extra_cols: Sequence[Column] = (),
) -> DataFrame:
    """Return the top `limit` submissions per subreddit and feed, using their latest payloads.

    'hot' is ordered by the subreddit's own ranking, 'new' by creation time, and the top feeds by
    score within their lookback window. A feed excludes submissions with nulls in columns it needs.
    """
    unknown = sorted(set(feed_names) - set(FEEDS))
    if unknown or not feed_names:
        raise ValueError(f"unknown feeds {unknown}; choose from {list(FEEDS)}")

    def is_in_feed(name: str) -> Column:
        if name in TOP_FEEDS:
            return F.col("score").isNotNull() & (
                F.col("created_utc") >= as_of - TOP_FEEDS[name]
            )
        return F.col("hot_rank" if name == "hot" else "created_utc").isNotNull()

    latest_df = get_latest_payloads(
        submissions, "subreddit", "created_utc", "score", "hot_rank", *extra_cols
    )
    matching_feeds = F.array(
        *(F.when(is_in_feed(name), name) for name in dict.fromkeys(feed_names))
    )
    entries = latest_df.withColumn("feed", F.explode(matching_feeds)).dropna(
        subset=["feed"]
    )
    feed = F.col("feed")
    order = [
        F.when(feed == "hot", F.col("hot_rank")).asc(),
        F.when(feed == "new", F.col("created_utc")).desc(),
        F.when(feed.isin(*TOP_FEEDS), F.col("score")).desc(),
    ]
    return top_n_per_group(
        entries, ["subreddit", "feed"], order, "id", limit, "feed_rank"
    )


def count_feed_posts_per_asset(
    submissions: DataFrame,
    universe: DataFrame,
    as_of: int,
    feed: str = "hot",
    limit: int = FEED_LIMIT,
) -> DataFrame:
    """Count each asset's subreddits, their feed submissions, and how many of those are valid.

    A subreddit listed by several assets is assigned to the one with the highest priority.
    """
    is_valid = reject_reason(SUBMISSIONS).isNull().alias("usable")
    subreddit_counts = (
        feeds(submissions, as_of, [feed], limit, [is_valid])
        .groupBy("subreddit")
        .agg(F.count("*").alias("fetched"), F.count_if("usable").alias("offered"))
    )
    asset_counts = (
        universe.select("asset", "priority", F.explode("subreddits").alias("subreddit"))
        .groupBy("subreddit")
        .agg(F.min_by("asset", "priority").alias("asset"))
        .join(subreddit_counts, "subreddit", "left")
        .groupBy("asset")
        .agg(
            F.count("*").alias("communities"),
            F.sum("fetched").alias("fetched"),
            F.sum("offered").alias("offered"),
        )
    )
    return universe.select("asset").join(asset_counts, "asset", "left").fillna(0)


def top_comments(
    submissions: DataFrame,
    comments: DataFrame,
    post_limit: int = 50,
    comment_limit: int = 20,
) -> DataFrame:
    """Return the first top-level comments, by display order, on each subreddit's hottest posts."""
    hot_posts = get_latest_payloads(submissions, "subreddit", "hot_rank").dropna(
        subset=["hot_rank"]
    )
    hottest_posts = top_n_per_group(
        hot_posts, ["subreddit"], [F.asc("hot_rank")], "id", post_limit, "post_rank"
    ).select("subreddit", F.col("id").alias("submission_id"), "post_rank")

    latest_df = get_latest_payloads(
        comments, "submission_id", "reply_depth", "sibling_rank", "body", "score"
    )
    top_level_df = latest_df.filter(F.col("reply_depth") == 0).withColumnRenamed(
        "id", "comment_id"
    )
    return top_n_per_group(
        join_lookup(top_level_df, hottest_posts, ["submission_id"]),
        group=["submission_id"],
        order=[F.asc_nulls_last("sibling_rank")],
        identity="comment_id",
        limit=comment_limit,
        rank="comment_rank",
    ).select(*hottest_posts.columns, "comment_id", "comment_rank", "body", "score")
