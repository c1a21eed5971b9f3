"""Filters and keyword searches over landed tweets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.text import long_enough, matched_assets
from marketpanel.functions.times import epoch
from marketpanel.operators.assets import build_universe_table
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import get_latest_payloads
from marketpanel.operators.posts import ARCHIVE_TWEETS, LIVE_TWEETS
from marketpanel.operators.ranking import top_n_per_group
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.session import checkpoint
from marketpanel.settings import DAY, MIN_LIKES, Asset

# Maximum number of keywords per asset that the live search accepts.
LIVE_KEYWORDS = 5
# Per-asset result limits for backfills and live searches; the most recent matches are kept.
BACKFILL_TWEETS = 2000
LIVE_RESULTS = 500


def is_english_original() -> Column:
    """Check whether a tweet is in English and not flagged as a retweet."""
    return (F.col("lang") == "en") & ~F.col("is_retweet").eqNullSafe(True)


def in_live_search(since: int) -> Column:
    """Check whether a tweet is an English original created at or after `since`."""
    return is_english_original() & (
        F.col("created_at") >= F.timestamp_seconds(epoch(since))
    )


def in_archive_search(since: int, until: int) -> Column:
    """Check whether a tweet is an English original in [since, until), both floored to UTC days."""
    end = F.timestamp_seconds(epoch(until - until % DAY))
    return in_live_search(since - since % DAY) & (F.col("created_at") < end)


def has_min_likes(min_likes: int = MIN_LIKES) -> Column:
    """Check whether an archived tweet has at least `min_likes` likes. Null counts pass."""
    return F.col("like_count").isNull() | (F.col("like_count") >= min_likes)


def search_archive(
    tweets: DataFrame,
    assets: Sequence[Asset],
    since: int,
    until: int,
    max_tweets: int | None = 1000,
    min_likes: int = MIN_LIKES,
) -> DataFrame:
    """Take each asset's latest `max_tweets` matches, then filter by likes without re-ranking."""
    latest_matches = _newest(
        _find_archive_matches(tweets, assets, since, until), max_tweets
    )
    return _select_result_columns(latest_matches.filter(has_min_likes(min_likes)))


def search_live(
    tweets: DataFrame,
    assets: Sequence[Asset],
    since: int,
    max_tweets: int | None = LIVE_RESULTS,
) -> DataFrame:
    """Return each asset's latest `max_tweets` matches from the live search tweets."""
    matches = _find_matches(
        tweets,
        in_live_search(since),
        matched_assets("tweet_text", assets, LIVE_KEYWORDS),
        F.expr(LIVE_TWEETS.fields["upvotes"]).alias("like_count"),
    )
    return _select_result_columns(_newest(matches, max_tweets))


def get_matched_payloads(
    tweets: DataFrame, matches: DataFrame, assets: Sequence[Asset]
) -> DataFrame:
    """Return matched tweet payloads, with `query_asset` set to the first match by priority."""
    priorities = build_universe_table(tweets.sparkSession, assets)
    matches_by_tweet = matches.join(priorities, "asset").groupBy("id")
    query_assets = matches_by_tweet.agg(
        F.min_by("asset", "priority").alias("query_asset")
    )
    return join_lookup(tweets.drop("query_asset"), query_assets, ["id"])


def backfill_counts(
    tweets: DataFrame,
    assets: Sequence[Asset],
    since: int,
    until: int,
    max_tweets: int = BACKFILL_TWEETS,
    min_likes: int = MIN_LIKES,
) -> DataFrame:
    """Count archived tweets per asset: `matched`, `offered` (eligible to store) and `credited`.

    Posts are stored once, so a tweet eligible for several assets is credited to the first by
    priority.
    """
    universe = build_universe_table(tweets.sparkSession, assets).select(
        "asset", "priority"
    )
    matches = checkpoint(_find_archive_matches(tweets, assets, since, until))
    is_top_priority = F.col("priority") == F.min("priority").over(
        Window.partitionBy("id")
    )
    eligible_counts = (
        _newest(matches, max_tweets)
        .filter(has_min_likes(min_likes) & F.col("long_enough"))
        .join(universe, "asset")
        .withColumn("comes_first", is_top_priority)
        .groupBy("asset")
        .agg(F.count("*").alias("offered"), F.count_if("comes_first").alias("credited"))
    )
    match_counts = matches.groupBy("asset").agg(F.count("*").alias("matched"))
    counts = match_counts.join(eligible_counts, "asset", "left")
    return universe.select("asset").join(counts, "asset", "left").fillna(0)


def _find_archive_matches(
    tweets: DataFrame, assets: Sequence[Asset], since: int, until: int
) -> DataFrame:
    text = F.expr(ARCHIVE_TWEETS.text)
    return _find_matches(
        tweets,
        in_archive_search(since, until),
        matched_assets(text, assets),
        F.col("like_count"),
        long_enough(text).alias("long_enough"),
    )


def _find_matches(
    tweets: DataFrame, predicate: Column, assets: Column, *extra_cols: Column
) -> DataFrame:
    """Return one row per matched asset for each tweet whose latest version satisfies `predicate`.

    Keyword matching runs before the shuffle.
    """
    assets_col = F.when(predicate, assets).alias("assets")
    latest = get_latest_payloads(
        repartition_small_input(tweets), assets_col, "created_at", *extra_cols
    )
    return latest.withColumn("asset", F.explode("assets")).drop("assets")


def _newest(matches: DataFrame, limit: int | None) -> DataFrame:
    """Return each asset's latest `limit` matches, or all matches unranked if `limit` is None."""
    if limit is None:
        return matches.withColumn("result_rank", F.lit(None).cast("bigint"))
    return top_n_per_group(
        matches, ["asset"], [F.desc("created_at")], "id", limit, "result_rank"
    )


def _select_result_columns(ranked: DataFrame) -> DataFrame:
    post_ts = F.unix_seconds("created_at").alias("post_ts")
    return ranked.select("asset", "id", "result_rank", post_ts, "like_count")
