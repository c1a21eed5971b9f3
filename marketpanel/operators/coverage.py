"""Data coverage reports for the stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import utc_date
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.keyed import stack
from marketpanel.settings import STUDY_MARKET, Market


def bar_coverage(bars: DataFrame, market: Market = STUDY_MARKET) -> DataFrame:
    """Return the bar count and UTC date range per asset for the given market."""
    per_asset = filter_by_market(bars, market).groupBy("asset")
    return per_asset.agg(F.count("*").alias("bars"), *_date_span("ts_open"))


def post_coverage(posts: DataFrame) -> DataFrame:
    """Return the tagged post count and UTC date range per asset and platform."""
    per_platform = posts.filter(F.col("asset").isNotNull()).groupBy("asset", "platform")
    return per_platform.agg(F.count("*").alias("posts"), *_date_span("post_ts"))


def count_issues(quality_log: DataFrame) -> DataFrame:
    """Return a single row with the number of logged data quality issues."""
    return quality_log.agg(F.count("*").alias("issues"))


def coverage_report(
    bars: DataFrame,
    posts: DataFrame,
    quality_log: DataFrame,
    market: Market = STUDY_MARKET,
) -> DataFrame:
    """Combine bar, post and issue counts into one report, with 'all' for keys that do not apply."""
    counts = {
        "bars": bar_coverage(bars, market),
        "posts": post_coverage(posts),
        "issues": count_issues(quality_log),
    }
    sections = [
        df.withColumnRenamed(section, "row_count").withColumn("section", F.lit(section))
        for section, df in counts.items()
    ]
    return (
        stack(sections)
        .fillna("all", ["asset", "platform"])
        .select("section", "asset", "platform", "row_count", "earliest", "latest")
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Count the panel rows per asset that have prices, sentiment or both."""
    return panel.groupBy("asset").agg(
        F.count("*").alias("total_bars"),
        F.count_if("has_price").alias("bars_with_price"),
        F.count_if("has_sentiment").alias("bars_with_sentiment"),
        F.count_if(F.col("has_price") & F.col("has_sentiment")).alias("bars_complete"),
        mean_posts_per_bar(F.sum("post_count"), F.count("post_count")),
        F.min("ts_open").alias("earliest_bar"),
        F.max("ts_open").alias("latest_bar"),
    )


def mean_posts_per_bar(posts: Column, bars: Column) -> Column:
    """Return mean posts per bar to one decimal place, using decimals for exact half-up rounding."""
    mean = F.try_divide(posts.cast("decimal(20,0)"), bars)
    return F.round(mean, 1).cast("double").alias("avg_posts_per_bar")


def count_rows_per_asset(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per asset across the tables, with one count column named after each table.

    If a table has a pre-aggregated `row_count` column, that column is summed instead.
    """

    def select_row_counts(name: str, df: DataFrame) -> DataFrame:
        count = F.col("row_count") if "row_count" in df.columns else F.lit(1)
        return df.select("asset", count.alias(name))

    counts = (
        stack(select_row_counts(*item) for item in tables.items())
        .dropna(subset="asset")
        .fillna(0)
    )
    return counts.groupBy("asset").agg(*(F.sum(name).alias(name) for name in tables))


def top_results_coverage(
    posts: DataFrame, top_feed_results: DataFrame, top_search_results: DataFrame
) -> DataFrame:
    """Count posts per asset that match a top subreddit feed or asset search result by `id`."""
    post_id = F.col("id").cast("string").alias("post_id")
    is_reddit, is_twitter = (
        F.col("platform") == name for name in ("reddit", "twitter")
    )
    top_posts = [
        posts.filter(is_reddit).join(
            top_feed_results.select(post_id), "post_id", "semi"
        ),
        posts.filter(is_twitter).join(
            top_search_results.select(post_id, "asset"), ["post_id", "asset"], "semi"
        ),
    ]
    per_asset = stack(top_posts).groupBy("asset")
    return per_asset.agg(
        F.count_if(is_reddit).alias("reddit_heads"),
        F.count_if(is_twitter).alias("twitter_heads"),
        F.sum("upvotes").alias("head_upvotes"),
    )


def _date_span(ts_col: str) -> list[Column]:
    return [
        F.min(utc_date(ts_col)).alias("earliest"),
        F.max(utc_date(ts_col)).alias("latest"),
    ]
