"""Extract and aggregate asset mentions, co-mentions, cashtags and hashtags from posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import (
    mentioned_assets,
    extract_candidate_symbols,
    extract_tags,
)
from marketpanel.functions.times import bar_start
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.session import checkpoint
from marketpanel.settings import BAR_SECONDS, Asset
from marketpanel.sources.schemas import POST_LOOKUP_KEY, PANEL_KEY, POST_KEY


def tag_assets(df: DataFrame, text_col: str, assets: Sequence[Asset]) -> DataFrame:
    """Add `all_assets` (every asset mentioned in the text) and `asset` (the highest-priority one)."""
    with_mentions = df.withColumn("all_assets", mentioned_assets(text_col, assets))
    return with_mentions.withColumn("asset", F.get("all_assets", 0))


def find_retagged_posts(
    posts: DataFrame, assets: Sequence[Asset], bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Return the Reddit posts whose asset tag would change under `assets`, with the bar to rebuild.

    Posts from other platforms are tagged with the asset that was searched for, not by their text.
    """
    # A generator evaluates the tag once; filtering on a plain alias would scan the text twice.
    new_asset = F.explode_outer(F.slice(mentioned_assets("text_body", assets), 1, 1))
    return (
        repartition_small_input(posts.filter(F.col("platform") == "reddit"), *POST_KEY)
        .select(
            *POST_KEY,
            F.col("asset").alias("old_asset"),
            new_asset.alias("new_asset"),
            bar_start("post_ts", bar_seconds).alias("ts_open"),
        )
        .filter(~F.col("old_asset").eqNullSafe(F.col("new_asset")))
    )


def count_comentions(posts: DataFrame, assets: Sequence[Asset]) -> DataFrame:
    """Count the posts that mention each pair of assets and compute the pair's lift.

    Posts are pre-aggregated by distinct mention set, and pairs are generated from those sets only.
    """
    repartitioned = repartition_small_input(posts, *POST_KEY)
    mention_sets = repartitioned.groupBy(
        mentioned_assets("text_body", assets).alias("assets")
    ).count()
    set_counts = checkpoint(mention_sets).filter(F.size("assets") > 0)
    exploded = set_counts.select(
        "count", "assets", F.posexplode("assets").alias("place", "asset_a")
    )
    remaining_assets = F.slice("assets", F.col("place") + 2, F.size("assets"))
    pair_counts = (
        exploded.select(
            "asset_a", F.explode(remaining_assets).alias("asset_b"), "count"
        )
        .groupBy("asset_a", "asset_b")
        .agg(F.sum("count").alias("posts_both"))
    )
    asset_counts = exploded.groupBy("asset_a").agg(F.sum("count").alias("posts_a"))
    total_with_mentions = set_counts.agg(F.sum("count")).scalar()
    lift = (
        F.col("posts_both") / F.col("posts_a") * total_with_mentions / F.col("posts_b")
    )
    return (
        pair_counts.join(asset_counts, "asset_a")
        .join(asset_counts.toDF("asset_b", "posts_b"), "asset_b")
        .select(
            "asset_a", "asset_b", "posts_both", "posts_a", "posts_b", lift.alias("lift")
        )
    )


def explode_asset_mentions(posts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per post and `mentioned` asset from `symbols`, dropping the post text.

    Finds the same mentions as `tag_assets`, but with a lookup join, so `symbols` can be any size
    and is never collected. Only symbols made of uppercase letters and digits are matched.
    """
    lookup = symbols.select(F.col("asset").alias("mentioned")).distinct()
    lookup = checkpoint(lookup.filter(F.col("mentioned").rlike(r"\A[A-Z0-9]+\z")))
    max_length = lookup.agg(F.max(F.length("mentioned"))).first()[0] or 1
    tokens = F.explode(extract_candidate_symbols("text_body", max_length))
    candidates = (
        repartition_small_input(posts, *POST_KEY)
        .withColumn("mentioned", tokens)
        .drop("text_body")
    )
    return join_lookup(candidates, lookup, ["mentioned"])


def build_mention_bars(
    posts: DataFrame,
    scores: DataFrame,
    symbols: DataFrame,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Aggregate post count, mean sentiment and share of all mentions per symbol and bar.

    `scores` holds each post's current `compound` score. `filed_elsewhere` counts the posts that
    mention the asset but whose single stored tag is null or a different asset.
    """
    mentions = explode_asset_mentions(
        posts.select(*POST_LOOKUP_KEY, "asset", "post_ts", "text_body"), symbols
    )
    scored = mentions.join(
        scores.select(*POST_LOOKUP_KEY, "compound"), list(POST_LOOKUP_KEY), "left"
    )
    bars = scored.groupBy(
        "mentioned", bar_start("post_ts", bar_seconds).alias("ts_open")
    ).agg(
        F.count("*").alias("posts"),
        F.count_if(~F.col("asset").eqNullSafe(F.col("mentioned"))).alias(
            "filed_elsewhere"
        ),
        F.count("compound").alias("scored_posts"),
        F.avg("compound").alias("sentiment_mean"),
    )
    bars = checkpoint(bars.withColumnRenamed("mentioned", "asset"))
    bar_totals = bars.groupBy("ts_open").agg(F.sum("posts").alias("mentions"))
    share = (F.col("posts") / F.col("mentions")).alias("attention_share")
    metric_cols = [name for name in bars.columns if name not in PANEL_KEY]
    return join_lookup(bars, bar_totals, ["ts_open"]).select(
        *PANEL_KEY, *metric_cols, share
    )


def find_frequent_tags(
    posts: DataFrame, assets: Sequence[Asset], min_share: float = 0.005
) -> DataFrame:
    """Return the cashtags and hashtags that make up at least `min_share` of all tag occurrences.

    Each tag counts once per post. Counts are exact, and partial aggregation means each task
    shuffles only its distinct tags.
    """
    tags = posts.select(F.explode(extract_tags("text_body")).alias("tag"))
    counts = checkpoint(tags.groupBy("tag").agg(F.count("*").alias("posts")))
    total_count = counts.agg(F.sum("posts")).scalar()
    is_tracked = F.substr("tag", F.lit(2)).isin(
        [asset.symbol.lower() for asset in assets]
    )
    return counts.filter(F.col("posts") >= total_count * min_share).withColumn(
        "tracked", is_tracked
    )
