"""Sentiment bars as tallies: per-bar histograms of post count and weight by score.

Tallies are merged by addition and a post is retracted by adding its negation, all in exact
arithmetic. Unlike running moments, they preserve the exact median. A model that rounds scores to
four decimal places, as VADER does, needs at most 20,001 rows per bar regardless of post count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import polarity
from marketpanel.operators.joins import KeySet
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.operators.sentiment import ENGAGEMENT, with_all_platform_rows
from marketpanel.sources.schemas import SENTIMENT_BARS

SENTIMENT_BAR_KEY = list(SENTIMENT_BARS.key)
TALLY_KEY = (*SENTIMENT_BAR_KEY, "compound")
TALLY_SUMS = {"posts": "bigint", "votes": "decimal(38,0)", "reach": "decimal(38,15)"}


def aggregate_tallies(posts: DataFrame, sign: Column) -> DataFrame:
    """Sum scored posts into tallies with `sign` 1 (add) or -1 (retract), dropping all-zero rows."""
    upvotes, comments, shares = (F.greatest(name, F.lit(0.0)) for name in ENGAGEMENT)
    engagement_weight = 1 + F.log1p(upvotes + comments + shares)
    weights = {"posts": F.lit(1), "votes": 1 + upvotes, "reach": engagement_weight}
    signed_weights = (
        (sign * weights[name]).cast(dtype).alias(name)
        for name, dtype in TALLY_SUMS.items()
    )
    tallies = (
        posts.select(*TALLY_KEY, *signed_weights).groupBy(*TALLY_KEY).agg(*merged())
    )
    return tallies.filter(" OR ".join(f"{name} != 0" for name in TALLY_SUMS))


def merged() -> list[Column]:
    """Return the aggregate expressions that merge tallies with the same key."""
    return [F.sum(name).alias(name) for name in TALLY_SUMS]


def compute_changed_levels(tallies: DataFrame, deltas: DataFrame) -> DataFrame:
    """Compute per-platform and all-platform levels for the bars affected by `deltas`.

    `tallies` must already include `deltas`. Bars with no remaining posts get null for every metric.
    """
    affected_keys = with_all_platform_rows(deltas).select(SENTIMENT_BAR_KEY).distinct()
    cross_platform_keys = KeySet(
        deltas, [name for name in SENTIMENT_BAR_KEY if name != "platform"]
    )
    candidate_tallies = with_all_platform_rows(
        cross_platform_keys.near(tallies.filter(F.col("posts") > 0))
    )

    score = F.col("compound")
    posts = F.col("posts")
    votes = F.col("votes").cast("double")
    post_count = F.sum(posts)
    mean = F.sum(posts * score) / post_count
    # Covariance uses deviations, avoiding the precision loss of raw sums of squares on close scores.
    sum_sq_dev = F.count("*") * (
        F.covar_pop(posts * score, score) - mean * F.covar_pop(posts, score)
    )
    bull_ratio, bear_ratio = (
        F.sum(posts * (polarity(score) == sign).cast("int")) / post_count
        for sign in (1, -1)
    )
    levels = aggregate_with_medians(
        candidate_tallies,
        SENTIMENT_BAR_KEY,
        {"sentiment_median": "compound"},
        post_count.alias("post_count"),
        F.sum("reach").cast("double").alias("weighted_post_count"),
        mean.alias("sentiment_mean"),
        F.sqrt(F.try_divide(F.greatest(sum_sq_dev, F.lit(0.0)), post_count - 1)).alias(
            "sentiment_std"
        ),
        (F.sum(votes * score) / F.sum(votes)).alias("sentiment_weighted"),
        bull_ratio.alias("bull_ratio"),
        bear_ratio.alias("bear_ratio"),
        (4 * bull_ratio * bear_ratio).alias("controversy_score"),
        times="posts",
    )
    return affected_keys.join(levels, SENTIMENT_BAR_KEY, "left")
