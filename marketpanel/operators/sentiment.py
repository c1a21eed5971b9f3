"""Aggregate scored posts into sentiment bars and derive signals from them.

Posts are always aggregated to bars before any window runs, so windows see one row per bar.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.numeric import polarity
from marketpanel.functions.times import bar_start, epoch, utc_date
from marketpanel.operators import series
from marketpanel.operators.keyed import stack
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.operators.series import (
    TIME_BUCKET,
    value_at_offset,
    apply_range_window,
    time_bucket_id,
)
from marketpanel.session import checkpoint
from marketpanel.settings import BAR_SECONDS, DAY, RELIABLE_POSTS
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    PANEL_KEY,
    SENTIMENT_BARS,
    SENTIMENT_CHANGES,
    VELOCITY_LAGS,
)

ALL_PLATFORMS = "all"
ENGAGEMENT = ("upvotes", "comments", "shares")
SENTIMENT_SERIES = ("asset", "platform", "model_name")

# After this many half-lives, a double-precision weight underflows to exactly 0.
_HALF_LIVES_TO_UNDERFLOW = 1075
# With more half-lives per time bucket, post count times growth factor could overflow a double.
_HALF_LIVES_TO_OVERFLOW = 960


def assign_to_bars(posts: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Drop posts without an asset and add the `ts_open` of each remaining post's bar."""
    tagged_posts = posts.filter(F.col("asset").isNotNull())
    return tagged_posts.withColumn("ts_open", bar_start("post_ts", bar_seconds))


def with_all_platform_rows(posts: DataFrame) -> DataFrame:
    """Explode each post into two rows: one for its own platform and one for the 'all' rollup."""
    return posts.withColumn(
        "platform", F.explode(F.array("platform", F.lit(ALL_PLATFORMS)))
    )


def level_aggregates() -> list[Column]:
    """Return the bar-level aggregate expressions that can be computed in a single pass."""
    score = F.col("compound")
    post_count = F.count("*")
    upvotes, comments, shares = (F.greatest(name, F.lit(0.0)) for name in ENGAGEMENT)
    bull_ratio, bear_ratio = (
        F.count_if(polarity(score) == sign) / post_count for sign in (1, -1)
    )
    return [
        post_count.alias("post_count"),
        F.sum(1 + F.log1p(upvotes + comments + shares)).alias("weighted_post_count"),
        F.avg(score).alias("sentiment_mean"),
        F.stddev_samp(score).alias("sentiment_std"),
        (F.sum((1 + upvotes) * score) / F.sum(1 + upvotes)).alias("sentiment_weighted"),
        bull_ratio.alias("bull_ratio"),
        bear_ratio.alias("bear_ratio"),
        (4 * bull_ratio * bear_ratio).alias("controversy_score"),
    ]


def levels(scored: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Aggregate post volume, sentiment level and polarity per asset, bar, platform and model."""
    posts = with_all_platform_rows(assign_to_bars(scored, bar_seconds))
    return posts.groupBy(*SENTIMENT_BARS.key).agg(*level_aggregates())


def levels_with_median(scored: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Compute `levels` plus the exact median and `changed_at`, the latest ingest or score time."""
    changed_at = F.greatest("ingested_at", "scored_at").alias("changed_at")
    required_cols = [*SENTIMENT_BARS.key, "compound", *ENGAGEMENT, changed_at]
    # Medians take several passes; checkpoint to avoid recomputing the post-score join each time.
    posts = checkpoint(assign_to_bars(scored, bar_seconds).select(*required_cols))
    return aggregate_with_medians(
        with_all_platform_rows(posts),
        SENTIMENT_BARS.key,
        {"sentiment_median": "compound"},
        *level_aggregates(),
        F.max("changed_at").alias("changed_at"),
    )


def with_velocity_features(
    bars: DataFrame,
    bar_seconds: int = BAR_SECONDS,
    within: Sequence[str] = SENTIMENT_SERIES,
) -> DataFrame:
    """Add the velocities and acceleration of `sentiment_mean`, null if a lagged bar is missing."""
    transform = partial(_compute_velocity_features, bar_seconds=bar_seconds)
    return apply_range_window(
        bars, within, transform, back=max(VELOCITY_LAGS.values()) * bar_seconds
    )


def _compute_velocity_features(
    rows: DataFrame, window: WindowSpec, bar_seconds: int
) -> DataFrame:
    def get_lagged_mean(lag: int) -> Column:
        return value_at_offset("sentiment_mean", window, -lag * bar_seconds)

    mean = F.col("sentiment_mean")
    velocities = {
        name: mean - get_lagged_mean(lag) for name, lag in VELOCITY_LAGS.items()
    }
    acceleration = velocities["sentiment_velocity_1"] - (
        get_lagged_mean(1) - get_lagged_mean(2)
    )
    return rows.withColumns({**velocities, "sentiment_accel_1": acceleration})


def sentiment_bars(
    scored: DataFrame, as_of: int, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Build rows with the full schema of the sentiment bar table."""
    bars = with_velocity_features(levels_with_median(scored, bar_seconds), bar_seconds)
    return bars.withColumn("computed_at", epoch(as_of)).select(*SENTIMENT_BARS.columns)


def recompute_affected_bars(
    stored: DataFrame, updates: DataFrame, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Recompute velocity features for updated bars and the stored bars that they affect."""
    lookback = max(VELOCITY_LAGS.values()) * bar_seconds
    features = F.array(*SENTIMENT_CHANGES)
    ts_open = F.col("ts_open")
    is_update = F.col("_fresh").isNotNull()

    def recompute(rows: DataFrame, window: WindowSpec) -> DataFrame:
        cumulative_window = window.rangeBetween(Window.unboundedPreceding, 0)
        seconds_since_update = ts_open - F.max(F.when(is_update, ts_open)).over(
            cumulative_window
        )
        annotated = rows.withColumns(
            {"_since_fresh": seconds_since_update, "_stored": features}
        )
        deduplicated = annotated.filter(
            is_update | ~F.col("_since_fresh").eqNullSafe(0)
        )
        # Other stored bars only supply lagged means; their own lookback rows may be missing here.
        is_changed = (F.col("_since_fresh") <= lookback) & ~features.eqNullSafe(
            F.col("_stored")
        )
        return _compute_velocity_features(deduplicated, window, bar_seconds).filter(
            is_update | is_changed
        )

    combined = stack([stored, updates.withColumn("_fresh", F.lit(True))])
    return apply_range_window(
        combined, SENTIMENT_SERIES, recompute, back=lookback
    ).select(*stored.columns)


def build_all_platform_signals(
    scored: DataFrame, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Build all-platform bars from one model's scores. The panel uses no other sentiment data."""
    bars = (
        assign_to_bars(scored, bar_seconds).groupBy(*PANEL_KEY).agg(*level_aggregates())
    )
    return with_velocity_features(bars, bar_seconds, within=["asset"])


def filter_all_platform_bars(bars: DataFrame, model: str) -> DataFrame:
    """Filter the sentiment bar table to one model's all-platform rows."""
    return bars.filter(
        (F.col("model_name") == model) & (F.col("platform") == ALL_PLATFORMS)
    )


def vintages(scores: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Build the point-in-time history of the all-platform bars.

    `scores` holds all of one model's scores joined to their posts. A score takes effect once it is
    computed and its post is ingested. It contributes its delta from the post's previous score, so
    versions are cumulative sums of deltas, with at most one version per bar per second.
    """
    previous_score = F.lag("compound").over(
        Window.partitionBy(*POST_LOOKUP_KEY).orderBy("scored_at", "run_id")
    )
    deltas = assign_to_bars(scores, bar_seconds).select(
        *PANEL_KEY,
        F.greatest("scored_at", "ingested_at").alias("known_from"),
        previous_score.isNull().cast("int").alias("posts"),
        (F.col("compound") - F.coalesce(previous_score, F.lit(0.0))).alias("score"),
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("posts", "score"))
    window = Window.partitionBy(*PANEL_KEY).orderBy("known_from")
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    post_count = F.sum("posts").over(cumulative_window)
    return (
        deltas.groupBy(*PANEL_KEY, "known_from")
        .agg(*sum_exprs)
        .select(
            *PANEL_KEY,
            "known_from",
            F.lead("known_from").over(window).alias("known_until"),
            F.row_number().over(window).cast("bigint").alias("version"),
            post_count.alias("post_count"),
            (F.sum("score").over(cumulative_window) / post_count).alias(
                "sentiment_mean"
            ),
        )
    )


def compute_decayed_sentiment(
    scored: DataFrame, half_life: int = DAY, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Compute each asset's exponentially decayed post count and mean score as of each bar.

    Weights are relative to the start of each time bucket, which turns the decay into a cumulative
    sum. Each bucket is seeded with the decayed totals of the preceding buckets.
    """
    bucket_seconds = series.STRETCH_SECONDS
    if bucket_seconds / half_life > _HALF_LIVES_TO_OVERFLOW:
        raise ValueError(f"a half-life of {half_life} seconds is too short for doubles")

    growth_factor = F.pow(
        F.lit(2.0), F.pmod("ts_open", F.lit(bucket_seconds)) / half_life
    )
    bars = checkpoint(
        assign_to_bars(scored, bar_seconds)
        .groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("post_count"), F.sum("compound").alias("score"))
    ).withColumns(
        {
            TIME_BUCKET: time_bucket_id(),
            "weight": F.col("post_count") * growth_factor,
            "score": F.col("score") * growth_factor,
        }
    )

    max_buckets_ahead = math.ceil(_HALF_LIVES_TO_UNDERFLOW * half_life / bucket_seconds)
    decay_factor = F.pow(F.lit(0.5), F.col("ahead") * (bucket_seconds / half_life))
    carryover = (
        bars.groupBy("asset", TIME_BUCKET)
        .agg(F.sum("weight").alias("weight"), F.sum("score").alias("score"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(max_buckets_ahead))))
        .select(
            "asset",
            (F.col(TIME_BUCKET) + F.col("ahead")).alias(TIME_BUCKET),
            (F.col("weight") * decay_factor).alias("weight"),
            (F.col("score") * decay_factor).alias("score"),
        )
    )

    window = Window.partitionBy("asset", TIME_BUCKET).orderBy(
        F.asc_nulls_first("ts_open")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    weight = F.sum("weight").over(cumulative_window)
    score = F.sum("score").over(cumulative_window)
    return (
        bars.unionByName(carryover, allowMissingColumns=True)
        .select(
            *PANEL_KEY,
            "post_count",
            (weight / growth_factor).alias("decayed_count"),
            F.try_divide(score, weight).alias("decayed_mean"),
        )
        .filter(F.col("ts_open").isNotNull())
    )


def platform_divergence(
    scored: DataFrame,
    platform_a: str = "reddit",
    platform_b: str = "twitter",
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Compute the mean score on `platform_a` minus `platform_b` for bars with posts on both."""
    score_exprs = {
        p: F.when(F.col("platform") == p, F.col("compound"))
        for p in (platform_a, platform_b)
    }
    min_post_count = F.least(f"{platform_a}_posts", f"{platform_b}_posts")
    return (
        assign_to_bars(
            scored.filter(F.col("platform").isin(platform_a, platform_b)), bar_seconds
        )
        .groupBy(*PANEL_KEY)
        .agg(
            *(
                F.count(score).alias(f"{platform}_posts")
                for platform, score in score_exprs.items()
            ),
            *(
                F.avg(score).alias(f"{platform}_mean")
                for platform, score in score_exprs.items()
            ),
        )
        .filter(min_post_count > 0)
        .withColumn(
            "divergence", F.col(f"{platform_a}_mean") - F.col(f"{platform_b}_mean")
        )
        .withColumn("reliable", min_post_count >= RELIABLE_POSTS)
    )


def daily_quantiles(scored: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate each asset's daily p05, p50 and p95 scores, with rank error near 1 / accuracy."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    approx_quantiles = F.percentile_approx(
        "compound", list(quantiles.values()), accuracy
    )
    return (
        scored.filter(F.col("asset").isNotNull())
        .groupBy("asset", utc_date("post_ts").alias("post_date"))
        .agg(
            F.count("*").alias("posts"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )
