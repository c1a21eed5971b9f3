"""Post volume and distinct author metrics per asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.times import utc_date
from marketpanel.operators.sentiment import assign_to_bars
from marketpanel.operators.series import apply_range_window
from marketpanel.settings import BAR_SECONDS, OUTLIER_DEVIATIONS, RELIABLE_POSTS
from marketpanel.sources.schemas import PANEL_KEY

VOLUME_TOTALS = ("posts", "original_posts", "upvotes", "shares")


def sliding_volume(
    posts: DataFrame, window_bars: int = 6, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Sum posts and engagement per asset over windows of `window_bars` bars, sliding by one bar.

    Posts are pre-aggregated per bar, so the explode replicates bars rather than individual posts.
    """
    per_bar = (
        assign_to_bars(posts, bar_seconds)
        .groupBy(*PANEL_KEY)
        .agg(
            F.count("*").alias("posts"),
            F.count_if("is_original").alias("original_posts"),
            *(
                F.sum(F.coalesce(name, F.lit(0))).alias(name)
                for name in ("upvotes", "shares")
            ),
        )
    )
    first_start = F.col("ts_open") - (window_bars - 1) * bar_seconds
    window_starts = F.sequence(first_start, F.col("ts_open"), F.lit(bar_seconds))
    return (
        per_bar.withColumn("window_start", F.explode(window_starts))
        .groupBy("asset", "window_start")
        .agg(*(F.sum(metric).alias(metric) for metric in VOLUME_TOTALS))
    )


def detect_volume_spikes(
    posts: DataFrame,
    slots: int = 42,
    z_threshold: float = OUTLIER_DEVIATIONS,
    min_posts: int = RELIABLE_POSTS,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Return bars with at least `min_posts` posts and a post count z-score above `z_threshold`.

    The baseline is the preceding `slots` bars, including empty ones. Empty bars contribute nothing
    to the sum or the sum of squares, so no gap filling is needed.
    """

    def add_baseline_sums(counts: DataFrame, window: WindowSpec) -> DataFrame:
        lookback = window.rangeBetween(-slots * bar_seconds, -1)
        count = F.col("post_count").cast("decimal(14,0)")
        total = F.coalesce(F.sum("post_count").over(lookback), F.lit(0)).cast(
            "decimal(18,0)"
        )
        sum_squares = F.coalesce(F.sum(count * count).over(lookback), F.lit(0))
        return counts.withColumns({"total": total, "squares": sum_squares})

    counts = (
        assign_to_bars(posts, bar_seconds)
        .groupBy(*PANEL_KEY)
        .agg(F.count("*").alias("post_count"))
    )
    # Scale to integers: the excess over the mean by `slots`, the variance by slots * (slots - 1).
    # Compare in squared form so rounding error cannot flag a count exactly at the threshold.
    excess = (slots * F.col("post_count") - F.col("total")).cast("double")
    scaled_var = (slots * F.col("squares") - F.col("total") * F.col("total")).cast(
        "double"
    )
    is_spike = (excess > 0) & (
        (slots - 1) * excess * excess > z_threshold**2 * slots * scaled_var
    )
    stddev = F.sqrt(scaled_var / (slots * (slots - 1)))
    return (
        apply_range_window(
            counts, ["asset"], add_baseline_sums, back=slots * bar_seconds
        )
        .filter((F.col("post_count") >= min_posts) & is_spike)
        .select(
            *PANEL_KEY,
            "post_count",
            (F.col("total").cast("double") / slots).alias("baseline_mean"),
            stddev.alias("baseline_std"),
            F.try_divide(excess / slots, stddev).alias("z_score"),
        )
    )


def estimate_distinct_authors(posts: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Count posts and estimate distinct authors per asset for each UTC day, month and 'all'.

    HyperLogLog sketches are built once per day and merged for longer periods. With 14 bits the
    standard error is under 1%. The same username on two platforms counts as two authors.
    """
    author_hash = F.when(F.col("author").isNotNull(), F.xxhash64("platform", "author"))
    daily = (
        posts.filter(F.col("asset").isNotNull())
        .groupBy("asset", utc_date("post_ts").alias("day"))
        .agg(
            F.count("*").alias("posts"),
            F.hll_sketch_agg(author_hash, sketch_bits).alias("people"),
        )
    )
    day = F.col("day").cast("string")
    month = F.left(day, F.length(day) - len("-DD"))
    return (
        daily.withColumn("period", F.explode(F.array(day, month, F.lit("all"))))
        .groupBy("asset", "period")
        .agg(
            F.sum("posts").alias("posts"),
            F.hll_sketch_estimate(F.hll_union_agg("people")).alias("authors"),
        )
    )
