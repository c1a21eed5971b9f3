"""Measure price reactions to individual posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.numeric import log_return, polarity
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.sentiment import assign_to_bars
from marketpanel.operators.series import value_at_offset, apply_range_window
from marketpanel.settings import BAR_SECONDS, DAY
from marketpanel.sources.schemas import PANEL_KEY, POST_KEY


def price_reactions(
    posts: DataFrame, bars: DataFrame, max_age: int = 2 * BAR_SECONDS
) -> DataFrame:
    """As-of join each tagged post to the latest close at post time and 24 hours later.

    A close is valid for `max_age` seconds after its bar ends. Time is split into buckets of that
    length, each holding the few candidate closes for its posts. Both as-of lookups then share a
    single equi-join, and the posts are never sorted.
    """

    def to_bucket(ts: Column) -> Column:
        return F.floor(ts / max_age)

    def get_buckets(offset: int) -> Column:
        shifted_ts = F.col("ts_close") - offset
        return F.sequence(to_bucket(shifted_ts + 1), to_bucket(shifted_ts + max_age))

    def get_price_as_of(ts: Column) -> Column:
        valid_closes = F.filter(
            "closes", lambda bar: (ts - bar["ts_close"]).between(1, max_age)
        )
        return F.array_max(valid_closes)["close"]

    closes = (
        bars.groupBy("asset", "ts_close")
        .agg(F.max_by("close", "ts_open").alias("close"))
        .withColumn(
            "bucket", F.explode(F.array_union(get_buckets(0), get_buckets(DAY)))
        )
        .groupBy("asset", "bucket")
        .agg(F.collect_list(F.struct("ts_close", "close")).alias("closes"))
    )
    post_ts = F.col("post_ts")
    tagged_posts = posts.filter(F.col("asset").isNotNull()).select(
        *POST_KEY, "asset", "post_ts"
    )
    bucketed_posts = tagged_posts.withColumn("bucket", to_bucket(post_ts))
    return (
        join_lookup(bucketed_posts, closes, ["asset", "bucket"], "left")
        .select(
            *tagged_posts.columns,
            get_price_as_of(post_ts).alias("price_before"),
            get_price_as_of(post_ts + DAY).alias("price_after"),
        )
        .withColumn("ret_24h", log_return(F.col("price_after"), F.col("price_before")))
    )


def compute_author_hit_rates(
    scored_posts: DataFrame,
    bars: DataFrame,
    min_calls: int = 5,
    horizon: int = DAY,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Compute how often each author's bullish or bearish posts match the forward return's sign."""

    def add_forward_return(closes: DataFrame, window: WindowSpec) -> DataFrame:
        future_close = value_at_offset("close", window, horizon)
        return closes.withColumn("move", log_return(future_close, F.col("close")))

    returns = apply_range_window(
        bars.select(*PANEL_KEY, "close"), ["asset"], add_forward_return, ahead=horizon
    )
    directional_posts = (
        assign_to_bars(scored_posts, bar_seconds)
        .select(
            *PANEL_KEY, *POST_KEY, "author", polarity(F.col("compound")).alias("side")
        )
        .filter(F.col("author").isNotNull() & (F.col("side") != 0))
    )
    signed_return = F.col("side") * F.col("move")
    return (
        join_lookup(directional_posts, returns.drop("close").dropna(), PANEL_KEY)
        .groupBy("platform", "author")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(signed_return > 0).alias("hits"),
            (F.count_if(signed_return > 0) / F.count("*")).alias("hit_rate"),
            F.avg(signed_return).alias("mean_outcome"),
        )
        .filter(F.col("calls") >= min_calls)
    )
