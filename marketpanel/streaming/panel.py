"""A small live panel of close prices and tweet sentiment, built from the candle and tweet streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.functions.numeric import sentiment_quality
from marketpanel.functions.text import long_enough
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.candles import ARRIVAL_ORDER, accepted_candles
from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.keyed import stack
from marketpanel.operators.posts import (
    LIVE_TWEETS,
    deduplicate_source_posts,
    normalize_payloads,
)
from marketpanel.operators.scoring import lexicon_scores
from marketpanel.operators.sentiment import assign_to_bars
from marketpanel.operators.tweets import is_english_original
from marketpanel.plans.intake import quarantine_candles, quarantine_posts
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import STUDY_MARKET, Market
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    CANDLE_PAGES,
    PANEL_KEY,
    TWEETS_API,
    Schema,
)
from marketpanel.sources.store import Store
from marketpanel.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, start_stream
from marketpanel.streaming.state import FirstArrivalDeduplicator
from marketpanel.streaming.tables import COUNTED_TWEETS, LIVE_PANEL


def follow_panel(
    store: Store,
    landing: DataFolder,
    lexicon: DataFrame,
    pace: Pace = AVAILABLE_NOW,
    market: Market = STUDY_MARKET,
) -> StreamingQuery:
    """Update the live panel from candles and tweets, accepting out-of-order and arbitrarily late data.

    Tweets are deduplicated, keeping the payload with the lowest `seq`. If that payload arrives
    after a duplicate, the duplicate's contribution is retracted from its bar.
    """
    panel_table = store.table(LIVE_PANEL)
    counted_table = store.table(COUNTED_TWEETS)
    trigger_config = pace.share(1, of=2)
    deduplicator = FirstArrivalDeduplicator(
        counted_table, ["seq"], "panel", trigger_config
    )

    def update_panel(batch: MicroBatch, pages_df: DataFrame) -> None:
        if batch.is_in(counted_table):
            return
        tweets_df = _score_tweets(batch.rows[TWEETS_API], lexicon, market.bar_seconds)
        added_df, retracted_df = deduplicator.contest(
            batch, tweets_df, "asset", "compound"
        )
        # Write the panel first: until the tweets are committed, a retried batch yields the same changes.
        if not batch.is_in(panel_table):
            closes_df = accepted_candles(pages_df).select(
                *PANEL_KEY, "close", *ARRIVAL_ORDER
            )
            changes_df = checkpoint(
                _aggregate_bar_totals(
                    [
                        closes_df,
                        _sentiment_deltas(added_df, 1),
                        _sentiment_deltas(retracted_df, -1),
                    ]
                )
            )
            existing_df = filter_by_keys(
                panel_table.read_beside(changes_df), changes_df, PANEL_KEY
            )
            panel_table.append(
                _to_panel_rows(_aggregate_bar_totals([existing_df, changes_df])),
                changes_df,
                batch.progress,
            )
        deduplicator.store(batch, added_df, retracted_df)

    def build_state_stream(sources: Mapping[Schema, DataFrame]) -> DataFrame:
        tweets_df = normalize_payloads(
            {LIVE_TWEETS: _filter_valid_tweets(sources[TWEETS_API])}
        )
        return deduplicator.memory(assign_to_bars(tweets_df, market.bar_seconds))

    def process_batch(batch: MicroBatch) -> None:
        pages_df = filter_by_market(batch.rows[CANDLE_PAGES], market)
        run_concurrently(
            store.spark,
            lambda: update_panel(batch, pages_df),
            lambda: quarantine_candles(store, pages_df),
            lambda: quarantine_posts(store, {LIVE_TWEETS: batch.rows[TWEETS_API]}),
        )

    return start_stream(
        store,
        landing,
        "panel",
        [CANDLE_PAGES, TWEETS_API],
        process_batch,
        trigger_config,
        build_state_stream,
    )


def _filter_valid_tweets(payloads_df: DataFrame) -> DataFrame:
    return payloads_df.filter(is_english_original() & long_enough("tweet_text"))


def _score_tweets(
    payloads_df: DataFrame, lexicon: DataFrame, bar_seconds: int
) -> DataFrame:
    posts_df = assign_to_bars(
        deduplicate_source_posts(LIVE_TWEETS, _filter_valid_tweets(payloads_df)),
        bar_seconds,
    )
    texts_df = posts_df.select(*POST_LOOKUP_KEY, *PANEL_KEY, "seq", "text_body")
    return lexicon_scores(texts_df, lexicon).select(*COUNTED_TWEETS.columns)


def _sentiment_deltas(tweets_df: DataFrame, sign: int) -> DataFrame:
    return tweets_df.select(
        *PANEL_KEY,
        F.lit(sign).alias("post_count"),
        (sign * F.col("compound")).alias("score_sum"),
    )


def _aggregate_bar_totals(dfs: list[DataFrame]) -> DataFrame:
    """Return each bar's latest close by arrival order, total post count and score sum."""
    return (
        stack(dfs)
        .groupBy(*PANEL_KEY)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "close")).alias("candle"),
            F.sum("post_count").alias("post_count"),
            F.sum("score_sum").alias("score_sum"),
        )
        .select(*PANEL_KEY, "candle.*", "post_count", "score_sum")
    )


def _to_panel_rows(totals_df: DataFrame) -> DataFrame:
    has_posts = F.col("post_count") > 0
    return totals_df.filter(has_posts | F.col("close").isNotNull()).withColumns(
        {
            "post_count": F.when(has_posts, F.col("post_count")),
            "score_sum": F.when(has_posts, F.col("score_sum")),
            "sentiment_mean": F.try_divide("score_sum", "post_count"),
            "sentiment_quality": sentiment_quality(F.col("post_count")),
        }
    )
