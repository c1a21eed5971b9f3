"""Jobs that load landed posts. Each returns the posts it inserted; stored posts are immutable."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators import reddit, tweets
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import last_per_key
from marketpanel.operators.posts import (
    ARCHIVE_TWEETS,
    COMMENTS,
    LIVE_TWEETS,
    POST_SOURCES,
    SUBMISSIONS,
    PostSource,
    deduplicate_source_posts,
    deduplicate_across_sources,
)
from marketpanel.plans.intake import filter_by_values, quarantine_posts, read_payloads
from marketpanel.plans.post_table import insert_posts
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import (
    ARCHIVE_DAYS,
    DAY,
    GENERAL_SUBREDDITS,
    HOUR,
    MIN_LIKES,
    RECENT_HOURS,
    Asset,
)
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.store import Store


@dataclass(frozen=True)
class TweetSearch:
    """Tweet search options. `source` is 'archive' or 'live'; the default depends on the run.

    The archive search covers the UTC days from `since` (inclusive) to `until` (exclusive). The live
    search covers the last `hours` hours.
    """

    source: str | None = None
    since: int | None = None
    until: int | None = None
    min_likes: int = MIN_LIKES
    hours: int = RECENT_HOURS


@dataclass(frozen=True)
class Feeds:
    """Result limits for subreddit feeds and keyword searches. None means unlimited.

    `general` lists the general subreddits and defaults to all those not associated with an asset.
    """

    asset_limit: int | None = None
    general_limit: int | None = None
    archive_limit: int | None = None
    live_limit: int | None = None
    general: Sequence[str] | None = None

    def depth(self, assets: Sequence[Asset]) -> Column:
        """Return the limit for a submission's subreddit, or 0 if the subreddit is excluded."""
        is_asset_subreddit = F.col("subreddit").isin(
            [name for asset in assets for name in asset.subreddits]
        )
        is_general = (
            ~is_asset_subreddit
            if self.general is None
            else F.col("subreddit").isin(list(self.general))
        )
        return (
            F.when(is_general, self.general_limit)
            .when(is_asset_subreddit, self.asset_limit)
            .otherwise(0)
        )

    def heads(
        self, submissions: DataFrame, assets: Sequence[Asset], as_of: int, feed: str
    ) -> DataFrame:
        """Return the `id` of each submission ranked within its subreddit's limit, if one is set."""
        max_limit = max(self.asset_limit or 0, self.general_limit or 0)
        ranked = reddit.feeds(submissions, as_of, [feed], max_limit)
        return ranked.filter(F.col("feed_rank") <= self.depth(assets)).select("id")


# The result limits of a single request to each API, and a preset that makes only those requests.
SINGLE_REQUEST_LIMITS = Feeds(
    reddit.FEED_LIMIT, 200, tweets.BACKFILL_TWEETS, tweets.LIVE_RESULTS
)
TOP_RESULTS_LIMITS = replace(SINGLE_REQUEST_LIMITS, general=GENERAL_SUBREDDITS)


def load_submissions(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    as_of: int,
    feed: str | None = None,
    limit: int = reddit.FEED_LIMIT,
    subreddits: Sequence[str] | None = None,
) -> DataFrame:
    """Load landed submissions, optionally only the top `limit` of each subreddit's `feed`."""
    payloads = filter_by_values(
        read_payloads(store, landing, SUBMISSIONS.shape), "subreddit", subreddits
    )
    selected = payloads
    if feed is not None:
        top_ids = reddit.feeds(payloads, as_of, [feed], limit).select("id")
        selected = join_lookup(payloads, top_ids, ["id"], "left_semi")
    return _load_source(store, SUBMISSIONS, payloads, selected, as_of, assets)


def load_feeds(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    as_of: int,
    feed: str,
    limits: Feeds,
) -> DataFrame:
    """Load the latest version of each submission within its subreddit's limit for `feed`."""
    payloads = read_payloads(store, landing, SUBMISSIONS.shape)
    top_ids = limits.heads(payloads, assets, as_of, feed).withColumn(
        "is_head", F.lit(True)
    )
    flagged = _deduplicate_payloads(payloads).join(top_ids, "id", "left")
    selected = flagged.filter(F.col("is_head") | limits.depth(assets).isNull())
    return _load_source(store, SUBMISSIONS, payloads, selected, as_of, assets)


def load_comments(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    as_of: int,
    hot_threads_only: bool = False,
) -> DataFrame:
    """Load landed top-level comments, optionally only the first ones in the top hot threads."""
    payloads = read_payloads(store, landing, COMMENTS.shape)
    selected = payloads.filter(F.col("reply_depth") == 0)
    if hot_threads_only:
        top_comments = reddit.top_comments(landing.read(SUBMISSIONS.shape), payloads)
        selected = join_lookup(
            selected, top_comments.selectExpr("comment_id AS id"), ["id"], "left_semi"
        )
    return _load_source(store, COMMENTS, payloads, selected, as_of, assets)


def load_archive_tweets(
    store: Store,
    landing: DataFolder,
    as_of: int,
    lookback_days: int = ARCHIVE_DAYS,
    min_likes: int = MIN_LIKES,
    symbols: Sequence[str] | None = None,
    search_for: Sequence[Asset] | None = None,
    limit: int | None = tweets.BACKFILL_TWEETS,
    as_last_seen: bool = False,
    since: int | None = None,
    until: int | None = None,
) -> DataFrame:
    """Load original English tweets with at least `min_likes` likes for a range of full UTC days.

    The range runs from the day of `since` (inclusive) to the day of `until` (exclusive). `until`
    defaults to `as_of`, and `since` to `lookback_days` before `until`. The first version of each
    tweet is stored, or the latest if `as_last_seen` is set.

    Tweets are assigned to the asset they were collected for. With `search_for`, they are matched
    by keyword instead, and only the latest `limit` matches for each of those assets are kept.
    """
    payloads = filter_by_values(
        read_payloads(store, landing, ARCHIVE_TWEETS.shape), "query_asset", symbols
    )
    until = as_of if until is None else until
    since = until - lookback_days * DAY if since is None else since
    candidates = _deduplicate_payloads(payloads) if as_last_seen else payloads
    selected = candidates.filter(
        tweets.in_archive_search(since, until) & tweets.has_min_likes(min_likes)
    )
    if search_for is not None:
        matches = tweets.search_archive(
            payloads, search_for, since, until, limit, min_likes
        )
        selected = tweets.get_matched_payloads(selected, matches, search_for)
    return _load_source(store, ARCHIVE_TWEETS, payloads, selected, as_of)


def load_live_tweets(
    store: Store,
    landing: DataFolder,
    as_of: int,
    hours: int = RECENT_HOURS,
    symbols: Sequence[str] | None = None,
    search_for: Sequence[Asset] | None = None,
    limit: int | None = tweets.LIVE_RESULTS,
    as_last_seen: bool = False,
) -> DataFrame:
    """Load original English tweets from the last `hours` hours, regardless of length or likes.

    `search_for`, `limit` and `as_last_seen` behave as in `load_archive_tweets`.
    """
    payloads = filter_by_values(
        read_payloads(store, landing, LIVE_TWEETS.shape), "query_asset", symbols
    )
    since = as_of - hours * HOUR
    selected = (_deduplicate_payloads(payloads) if as_last_seen else payloads).filter(
        tweets.in_live_search(since)
    )
    if search_for is not None:
        matches = tweets.search_live(payloads, search_for, since, limit)
        selected = tweets.get_matched_payloads(selected, matches, search_for)
    return _load_source(store, LIVE_TWEETS, payloads, selected, as_of)


def load_all_posts(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    sources: Sequence[PostSource] = POST_SOURCES,
) -> DataFrame:
    """Load all valid posts from `sources`, each with the content and time of its first fetch."""
    payloads_by_source = {
        source: read_payloads(store, landing, source.shape) for source in sources
    }
    return _store(
        store,
        deduplicate_across_sources(payloads_by_source, assets),
        payloads_by_source,
    )


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    return last_per_key(payloads.filter(F.col("id").isNotNull()), ["id"], ["seq"])


def _load_source(
    store: Store,
    source: PostSource,
    payloads: DataFrame,
    selected: DataFrame,
    as_of: int,
    assets: Sequence[Asset] = (),
) -> DataFrame:
    posts = deduplicate_source_posts(source, selected, assets).withColumn(
        "ingested_at", epoch(as_of)
    )
    return _store(store, posts, {source: payloads})


def _store(
    store: Store, posts: DataFrame, payloads_by_source: Mapping[PostSource, DataFrame]
) -> DataFrame:
    inserted, _ = run_concurrently(
        store.spark,
        lambda: insert_posts(
            store, posts if store.posts.is_blank() else checkpoint(posts)
        ),
        lambda: quarantine_posts(store, payloads_by_source),
    )
    return inserted
