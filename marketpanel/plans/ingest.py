"""End-to-end ingestion: prices, Reddit, Twitter, quality checks and coverage."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.assets import select_assets, collect_tracked_assets
from marketpanel.operators.coverage import count_rows_per_asset
from marketpanel.plans import coverage, posts, prices, quality, setup
from marketpanel.plans.ledger import NewFiles, consuming
from marketpanel.plans.posts import Feeds, TweetSearch
from marketpanel.session import run_concurrently
from marketpanel.settings import (
    ARCHIVE_DAYS,
    DAY,
    DEFAULT_ASSETS,
    HOUR,
    STUDY_MARKET,
    Asset,
    Market,
)
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import ASSET_UNIVERSE, TWEETS_API, TWEETS_ARCHIVE
from marketpanel.sources.store import Store

log = logging.getLogger(__name__)

MODES = ("backfill", "incremental")
SOURCES = ("prices", "reddit", "twitter")

# Defaults per mode: Reddit feed, archive lookback in days, and tweet sources in priority order.
MODE_FEEDS = {"backfill": "top_day", "incremental": "hot"}
MODE_ARCHIVE_DAYS = {"backfill": ARCHIVE_DAYS, "incremental": 1}
MODE_TWEET_SOURCES = {
    "backfill": ("archive", "live"),
    "incremental": ("live", "archive"),
}
TWEET_SOURCES = {"archive": TWEETS_ARCHIVE, "live": TWEETS_API}


class SourcesFailed(RuntimeError):
    """An ingestion run finished, but one or more sources failed to load."""


@dataclass(frozen=True)
class IngestReport:
    """Run metrics, resulting store coverage, and the exception for each failed source.

    `coverage` summarizes the store per asset. `activity` has each asset's bars loaded, posts added
    and findings in this run, along with its total bars and log rows after the run.
    """

    coverage: DataFrame
    activity: DataFrame
    bars_loaded: int
    findings: int
    log_rows: int
    failures: dict[str, Exception]

    def complete(self) -> IngestReport:
        """Return this report, or raise `SourcesFailed` if any source failed."""
        if self.failures:
            names = ", ".join(sorted(self.failures))
            cause = next(iter(self.failures.values()))
            raise SourcesFailed(f"these sources did not load: {names}") from cause
        return self


def load_asset_universe(landing: DataFolder) -> list[Asset]:
    """Load assets from the landing folder's universe table, or the defaults if it is missing."""
    if landing.holds(ASSET_UNIVERSE):
        return collect_tracked_assets(landing.read(ASSET_UNIVERSE))
    return list(DEFAULT_ASSETS)


def ingest(
    store: Store,
    landing: DataFolder,
    mode: str,
    as_of: int,
    symbols: Sequence[str] | None = None,
    skip: Collection[str] = (),
    feeds: Feeds | None = None,
    market: Market = STUDY_MARKET,
    check_since: int | None = None,
    search: TweetSearch = TweetSearch(),
    check_new: bool = False,
) -> IngestReport:
    """Load landed data, run quality checks on the bars and summarize the store.

    'backfill' loads a year of prices and a month of archived tweets. 'incremental' resumes each
    price series and adds the last few hours of live tweets. Either mode falls back to the other
    tweet source if only that one has landed, and `search` can override both source and range. With
    `feeds`, posts are selected through community feeds and keyword search. `symbols` limits the run
    to those assets, and `skip` lists sources to exclude. The checks cover all bars, those new since
    `check_since`, or with `check_new` those written since the last check.

    An incremental run reads only the files that earlier runs have not consumed, except that feeds
    and searches rank all landed posts. The summary is built from pre-aggregated totals.

    Sources load concurrently, and a failure in one does not stop the others. Every write is atomic
    and idempotent by key, so rerunning after an interruption neither loses nor duplicates data.
    """
    if mode not in MODES:
        raise ValueError(f"mode {mode!r} is not one of {list(MODES)}")
    if unknown := sorted(set(skip) - set(SOURCES)):
        raise ValueError(f"cannot skip {unknown}; the sources are {list(SOURCES)}")
    if search.source not in (None, *TWEET_SOURCES):
        raise ValueError(
            f"tweet source {search.source!r} is not one of {list(TWEET_SOURCES)}"
        )
    # Configuration errors are not source failures, so fail fast before loading anything.
    assets = select_assets(load_asset_universe(landing), symbols)
    setup.validate_panel_market(store, market)
    setup.create_tables(store)

    failures: dict[str, Exception] = {}
    empty_df = store.spark.range(0).selectExpr("'' AS asset")

    def try_load(
        source: str, step: Callable[..., DataFrame], *args: object
    ) -> DataFrame:
        try:
            return empty_df if source in skip else step(store, *args)
        except Exception as exc:
            log.exception("%s did not load; the other sources continue", source)
            failures[source] = exc
            return empty_df

    def run_quality_checks() -> tuple[DataFrame, int, int]:
        if check_new:
            findings = quality.log_new_findings(store, as_of, market)
        else:
            findings = quality.log_bar_findings(store, as_of, market, check_since)
        log_total = coverage.totals_of(store.quality_log).agg(F.sum("row_count"))
        finding_count, (log_rows,) = run_concurrently(
            store.spark, findings.count, log_total.first
        )
        log.info(
            "logged %d data-quality findings; the log holds %d",
            finding_count,
            log_rows or 0,
        )
        return findings, finding_count, log_rows or 0

    def update_prices() -> tuple[DataFrame, int, DataFrame, int, int]:
        tasks = [partial(try_load, "prices", prices.sync_panel, as_of, symbols, market)]
        if mode == "backfill":
            files, consume = prices.prepare_backfill_files(
                store, landing, as_of, symbols, market
            )
            loaded = try_load(
                "prices", prices.backfill_bars, files, as_of, symbols, market
            )
            tasks += [] if loaded is empty_df else [consume]
        else:
            loaded = try_load(
                "prices", prices.resume_bars, landing, as_of, symbols, market
            )
        count, results, *_ = run_concurrently(
            store.spark, loaded.count, run_quality_checks, *tasks
        )
        log.info("loaded %d bars", count)
        return loaded, count, *results

    (loaded, bars_loaded, findings, finding_count, log_rows), reddit, twitter = (
        run_concurrently(
            store.spark,
            update_prices,
            lambda: try_load(
                "reddit", _load_reddit, landing, mode, as_of, assets, feeds
            ),
            lambda: try_load(
                "twitter",
                _load_tweets,
                landing,
                mode,
                as_of,
                assets,
                symbols,
                feeds,
                search,
            ),
        )
    )
    summary, _ = run_concurrently(
        store.spark,
        lambda: coverage.asset_summary(store, market),
        lambda: setup.register_views(store),
    )
    bars, logs = map(coverage.totals_of, (store.bars, store.quality_log))
    loads = {"bars_loaded": loaded, "reddit_added": reddit, "twitter_added": twitter}
    activity = count_rows_per_asset(
        {**loads, "findings": findings, "bars": bars, "log_rows": logs}
    )
    return IngestReport(
        summary, activity, bars_loaded, finding_count, log_rows, failures
    )


def _load_reddit(
    store: Store,
    landing: DataFolder,
    mode: str,
    as_of: int,
    assets: Sequence[Asset],
    feeds: Feeds | None,
) -> DataFrame:
    if feeds is not None:
        return posts.load_feeds(store, landing, assets, as_of, MODE_FEEDS[mode], feeds)
    with consuming(store, landing, "submissions", again=mode == "backfill") as files:
        return posts.load_submissions(store, files, assets, as_of)


def _load_tweets(
    store: Store,
    landing: DataFolder,
    mode: str,
    as_of: int,
    assets: Sequence[Asset],
    symbols: Sequence[str] | None,
    feeds: Feeds | None,
    search: TweetSearch,
) -> DataFrame:
    preferred = MODE_TWEET_SOURCES[mode]
    available = (name for name in preferred if landing.holds(TWEET_SOURCES[name]))
    is_live = (search.source or next(available, preferred[0])) == "live"
    if is_live:
        job = "live tweets"
        since = as_of - search.hours * HOUR
        load = partial(posts.load_live_tweets, as_of=as_of, hours=search.hours)
    else:
        until = as_of if search.until is None else search.until
        since = (
            until - MODE_ARCHIVE_DAYS[mode] * DAY
            if search.since is None
            else search.since
        )
        job = f"archived tweets with {search.min_likes} likes"
        bounds = {"since": since, "until": until}
        load = partial(
            posts.load_archive_tweets, as_of=as_of, min_likes=search.min_likes, **bounds
        )
    if feeds is not None:
        limit = feeds.live_limit if is_live else feeds.archive_limit
        return load(store, landing, search_for=assets, limit=limit, as_last_seen=True)

    scope = "all" if symbols is None else sorted(symbols)
    files = NewFiles(
        store, landing, f"{job} for {scope}", since, again=mode == "backfill"
    )
    added = load(store, files, symbols=symbols)
    deferred = None
    if not is_live:
        # The archive loads whole days, so leave files with newer tweets for a later run.
        tweets = files.deliveries(TWEETS_ARCHIVE, traced=True)
        deferred = tweets.filter(F.unix_seconds("created_at") >= until - until % DAY)
    files.consume(still_needed=deferred)
    return added
