"""The command line: one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import reddit
from marketpanel.operators.assets import select_assets
from marketpanel.plans import (
    arrivals,
    coverage,
    ingest,
    intake,
    learning,
    lookup,
    panel,
    posts,
    price_retry,
    quality,
    scoring,
    setup,
)
from marketpanel.plans import prices as price_jobs
from marketpanel.plans import sentiment as sentiment_jobs
from marketpanel.plans.compare import compare_stores
from marketpanel.plans.key_index import KeyIndex
from marketpanel.plans.scoring_queue import list_queues
from marketpanel.queries.catalog import QUERIES
from marketpanel.session import build_session
from marketpanel.settings import (
    ARCHIVE_DAYS,
    BACKFILL_DAYS,
    FOLDER_ROWS,
    MIN_LIKES,
    PARTITION_DAYS,
    RECENT_HOURS,
    SCORING_MODEL,
    STUDY_MARKET,
    Market,
)
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    CONSUMED_FILES,
    FAILED_ASSETS,
    SCORES_BY_POST_TIME,
    LEXICON,
    QUARANTINE_TABLES,
    SENTIMENT_VINTAGES,
    STORE_TABLES,
)
from marketpanel.sources.store import Store
from marketpanel.streaming.panel import follow_panel
from marketpanel.streaming.posts import follow_posts, follow_volume
from marketpanel.streaming.prices import follow_board, follow_candles, follow_gaps
from marketpanel.streaming.runner import Pace
from marketpanel.streaming.scored_bars import follow_scored_bars, follow_sentiment
from marketpanel.streaming.sentiment import follow_scores
from marketpanel.streaming.tables import STREAM_TABLES, WATCHED_CLOSES

Command = Callable[[SparkSession, Namespace], DataFrame | None]

STREAMS = (
    "candles",
    "board",
    "gaps",
    "posts",
    "volume",
    "sentiment",
    "bars",
    "scores",
    "panel",
)


class NothingScored(RuntimeError):
    """A scoring run failed on every post, which points at the model rather than the posts."""


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("marketpanel").setLevel(logging.INFO)
    try:
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (ingest.SourcesFailed, NothingScored) as failure:
        logging.getLogger(__name__).error("%s", failure)
        return 1
    if result is not None:
        _output_result(result, options)
    return 0


def _init(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the store's tables, and load any exported ones."""
    store, history = _store(spark, options), {}
    if options.history:
        exports = DataFolder(spark, options.history)
        history = {
            t: spark.read.parquet(exports.path(t))
            for t in STORE_TABLES
            if exports.holds(t)
        }
    setup.initialize(store, history, _market_from_options(options), options.name)
    return setup.describe(store)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Load prices, Reddit and Twitter, check the bars and report coverage."""
    report = ingest.ingest(
        _store(spark, options),
        DataFolder(spark, options.landing),
        options.mode,
        options.as_of,
        options.assets,
        options.skip,
        options.feeds,
        _market_from_options(options),
        options.check_since,
        posts.TweetSearch(
            options.tweets,
            options.since_day,
            options.until_day,
            options.min_likes,
            options.hours,
        ),
        options.check_new,
    )
    _output_result(report.coverage.orderBy("asset"), options)
    report.complete()


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take in all payloads of the newly landed files, check the new bars and report coverage."""
    job = (_store(spark, options), DataFolder(spark, options.landing), options.as_of)
    return arrivals.load_new_files(*job, _market_from_options(options)).orderBy(
        "section", "asset", "platform"
    )


def _prices(spark: SparkSession, options: Namespace) -> DataFrame | None:
    """Load landed candles and update the panel's prices."""
    job = (_store(spark, options), DataFolder(spark, options.landing), options.as_of)
    scope = {"symbols": options.assets, "market": _market_from_options(options)}
    if options.mode == "corrections":
        return price_jobs.apply_corrections(*job, **scope)
    if options.mode in ("strict", "retry"):
        load = (
            price_retry.load_assets
            if options.mode == "strict"
            else price_retry.retry_failed
        )
        return load(*job, lookback_days=options.lookback_days, **scope)
    if options.mode == "backfill":
        load = price_jobs.backfill_bars if options.bars_only else price_jobs.backfill
        load(*job, lookback_days=options.lookback_days, **scope)
    else:
        (price_jobs.resume_bars if options.bars_only else price_jobs.resume)(
            *job, **scope
        )
    return None


def _posts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load one source of posts, or all four."""
    store = _store(spark, options)
    landing = DataFolder(spark, options.landing)
    assets = select_assets(ingest.load_asset_universe(landing), options.assets)
    as_of = options.as_of
    if options.source == "submissions":
        feed = (options.feed, options.limit, options.communities)
        added = posts.load_submissions(store, landing, assets, as_of, *feed)
    elif options.source == "comments":
        added = posts.load_comments(
            store, landing, assets, as_of, options.hot_threads_only
        )
    elif options.source == "archive":
        days = {"since": options.since_day, "until": options.until_day}
        choice = (options.lookback_days, options.min_likes, options.assets)
        added = posts.load_archive_tweets(store, landing, as_of, *choice, **days)
    elif options.source == "live":
        added = posts.load_live_tweets(
            store, landing, as_of, options.hours, options.assets
        )
    else:
        added = posts.load_all_posts(store, landing, assets)
    return added.groupBy("asset", "platform").count().orderBy("asset", "platform")


def _score(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score the stored posts and record the run."""
    store = _store(spark, options)
    scorer = _build_scorer(spark, options)
    scoring.score_posts(
        store,
        scorer,
        options.run_id,
        options.as_of,
        options.backlog_only,
        options.commits,
    )
    return _require_successful_run(store, options.run_id)


def _update(spark: SparkSession, options: Namespace) -> DataFrame:
    """Take in landed candles and posts, score the new posts, and update all derived tables."""
    store = _store(spark, options)
    landing = DataFolder(spark, options.landing)
    run = (_build_scorer(spark, options), options.run_id, options.as_of)
    panel.update(
        store,
        landing,
        ingest.load_asset_universe(landing),
        *run,
        _market_from_options(options),
    )
    return _require_successful_run(store, options.run_id)


def _sentiment(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild or repair the sentiment bars, or write and read their past versions."""
    store = _store(spark, options)
    bar_seconds = _market_from_options(options).bar_seconds
    if options.vintages:
        return sentiment_jobs.build_vintages(store, options.model, bar_seconds)
    if options.known_at is not None:
        return sentiment_jobs.read_bars_as_of(store, options.known_at, options.model)
    if options.built_at is None:
        return sentiment_jobs.build_bars(store, options.as_of, bar_seconds=bar_seconds)
    return sentiment_jobs.refresh_bars(
        store, options.built_at, options.as_of, options.model, bar_seconds
    )


def _panel(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the research panel, or update its prices, sentiment or returns."""
    store = _store(spark, options)
    as_of = options.as_of
    market = _market_from_options(options)
    if options.part == "all":
        panel.rebuild(store, as_of, options.model, market, options.replace)
    elif options.part == "prices":
        price_jobs.sync_panel(store, as_of, market=market)
    elif options.part == "sentiment":
        panel.merge_sentiment(store, as_of, options.model, market, options.since)
    else:
        panel.fill_returns(store, as_of, market, options.since)
    return coverage.panel_coverage(store).orderBy("asset")


def _check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the bar checks and the outlier checks, and summarize the quality log."""
    store = _store(spark, options)
    quality.check_bars(store, options.as_of, _market_from_options(options))
    quality.check_outliers(store, options.as_of)
    return (
        store.quality_log.read()
        .groupBy("check_name", "severity")
        .count()
        .orderBy("check_name")
    )


def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train, save and test the text classifier or the direction model."""
    train = (
        learning.train_classifier
        if options.kind == "text"
        else learning.train_direction_model
    )
    return train(_store(spark, options)).predictions


def _report(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report the store's coverage, latest bars, failed assets, or the size of its quarantine."""
    store = _store(spark, options)
    if options.rejects:
        return intake.count_rejects(store).orderBy("source_table", "reject_reason")
    if options.latest:
        return coverage.latest_bars(store).orderBy("asset")
    if options.failed:
        return price_retry.failed_assets(store, _market_from_options(options)).orderBy(
            "asset"
        )
    return coverage.report(store, _market_from_options(options)).orderBy(
        "section", "asset", "platform"
    )


def _lookup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read stored rows by post key, or by ranges of time per asset or platform."""
    store = _store(spark, options)
    requests = spark.read.parquet(options.requests)
    if options.by == "key":
        return lookup.read_posts_by_key(store, requests)
    return lookup.read_rows_in_ranges(
        getattr(store, options.table), requests, options.by
    )


def _compare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile the tables and views of two stores, changing neither."""
    found = compare_stores(_store(spark, options), Store(spark, options.other))
    return found.orderBy("object_name", "asset")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    store = _store(spark, options)
    landing = DataFolder(spark, options.landing)
    market = _market_from_options(options)
    start = {
        "candles": partial(follow_candles, market=market),
        "board": follow_board,
        "gaps": partial(follow_gaps, market=market),
        "posts": follow_posts,
        "volume": follow_volume,
        "sentiment": partial(follow_sentiment, model=options.model),
        "bars": partial(follow_scored_bars, bar_seconds=market.bar_seconds),
        "scores": follow_scores,
        "panel": partial(follow_panel, market=market),
    }[options.job]
    if options.job == "posts":
        start = partial(start, assets=ingest.load_asset_universe(landing))
    elif options.job == "panel":
        start = partial(start, lexicon=landing.read(LEXICON))
    elif options.job == "bars" and options.stored_only:
        landing = None
    pace = Pace(options.every, options.files_per_batch, options.bytes_per_batch)
    start(store, landing, pace=pace).awaitTermination()


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Merge small appends, and print the folders that the tables no longer use."""
    store = _store(spark, options)
    indexes = [KeyIndex(table) for table in (store.posts, store.scores)]
    for index in indexes:
        index.merge_runs()
    totals = (
        coverage.get_totals_spec(shape).shape
        for shape in (*coverage.TOTALS_SPECS, WATCHED_CLOSES)
    )
    derived = (
        SCORES_BY_POST_TIME,
        SENTIMENT_VINTAGES,
        CONSUMED_FILES,
        FAILED_ASSETS,
        *totals,
    )
    tables = list(
        map(store.table, (*STORE_TABLES, *QUARANTINE_TABLES, *STREAM_TABLES, *derived))
    )
    tables += [index.entries for index in indexes] + [
        queue.table for queue in list_queues(store)
    ]
    for table in tables:
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run Spark SQL over the store's tables and views."""
    setup.register_views(_store(spark, options))
    return spark.sql(options.statement)


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query over a data folder or a store, changing neither."""
    query = QUERIES[options.name]
    if "as_of" in inspect.signature(query).parameters:
        return query(spark, options.data, as_of=options.as_of)
    return query(spark, options.data)


def _store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.store, options.partition_days, options.folder_rows)


def _market_from_options(options: Namespace) -> Market:
    return Market(options.exchange, options.interval)


def _build_scorer(spark: SparkSession, options: Namespace) -> scoring.Scorer:
    if options.onnx:
        return scoring.pretrained_scorer(options.onnx, options.model or SCORING_MODEL)
    if options.loader:
        return scoring.model_scorer(
            options.model or options.loader, resolve_name(options.loader)
        )
    lexicon = DataFolder(spark, options.lexicon).read(LEXICON)
    return scoring.lexicon_scorer(lexicon, options.model or "lexicon")


def _require_successful_run(store: Store, run_id: str) -> DataFrame:
    """A run's row in the run log, unless the run failed on every post."""
    runs = store.runs.read()
    logged = runs.filter(runs.run_id == run_id)
    if (run := logged.first()).errors and not run.posts_scored:
        raise NothingScored(f"run {run_id!r} failed on all its {run.errors} posts")
    return logged


def _utc_day(text: str) -> int:
    return int(
        datetime.strptime(text, "%Y-%m-%d").replace(tzinfo=timezone.utc).timestamp()
    )


def _output_result(result: DataFrame, options: Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketpanel")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, landing: bool = False, store: bool = True) -> Callable:
        sub = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        sub.set_defaults(command=command)
        if landing:
            sub.add_argument(
                "--landing", required=True, help="folder of landed payloads"
            )
        if store:
            sub.add_argument("--store", required=True, help="root folder of the store")
            sub.add_argument(
                "--partition-days",
                type=int,
                default=PARTITION_DAYS,
                help="span in new tables",
            )
            sub.add_argument(
                "--folder-rows",
                type=int,
                default=FOLDER_ROWS,
                help="of small partitions together",
            )
            sub.add_argument("--exchange", default=STUDY_MARKET.exchange)
            sub.add_argument("--interval", default=STUDY_MARKET.interval)
        sub.add_argument(
            "--as-of", type=int, default=int(time.time()), help="the run's time"
        )
        sub.add_argument("--rows", type=int, default=100, help="result rows to print")
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        return sub.add_argument

    def tweet_options(option: Callable) -> None:
        option(
            "--since-day",
            type=_utc_day,
            help="archive: the first UTC day, as YYYY-MM-DD",
        )
        option("--until-day", type=_utc_day, help="archive: the day after the last")
        option(
            "--min-likes", type=int, default=MIN_LIKES, help="archive: the fewest likes"
        )
        option("--hours", type=int, default=RECENT_HOURS, help="live: how far back")

    def scorer_options(option: Callable) -> None:
        option("--run-id", required=True, help="give the same id again to resume a run")
        option("--lexicon", default=".", help="folder with sentiment_lexicon.parquet")
        option(
            "--onnx",
            help="folder with an exported language model, used instead of the lexicon",
        )
        option(
            "--loader", help="module:function that returns a text model, used likewise"
        )
        option("--model", help="model name for the run log")

    option = add(_init)
    option("--history", help="folder with a <table>.parquet for each table to load")
    option(
        "--name",
        help="what the store's names in SQL start with, so that several can be open",
    )

    option = add(_ingest, landing=True)
    option("--mode", choices=ingest.MODES, default="backfill")
    option("--assets", nargs="+", help="only these symbols, highest priority first")
    option("--skip", nargs="+", choices=ingest.SOURCES, default=[])
    through = partial(option, dest="feeds", action="store_const")
    through(
        "--by-search", const=posts.Feeds(), help="posts as last seen, tweets by keyword"
    )
    through(
        "--heads-only",
        const=posts.TOP_RESULTS_LIMITS,
        help="only the head of each feed and search",
    )
    option(
        "--check-since",
        type=int,
        help="check only the bars that are new since this time",
    )
    option(
        "--check-new",
        action="store_true",
        help="check only what was written since last time",
    )
    option(
        "--tweets", choices=ingest.TWEET_SOURCES, help="by default as suits the mode"
    )
    tweet_options(option)

    add(_load, landing=True)

    option = add(_prices, landing=True)
    option(
        "--mode",
        choices=[*ingest.MODES, "corrections", "strict", "retry"],
        default="backfill",
        help="strict backfills all assets, failing those with a bad candle; retry loads those",
    )
    option("--assets", nargs="+", help="only these symbols")
    option("--lookback-days", type=int, default=BACKFILL_DAYS)
    option(
        "--bars-only",
        action="store_true",
        help="leave the panel, as for a second market",
    )

    option = add(_posts, landing=True)
    option("source", choices=["submissions", "comments", "archive", "live", "all"])
    option("--assets", nargs="+", help="only these symbols, highest priority first")
    option(
        "--feed", choices=reddit.FEEDS, help="submissions: only the head of this feed"
    )
    option(
        "--limit",
        type=int,
        default=reddit.FEED_LIMIT,
        help="submissions: size of that head",
    )
    option("--communities", nargs="+", help="submissions: only these communities")
    option(
        "--hot-threads-only",
        action="store_true",
        help="comments: only the top of hot threads",
    )
    option(
        "--lookback-days", type=int, default=ARCHIVE_DAYS, help="archive: how many days"
    )
    tweet_options(option)

    scorer_options(add(_update, landing=True))
    scorer_options(option := add(_score))
    option(
        "--backlog-only",
        action="store_true",
        help="skip posts that the model has scored",
    )
    option("--commits", type=int, default=1, help="store the scores in this many steps")

    option = add(_sentiment)
    option("--built-at", type=int, help="repair only: when the stored bars were built")
    option("--model", default=SCORING_MODEL, help="whose changes or versions to show")
    option(
        "--vintages",
        action="store_true",
        help="write every version that the bars have had",
    )
    option(
        "--known-at", type=int, help="read those versions as they stood at this time"
    )

    option = add(_panel)
    option("part", choices=["all", "prices", "sentiment", "returns"])
    option("--model", default=SCORING_MODEL)
    option(
        "--since", type=int, help="sentiment and returns: only bars from this time on"
    )
    option(
        "--replace",
        action="store_true",
        help="all: discard history that cannot be rebuilt",
    )

    add(_check)
    add(_train)("kind", choices=["text", "direction"])
    add(_compare)("other", help="root folder of the second store")

    option = add(_report)
    for subject in ("--rejects", "--latest", "--failed"):
        option(subject, action="store_true")

    option = add(_lookup)
    option(
        "requests",
        help="Parquet with platform and post_id, or with --by, first and last",
    )
    option("--by", choices=["key", "asset", "platform"], default="key")
    option(
        "--table",
        choices=["bars", "panel", "posts"],
        default="posts",
        help="for ranges",
    )

    option = add(_stream, landing=True)
    option("job", choices=STREAMS)
    option("--model", default=SCORING_MODEL, help="sentiment: whose scores")
    option("--every", help='time between batches, such as "1 minute"')
    option(
        "--stored-only",
        action="store_true",
        help="bars: follow just the store's own tables",
    )
    option("--files-per-batch", type=int)
    option("--bytes-per-batch", type=int, default=Pace.bytes_per_batch)

    add(_compact)
    add(_sql)("statement")

    option = add(_query, store=False)
    option("name", choices=sorted(QUERIES), metavar="name")
    option("--data", required=True, help="data folder or store")
    return parser
