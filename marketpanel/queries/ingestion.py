"""End-to-end jobs that create, load and report on the store."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.times import bar_start, epoch
from marketpanel.operators import assets, coverage, keyed, quality, tweets
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.posts import POST_SOURCES
from marketpanel.plans import lookup, panel, prices, setup
from marketpanel.plans.arrivals import load_new_files
from marketpanel.plans.compare import compare
from marketpanel.plans.coverage import BAR_COVERAGE, PANEL_COVERAGE, POST_COVERAGE
from marketpanel.plans.ingest import MODE_FEEDS, ingest
from marketpanel.plans.intake import read_payloads
from marketpanel.plans.posts import (
    SINGLE_REQUEST_LIMITS,
    Feeds,
    TweetSearch,
    load_live_tweets,
)
from marketpanel.queries.replay import Replay
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.session import checkpoint, scratch_folder, run_concurrently
from marketpanel.settings import ARCHIVE_DAYS, DAY, HOUR
from marketpanel.sources.folder import LandingAsOf
from marketpanel.sources.schemas import (
    ASSET_UNIVERSE,
    BARS,
    CANDLE_PAGES,
    PANEL,
    POST_SCORES,
    POSTS,
    REDDIT_SUBMISSIONS,
    SCORING_RUNS,
    TWEETS_API,
    TWEETS_ARCHIVE,
)
from marketpanel.sources.store import Store, Table

_VIEWS_PER_ASSET = """
    SELECT asset, last_ts, last_close, coalesce(clean_rows, 0) AS clean_rows,
           summary.* EXCEPT (asset)
    FROM (SELECT asset, ts_open AS last_ts, close AS last_close FROM v_latest_ohlcv)
    FULL JOIN (SELECT asset, count(*) AS clean_rows FROM v_clean_panel GROUP BY asset) USING (asset)
    FULL JOIN v_coverage_summary AS summary USING (asset)
"""


def store_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the exported history into it, and describe its tables and views."""
    store, snapshot = create_scratch_store(spark, data_dir)
    exported_tables = (BARS, POSTS, SCORING_RUNS, POST_SCORES, PANEL)
    setup.initialize(
        store, {t: spark.read.parquet(snapshot.export_of(t)) for t in exported_tables}
    )
    return setup.describe(store)


def ingest_backfill(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Backfill an empty store and return its coverage per asset."""
    store, snapshot = create_scratch_store(spark, data_dir)
    return ingest(store, snapshot, "backfill", as_of).complete().coverage


def ingest_incremental(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Incrementally update the stored bars, posts and panel, and return coverage per asset."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS, POSTS, PANEL)
    return ingest(store, snapshot, "incremental", as_of).complete().coverage


def ingest_schedule(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Replay three successive loads on one store, and report what each loaded and logged."""
    runs = [
        (
            as_of - 2 * DAY,
            "backfill",
            TweetSearch("archive", as_of - 182 * DAY, as_of - 16 * DAY),
        ),
        (
            as_of - 4 * HOUR,
            "incremental",
            TweetSearch("archive", as_of - 21 * DAY, as_of),
        ),
        (as_of, "backfill", TweetSearch("live")),
    ]
    (store, snapshot), reports = create_scratch_store(spark, data_dir), []
    for run_time, mode, search in runs:
        report = ingest(
            store, LandingAsOf(snapshot, run_time), mode, run_time, search=search
        ).complete()
        tagged_assets = store.posts.read().select("asset").dropna().distinct()
        per_asset = report.activity.join(tagged_assets, "asset", "full").fillna(0)
        reports.append(per_asset.select(epoch(run_time).alias("run_time"), "*"))
    return keyed.stack(reports)


def ingest_new_files(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Run four incremental loads of newly landed files, and report after each run.

    Payloads fetched over a day ago land first, then those from the last four hours, then the ones
    in between as late-arriving data. The last run finds no new files.
    """
    store, snapshot = create_scratch_store(spark, data_dir, BARS, POSTS)
    schemas = [CANDLE_PAGES, *(source.shape for source in POST_SOURCES)]
    is_old = F.col("fetched_at") < as_of - DAY
    is_recent = F.col("fetched_at") >= as_of - 4 * HOUR
    batches = [
        dict.fromkeys(schemas, predicate)
        for predicate in (is_old, is_recent, ~is_old & ~is_recent)
    ]
    batches[0][ASSET_UNIVERSE] = F.lit(True)
    landing, reports = Replay(snapshot), []
    for run, batch in enumerate([*batches, {}], start=1):
        landing.land(batch)
        report = load_new_files(store, landing, as_of)
        reports.append(report.select(F.lit(run).cast("bigint").alias("run"), "*"))
    return keyed.stack(reports)


def ingest_heads(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Ingest full feeds and searches, and report how much a single request to each would cover."""
    store, snapshot = create_scratch_store(spark, data_dir)
    full_coverage = (
        ingest(store, snapshot, "backfill", as_of, feeds=Feeds()).complete().coverage
    )
    tracked_assets = snapshot.assets()
    since = as_of - ARCHIVE_DAYS * DAY
    submissions = snapshot.read(REDDIT_SUBMISSIONS)
    archive = snapshot.read(TWEETS_ARCHIVE)
    top_coverage = coverage.top_results_coverage(
        store.posts.read(),
        SINGLE_REQUEST_LIMITS.heads(
            submissions, tracked_assets, as_of, MODE_FEEDS["backfill"]
        ),
        tweets.search_archive(
            archive, tracked_assets, since, as_of, SINGLE_REQUEST_LIMITS.archive_limit
        ),
    )
    count_columns = ("bars", "panel_rows", "dq_issues", "reddit_posts", "twitter_posts")
    coverage_columns = ("reddit_heads", "twitter_heads", "upvotes", "head_upvotes")
    return (
        full_coverage.join(top_coverage, "asset", "left")
        .select("asset", *count_columns, *coverage_columns)
        .fillna(0)
    )


def store_live_views(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Read the three SQL views after loading history, then candles, then sentiment."""
    # Temp views are session-scoped, so use a new session to avoid replacing the caller's.
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    session.conf.set(partitions_key, spark.conf.get(partitions_key))
    (store, snapshot), output_path = create_scratch_store(
        session, data_dir
    ), scratch_folder(spark, "views")

    def capture_views(stage: int) -> None:
        df = session.sql(_VIEWS_PER_ASSET).select(
            F.lit(stage).cast("long").alias("stage"), "*"
        )
        df.write.mode("append").parquet(output_path)

    setup.initialize(store)
    for table in (BARS, PANEL):
        setup.load_history(
            store, table, session.read.parquet(snapshot.export_of(table))
        )
    capture_views(1)
    prices.upsert_pages(store, read_payloads(store, snapshot, CANDLE_PAGES), as_of)
    prices.sync_panel(store, as_of)
    capture_views(2)
    for table in (POSTS, POST_SCORES, SCORING_RUNS):
        store.table(table).adopt(snapshot.export_of(table))
    panel.merge_sentiment(store, as_of)
    capture_views(3)
    return spark.read.parquet(output_path)


def store_compare(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Reconcile two stores via SQL: one resumes each series, the other upserts all candles."""
    (store_a, snapshot), (store_b, _) = create_scratch_store(
        spark, data_dir
    ), create_scratch_store(spark, data_dir)
    history = {
        table: spark.read.parquet(snapshot.export_of(table)) for table in (BARS, PANEL)
    }
    store_names = {store_a: f"a_{uuid.uuid4().hex}", store_b: f"b_{uuid.uuid4().hex}"}

    def load_store(store: Store) -> None:
        setup.initialize(store, history, name=store_names[store])
        if store is store_a:
            prices.resume_bars(store, snapshot, as_of)
        else:
            prices.upsert_pages(
                store, read_payloads(store, snapshot, CANDLE_PAGES), as_of
            )
        prices.sync_panel(store, as_of)

    def read_view(store: Store, name: str) -> DataFrame:
        return spark.table(f"{store_names[store]}_{name}")

    try:
        run_concurrently(
            spark, partial(load_store, store_a), partial(load_store, store_b)
        )
        return compare(partial(read_view, store_a), partial(read_view, store_b))
    finally:
        for store in store_names:
            setup.unregister_views(store)


def store_lookup(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Load live tweets, look each up by key, and run range lookups for days with price issues."""
    store, snapshot = create_scratch_store(spark, data_dir)
    history = {
        t: spark.read.parquet(snapshot.export_of(t)) for t in (BARS, POSTS, PANEL)
    }
    run_concurrently(
        spark,
        *(partial(setup.load_history, store, *export) for export in history.items()),
    )
    load_live_tweets(store, snapshot, as_of)

    bars = store.bars.read()
    price_gaps = quality.gaps(filter_by_market(bars)).filter(
        F.col("check_name") == "price_gap"
    )
    issues = keyed.stack([quality.find_invalid_prices(bars), price_gaps])
    day_ranges = issues.select(
        "asset", bar_start("ts_open", DAY).alias("first")
    ).distinct()
    day_ranges = checkpoint(day_ranges.withColumn("last", F.col("first") + DAY - 1))
    platform_ranges = day_ranges.withColumn(
        "platform", F.explode(F.lit(["reddit", "twitter"]))
    )

    def lookup_by_range(
        kind: str, table: Table, ranges: DataFrame, by: str
    ) -> DataFrame:
        return _summarize_lookups(
            kind, ranges, lookup.read_rows_in_ranges(table, ranges, by), by, table
        )

    def lookup_by_key() -> DataFrame:
        live_tweets = snapshot.read(TWEETS_API).dropna(subset="id")
        keys = live_tweets.selectExpr(
            "'twitter' AS platform", "string(id) AS post_id", "0L AS first"
        )
        matches = lookup.read_posts_by_key(store, keys).withColumn("first", epoch(0))
        return _summarize_lookups("post", keys, matches, "post_id", store.posts)

    results = run_concurrently(
        spark,
        lookup_by_key,
        partial(lookup_by_range, "bars", store.bars, day_ranges, "asset"),
        partial(lookup_by_range, "panel", store.panel, day_ranges, "asset"),
        partial(lookup_by_range, "asset_posts", store.posts, day_ranges, "asset"),
        partial(
            lookup_by_range, "platform_posts", store.posts, platform_ranges, "platform"
        ),
    )
    return keyed.stack(results)


def conform_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the exported posts to the table schema and flag storable rows as `valid`."""
    exported = spark.read.parquet(Snapshot(spark, data_dir).path(POSTS))
    is_valid = keyed.is_storable(POSTS).alias("valid")
    return keyed.conform_input(exported, POSTS).select(*POSTS.columns, is_valid)


def asset_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every tracked or priced asset with its trading pair, keywords and subreddits."""
    snapshot = Snapshot(spark, data_dir)
    return assets.asset_dimension(snapshot.read(ASSET_UNIVERSE), snapshot.bars())


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bars per asset, posts per asset and platform, and data quality issues."""
    snapshot = Snapshot(spark, data_dir)
    bars = snapshot.bars()
    return coverage.coverage_report(bars, snapshot.posts(), quality.check_bars(bars))


def coverage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of each asset's bars in the study market."""
    return Snapshot(spark, data_dir).summary(BAR_COVERAGE)


def coverage_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of posts per asset and platform."""
    return Snapshot(spark, data_dir).summary(POST_COVERAGE)


def coverage_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the panel has prices, sentiment or both, per asset."""
    return Snapshot(spark, data_dir).summary(PANEL_COVERAGE)


def _summarize_lookups(
    kind: str, requests: DataFrame, matches: DataFrame, by: str, table: Table
) -> DataFrame:
    """Return the match count, time range and total upvotes or volume for each distinct request."""
    time_column = table.shape.time_column
    measure_column = "upvotes" if table.shape is POSTS else "volume"
    aggregated = matches.groupBy(by, "first").agg(
        F.count("*").alias("found"),
        F.min(time_column).alias("first_ts"),
        F.max(time_column).alias("last_ts"),
        F.sum(measure_column).cast("double").alias("total"),
    )
    joined = (
        requests.select(by, "first").distinct().join(aggregated, [by, "first"], "left")
    )
    renamed = joined.withColumnsRenamed({by: "subject", "first": "day_start"})
    return renamed.fillna(0, ["found", "total"]).select(F.lit(kind).alias("kind"), "*")
