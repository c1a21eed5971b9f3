import json
from pathlib import Path

import pytest

from marketpanel import Store
from marketpanel.operators import assets
from marketpanel.plans import intake, panel, setup
from marketpanel.plans.ingest import SourcesFailed, ingest
from marketpanel.plans.posts import TOP_RESULTS_LIMITS, Feeds, TweetSearch
from marketpanel.queries.catalog import QUERIES
from marketpanel.settings import DAY, HOUR
from marketpanel.sources import schemas
from tests.helpers import assert_matches_sql, corrupt_files, values
from tests.rows import (
    NOW,
    START,
    TEXT,
    at,
    bar,
    candle,
    comment,
    page,
    panel_row,
    post,
    submission,
    tweet,
)

PAYLOADS = {
    schemas.CANDLE_PAGES: [
        page(1, candle(at(0), 1.0), candle(at(1), 9.0), None),
        page(2, candle(at(0)), asset="ETH"),
    ],
    schemas.REDDIT_SUBMISSIONS: [
        submission(1, selftext="btc or eth", hot_rank=1),
        submission(2, selftext="btc", subreddit="elsewhere", hot_rank=1),
        submission(3, title="gm"),
    ],
    schemas.REDDIT_COMMENTS: [comment(1, body=f"{TEXT} on btc")],
    schemas.TWEETS_ARCHIVE: [
        tweet(1, NOW - DAY),
        tweet(2, NOW - 5 * DAY, query_asset="ETH"),
    ],
    schemas.TWEETS_API: [tweet(3), tweet(4, id=None)],
}


@pytest.fixture
def landed(landing):
    for schema, rows in PAYLOADS.items():
        landing.deliver(schema, rows)
    return landing


def read_store_contents(store):
    table_schemas = (*schemas.STORE_TABLES, *schemas.QUARANTINE_TABLES)
    return {schema.name: values(store.table(schema).read()) for schema in table_schemas}


def counts(report):
    columns = (
        "asset",
        "bars",
        "panel_rows",
        "reddit_posts",
        "twitter_posts",
        "dq_issues",
    )
    return values(report.coverage, *columns)


def test_initialize_creates_seven_tables_and_three_views(spark, store):
    setup.initialize(store)
    assert all(store.table(schema).exists() for schema in schemas.STORE_TABLES)
    column_counts = values(setup.describe(store), "object_name", "column_count")
    assert len(column_counts) == 10
    assert column_counts == [
        (name, len(spark.table(name).columns)) for name, _ in column_counts
    ]


def test_views_reflect_writes_without_reregistration(spark, store, rows_of):
    setup.initialize(store)
    assert spark.table("v_coverage_summary").count() == 0
    store.bars.upsert(rows_of(schemas.BARS, bar(START, high=37_500.0)))
    assert values(spark.sql("SELECT high FROM ohlcv_raw WHERE asset = 'BTC'")) == [
        (37_500.0,)
    ]
    assert values(spark.table("v_latest_ohlcv"), "ts_open") == [(START,)]
    panel_df = rows_of(schemas.PANEL, panel_row(START), panel_row(START, asset="ETH"))
    Store(spark, store.root).panel.append(panel_df)
    Store(spark, f"{store.root}-other").panel.append(panel_df.limit(1))
    assert values(spark.table("v_coverage_summary"), "asset") == [("BTC",), ("ETH",)]


def test_sql_date_filter_prunes_partitions(spark, store, rows_of):
    old_batch = store.bars.append(rows_of(schemas.BARS, bar(START - 1)))
    store.bars.append(rows_of(schemas.BARS, bar(NOW)))
    setup.register_views(store)
    corrupt_files(old_batch)
    today_df = spark.sql(
        "SELECT ts_open FROM ohlcv_raw_dated WHERE partition_date >= '2024-07-01'"
    )
    assert values(today_df) == [(NOW,)]


def test_cast_failure_rejects_only_affected_row(spark, store, tmp_path):
    # Simulate malformed input with non-numeric strings in numeric columns.
    rows = [("a", "5", "1"), ("b", "oops", "1"), ("c", "5", "many"), ("d", "5", None)]
    history_df = spark.createDataFrame(
        rows, "post_id string, post_ts string, upvotes string"
    )
    history_df = history_df.selectExpr(
        "*", "'reddit' platform", "'text' text_body", "1 ingested_at"
    )
    setup.initialize(store, {schemas.POSTS: history_df})
    assert values(store.posts.read(), "post_id", "post_ts") == [("a", 5), ("d", 5)]
    rejected = values(
        store.table(schemas.REJECTED_ROWS).read(), "payload", "reject_reason"
    )
    assert [
        (tuple(json.loads(payload).values())[:3], reason)
        for payload, reason in rejected
    ] == [
        (rows[1], "malformed"),
        (rows[2], "malformed"),
    ]
    history_df.write.parquet(f"{tmp_path}/social_posts_raw.parquet")
    invalid_df = QUERIES["conform_table"](spark, str(tmp_path)).filter("NOT valid")
    assert values(invalid_df, "post_id") == [("b",), ("c",)]


def test_history_load_applies_defaults_and_quarantines_invalid_rows(
    spark, store, rows_of
):
    history_df = spark.createDataFrame(
        [("a", "reddit", 1, "one", 1, None)] * 2
        + [("b", "reddit", 1, text, 1, 5) for text in ("two", "deux")]
        + [("c", "reddit", None, "three", 1, 5)],
        ["post_id", "platform", "post_ts", "text_body", "ingested_at", "shares"],
    )
    bars_df = rows_of(schemas.BARS, bar(START)).withColumnRenamed(
        "bar_interval", "interval"
    )
    for _ in range(2):
        setup.initialize(store, {schemas.POSTS: history_df, schemas.BARS: bars_df})
    stored_df = spark.sql(
        "SELECT post_id, upvotes, shares, is_original FROM social_posts_raw"
    )
    assert values(stored_df) == [("a", 0, None, True), ("b", 0, 5, True)]
    assert values(spark.table("v_latest_ohlcv"), "bar_interval", "high") == [
        ("4h", 3.0)
    ]
    assert values(intake.count_rejects(store), "reject_reason", "rejected") == [
        ("missing_required", 1),
        ("repeated_key", 2),
    ]


def test_failed_source_is_reported_without_blocking_other_sources(store, landed):
    # Simulate a corrupt Parquet file.
    Path(landed.path(schemas.REDDIT_SUBMISSIONS), "broken.parquet").write_text(
        "not parquet"
    )
    report = ingest(store, landed, "backfill", NOW)
    assert list(report.failures) == ["reddit"]
    assert (report.bars_loaded, report.findings, report.log_rows) == (3, 1, 1)
    assert counts(report) == [("BTC", 2, 2, 0, 1, 1), ("ETH", 1, 1, 0, 1, 0)]


@pytest.mark.parametrize("query", ["ingest_backfill", "ingest_incremental"])
def test_ingest_query_raises_on_partial_load(spark, landing, query):
    for schema in {*PAYLOADS, schemas.BARS, schemas.POSTS, schemas.PRIOR_PANEL}:
        if schema is not schemas.REDDIT_SUBMISSIONS:
            landing.deliver(schema, PAYLOADS.get(schema, []))
    with pytest.raises(SourcesFailed, match="did not load: reddit$"):
        QUERIES[query](spark, landing.root)
    assert spark.table("ohlcv_raw").count() == 3


def test_exceeding_asset_limit_fails_before_loading_sources(store, landed, monkeypatch):
    universe = [
        {"asset": name, "priority": n, "subreddits": []} for n, name in enumerate("AB")
    ]
    landed.deliver(schemas.ASSET_UNIVERSE, universe)
    monkeypatch.setattr(assets, "MAX_TRACKED_ASSETS", 1)
    with pytest.raises(ValueError, match="more than 1 assets"):
        ingest(store, landed, "backfill", NOW)
    assert not store.bars.exists()
    assert QUERIES["tweets_api_normalize"](store.spark, landed.root).count() == 1


def test_backfill_succeeds_with_only_api_tweets(store, landing):
    landing.deliver(
        schemas.TWEETS_API, [tweet(1), tweet(2, NOW - 5 * HOUR), tweet(3, NOW - DAY)]
    )
    options = {"skip": ["prices", "reddit"], "search": TweetSearch(hours=5)}
    report = ingest(store, landing, "backfill", NOW, **options).complete()
    assert values(report.activity, "asset", "twitter_added") == [("BTC", 2)]


def test_archive_search_filters_by_date_range_and_min_likes(store, landing):
    start_ts = NOW - NOW % DAY - 100 * DAY
    timestamps = [start_ts - 1, start_ts, start_ts + 2 * DAY - 1, start_ts + 2 * DAY]
    tweets = [tweet(n, ts, like_count=5) for n, ts in enumerate(timestamps)]
    landing.deliver(schemas.TWEETS_ARCHIVE, [*tweets, tweet(9, start_ts, like_count=4)])
    search = TweetSearch("archive", start_ts, start_ts + 2 * DAY, min_likes=5)
    ingest(
        store, landing, "incremental", NOW, skip=["prices", "reddit"], search=search
    ).complete()
    assert values(store.posts.read(), "post_id", "ingested_at") == [
        ("1", NOW),
        ("2", NOW),
    ]


def test_asset_feed_limit_applies_only_to_asset_subreddits(store, landing):
    subreddits = ["Bitcoin", "Bitcoin", "elsewhere", "elsewhere"]
    submissions = [
        submission(n, subreddit=name, score=n) for n, name in enumerate(subreddits)
    ]
    landing.deliver(
        schemas.REDDIT_SUBMISSIONS, [*submissions, submission(7, id="s0", score=50)]
    )
    options = {"skip": ["prices", "twitter"], "feeds": Feeds(asset_limit=1)}
    ingest(store, landing, "backfill", NOW, **options).complete()
    assert values(store.posts.read(), "post_id", "upvotes") == [
        ("s0", 50),
        ("s2", 2),
        ("s3", 3),
    ]


def test_asset_filter_restricts_ingestion_and_tagging(store, landed):
    assert counts(ingest(store, landed, "backfill", NOW, ["ETH"])) == [
        ("ETH", 1, 1, 1, 1, 0)
    ]


def test_ingest_skips_sources_and_applies_feed_and_search_filters(store, landed):
    landed.deliver(schemas.TWEETS_API, [tweet(5, tweet_text="$sol or #eth")])
    report = ingest(
        store, landed, "incremental", NOW, skip=["prices"], feeds=TOP_RESULTS_LIMITS
    )
    assert counts(report) == [("BTC", 0, 0, 1, 0, 0), ("ETH", 0, 0, 0, 1, 0)]


def test_incremental_load_without_api_tweets_uses_previous_day_archive(store, landing):
    landing.deliver(schemas.TWEETS_ARCHIVE, PAYLOADS[schemas.TWEETS_ARCHIVE])
    report = ingest(store, landing, "incremental", NOW, skip=["prices", "reddit"])
    assert counts(report) == [("BTC", 0, 0, 0, 1, 0)]


@pytest.mark.parametrize(
    "wrong", [{"mode": "daily"}, {"mode": "backfill", "skip": ["telegram"]}]
)
def test_ingest_rejects_unknown_options(store, landing, wrong):
    with pytest.raises(ValueError):
        ingest(store, landing, as_of=NOW, **wrong)


def test_jsonl_load_matches_parquet_and_quarantines_malformed_lines(
    store, landed, tmp_path
):
    # Simulate malformed input: a truncated line, a type mismatch and missing envelope fields.
    malformed = ['{"seq": 1, "fetch', '{"seq": "x", "fetched_at": 1}', "{}"]
    for schema, rows in PAYLOADS.items():
        lines = [json.dumps(row, default=lambda dt: dt.isoformat()) for row in rows]
        (tmp_path / f"{schema.name}.jsonl").write_text(
            "\n".join([*lines, "", *malformed])
        )
    json_store = Store(store.spark, f"{store.root}-json")
    ingest(json_store, type(landed)(store.spark, tmp_path), "backfill", NOW)
    ingest(store, landed, "backfill", NOW)

    json_tables = read_store_contents(json_store)
    assert sorted(line for *_, line in json_tables["rejected_rows"]) == sorted(
        malformed * 3
    )
    assert json_tables | {"rejected_rows": []} == read_store_contents(store)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_incremental_panel_update_matches_full_rebuild(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    updated_df = QUERIES["research_update"](spark, data_dir)
    assert assert_matches_sql(
        updated_df.drop("updated_at"), "partial/updated_panel", data_dir
    )
    assert set(values(updated_df, "updated_at")) == {(NOW - 3 * DAY,), (NOW,)}
