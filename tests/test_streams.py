"""Check that stream results do not depend on batching, arrival order, restarts or replays."""

import json
import random
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from marketpanel import Store
from marketpanel.operators.posts import LIVE_TWEETS
from marketpanel.operators.prices import SYNCED_COLUMNS
from marketpanel.sources import schemas
from marketpanel.streaming import panel, posts, prices, scored_bars, sentiment, tables
from marketpanel.streaming.runner import Pace
from tests.helpers import corrupt_files, values
from tests.rows import NOW, at, bar, candle, page, post, run, score, tweet

POST_PAYLOADS = (
    schemas.REDDIT_SUBMISSIONS,
    schemas.REDDIT_COMMENTS,
    schemas.TWEETS_ARCHIVE,
    schemas.TWEETS_API,
)


@dataclass
class StreamCase:
    start: Callable
    streamed: tuple
    # Tables written by the job, with the result table last.
    written: tuple
    stored: tuple = ()
    setting: Callable = lambda snapshot: []
    view: Callable = lambda table: table.read()


CASES = {
    "stream_bars_upsert": StreamCase(
        prices.follow_candles,
        (schemas.CANDLE_PAGES,),
        (schemas.BARS, schemas.PANEL),
        stored=(schemas.BARS,),
        view=lambda table: table.read().select(*schemas.PANEL_KEY, *SYNCED_COLUMNS),
    ),
    "stream_latest_bar": StreamCase(
        prices.follow_board, (schemas.CANDLE_PAGES,), (tables.PRICE_BOARD,)
    ),
    "stream_gap_alerts": StreamCase(
        prices.follow_gaps, (schemas.BARS,), (tables.WATCHED_CLOSES, tables.GAP_ALERTS)
    ),
    "stream_posts_dedup": StreamCase(
        posts.follow_posts,
        POST_PAYLOADS,
        (schemas.POSTS,),
        stored=(schemas.POSTS,),
        setting=lambda snapshot: [snapshot.assets()],
        view=lambda table: table.read(notes=True)
        .dropna(subset=["seq"])
        .drop(*table.shape.notes),
    ),
    "stream_post_volume": StreamCase(
        posts.follow_volume, (schemas.POSTS,), (tables.POST_VOLUME,)
    ),
    "stream_sentiment_bars": StreamCase(
        scored_bars.follow_sentiment,
        (schemas.POSTS,),
        (tables.LIVE_SENTIMENT,),
        stored=(schemas.POST_SCORES, schemas.SCORING_RUNS),
        view=lambda table: table.read().drop("sentiment_median"),
    ),
    "stream_scored_bars": StreamCase(
        partial(scored_bars.follow_scored_bars, clock=lambda: NOW),
        (schemas.POSTS, schemas.POST_SCORES),
        (tables.tallies_of("scored_bars"), schemas.SENTIMENT_BARS),
        stored=(schemas.SCORING_RUNS,),
    ),
    "stream_current_scores": StreamCase(
        sentiment.follow_scores,
        (schemas.POST_SCORES,),
        (tables.CURRENT_SCORES,),
        stored=(schemas.SCORING_RUNS,),
    ),
    "stream_panel": StreamCase(
        panel.follow_panel,
        (schemas.CANDLE_PAGES, schemas.TWEETS_API),
        (tables.COUNTED_TWEETS, tables.LIVE_PANEL),
        setting=lambda snapshot: [snapshot.read(schemas.LEXICON)],
    ),
}


def delete_last_commit(store: Store) -> None:
    """Simulate a crash after the job wrote its output but before Spark committed the batch."""
    (commits_dir,) = Path(store.root.removeprefix("file:"), "_streams").glob(
        "*/commits"
    )
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_late_bar_retracts_invalidated_gap_alerts(store, landing):
    def ingest_and_get_alerts(*bars):
        landing.deliver(schemas.BARS, bars)
        prices.follow_gaps(store, landing).awaitTermination()
        return values(store.table(tables.GAP_ALERTS).read(), "check_name", "observed")

    assert ingest_and_get_alerts(bar(at(0), 1.0), bar(at(3), 4.0)) == [
        ("price_gap", 4),
        ("time_gap", 12),
    ]
    assert ingest_and_get_alerts(bar(at(1), 2.0)) == []


def test_out_of_order_payload_retracts_tweet_from_its_bar(store, landing, rows_of):
    landing.deliver(schemas.CANDLE_PAGES, [])
    landing.deliver(schemas.TWEETS_API, [tweet(9, at(0), id=1)])
    landing.deliver(schemas.TWEETS_API, [tweet(2, at(1), id=1, query_asset="ETH")])
    trigger = Pace(files_per_batch=1)
    panel.follow_panel(
        store, landing, rows_of(schemas.LEXICON), trigger
    ).awaitTermination()
    assert values(store.table(tables.LIVE_PANEL).read()) == [
        ("ETH", at(1), None, 1, 0.0, "low")
    ]


def test_running_stream_picks_up_new_files(store, landing):
    landing.deliver(schemas.POSTS, [post(1, NOW)])
    query = posts.follow_volume(store, landing, Pace(interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        landing.deliver(schemas.POSTS, [post(2, NOW)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.table(tables.POST_VOLUME).read(), "posts") == [(2,)] * 6


def test_stream_fails_when_sink_is_ahead_of_checkpoint(store, landing):
    volume = store.table(tables.POST_VOLUME)
    volume.append(volume.read(), progress={"volume": 5})
    landing.deliver(schemas.POSTS, [post(1)])
    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        posts.follow_volume(store, landing).awaitTermination()


def test_post_stream_quarantines_malformed_json_lines(store, landing):
    folder = Path(landing.root, "tweets_api.jsonl")
    folder.mkdir(parents=True)
    # The second line is deliberately malformed.
    (folder / "poll").write_text(
        json.dumps(tweet(1), default=datetime.isoformat) + "\n{oops"
    )
    posts.follow_posts(store, landing, [], sources=[LIVE_TWEETS]).awaitTermination()
    assert values(store.posts.read(), "post_id", "post_ts") == [("1", NOW)]
    assert values(store.table(schemas.REJECTED_ROWS).read(), "payload") == [("{oops",)]


def test_latest_bar_stream_quarantines_malformed_json_lines(store, landing):
    folder = Path(landing.root, "candle_pages.jsonl")
    folder.mkdir(parents=True)
    # The second line is deliberately malformed.
    (folder / "poll").write_text(json.dumps(page(1, candle(at(0)))) + "\n{oops")
    prices.follow_board(store, landing).awaitTermination()
    assert values(store.table(tables.PRICE_BOARD).read(), "ts_open") == [(at(0),)]
    assert values(store.table(schemas.REJECTED_ROWS).read(), "payload") == [("{oops",)]


def rows_written_after_corruption(table, run_batch, *dfs_to_corrupt):
    """Corrupt the DataFrames' files, run another batch and return the rows it writes to `table`."""
    version = table.version().number
    for df in dfs_to_corrupt:
        corrupt_files(df)
    run_batch()
    return table.rows_written_after(version)


def test_batch_of_new_and_duplicate_posts_does_not_scan_stored_posts(
    store, landing, rows_of
):
    def run_batch(*tweets):
        landing.deliver(schemas.TWEETS_API, tweets)
        posts.follow_posts(store, landing, [], sources=[LIVE_TWEETS]).awaitTermination()

    store.posts.append(rows_of(schemas.POSTS, post(1, NOW, platform="twitter")))
    run_batch(tweet(2))
    run_second_batch = partial(run_batch, tweet(3, id=1), tweet(4, id=2), tweet(5))
    added = rows_written_after_corruption(
        store.posts, run_second_batch, store.posts.read()
    )
    assert values(added, "post_id") == [("5",)]


def test_batch_of_newly_scored_posts_does_not_scan_stored_scores(
    store, landing, rows_of
):
    def run_batch(*scores):
        landing.deliver(schemas.POST_SCORES, scores)
        sentiment.follow_scores(store, landing).awaitTermination()

    store.runs.append(rows_of(schemas.SCORING_RUNS, run()))
    run_batch(score("a", 0.5))
    table = store.table(tables.CURRENT_SCORES)
    added = rows_written_after_corruption(
        table, partial(run_batch, score("b", 0.25)), table.read()
    )
    assert values(added, "post_id", "compound") == [("b", 0.25)]


def test_post_batch_looks_up_scores_without_rescanning_score_table(
    store, landing, rows_of
):
    def run_batch(*new_posts):
        landing.deliver(schemas.POSTS, new_posts)
        scored_bars.follow_sentiment(store, landing).awaitTermination()

    store.runs.append(rows_of(schemas.SCORING_RUNS, run()))
    seeded = store.scores.append(
        rows_of(schemas.POST_SCORES, score("a", 0.5), score("b", 0.25))
    )
    run_batch(post("a"))
    store.scores.append(rows_of(schemas.POST_SCORES, score("c", 0.75)))
    table = store.table(tables.LIVE_SENTIMENT)
    second_batch = [post("b", NOW), post("c", NOW)]
    added = rows_written_after_corruption(
        table, partial(run_batch, *second_batch), seeded, table.read()
    )
    assert values(added, "post_count", "sentiment_mean") == [(2, 0.5)] * 2


def test_live_panel_batch_does_not_scan_other_days(store, landing, rows_of):
    def run_batch(seq, ts):
        landing.deliver(schemas.CANDLE_PAGES, [page(seq, candle(ts))])
        landing.deliver(
            schemas.TWEETS_API, [tweet(seq, ts), tweet(seq + 10, at(0), id=1)]
        )
        panel.follow_panel(store, landing, rows_of(schemas.LEXICON)).awaitTermination()

    run_batch(1, at(0))
    live = store.table(tables.LIVE_PANEL)
    counted = store.table(tables.COUNTED_TWEETS)
    run_second_batch = partial(run_batch, 2, at(12))
    added = rows_written_after_corruption(
        live, run_second_batch, live.read(), counted.read()
    )
    assert values(added, "ts_open", "close", "post_count") == [(at(12), 2.0, 1)]


def test_bar_batch_does_not_scan_old_alerts(store, landing):
    def run_batch(*bars):
        landing.deliver(schemas.BARS, bars)
        prices.follow_gaps(store, landing).awaitTermination()

    run_batch(bar(at(-999)), bar(at(0)))
    alerts = store.table(tables.GAP_ALERTS)
    added = rows_written_after_corruption(
        alerts, partial(run_batch, bar(at(12))), alerts.read()
    )
    assert values(added, "check_name", "previous_ts") == [("time_gap", at(0))]


def test_posts_written_by_concurrent_job_are_not_duplicated(store, landing, rows_of):
    landing.deliver(schemas.TWEETS_API, [tweet(1)])
    trigger = Pace(interval="100 milliseconds")
    query = posts.follow_posts(store, landing, [], trigger, [LIVE_TWEETS])
    try:
        query.processAllAvailable()
        store.posts.append(
            rows_of(schemas.POSTS, *(post(n, platform="twitter") for n in (2, 3)))
        )
        for seq in (2, 3):
            landing.deliver(schemas.TWEETS_API, [tweet(seq)])
            query.processAllAvailable()
    finally:
        query.stop()
    stored = values(store.posts.read(), "post_id", "post_ts")
    assert stored == [("1", NOW), ("2", at(0)), ("3", at(0))]
