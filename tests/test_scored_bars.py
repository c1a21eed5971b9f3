"""Test that streamed and repaired bars match batch for any order of posts, scores and rescores."""

import json
import time
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from marketpanel.operators import ranking
from marketpanel.operators.posts import LIVE_TWEETS
from marketpanel.operators.scores import scored_posts
from marketpanel.operators.sentiment import sentiment_bars
from marketpanel.plans import sentiment
from marketpanel.settings import DAY
from marketpanel.sources.schemas import POST_SCORES, POSTS, SCORING_RUNS, TWEETS_API
from marketpanel.streaming.posts import follow_posts
from marketpanel.streaming.runner import Pace
from marketpanel.streaming.scored_bars import follow_scored_bars, follow_sentiment
from marketpanel.streaming.tables import LIVE_SENTIMENT, waiting_scores_of
from tests.helpers import assert_same_rows, corrupt_files, values
from tests.rows import NOW, START, at, post, run, score, tweet

OLD_TS = START - 500 * DAY


@pytest.fixture(autouse=True)
def runs(store, rows_of):
    store.runs.append(rows_of(SCORING_RUNS, run(), run("run-2"), run("other", "vader")))


def assert_equal_to_batch(store):
    scored_df = scored_posts(store.posts.read(), store.scores.read(), store.runs.read())
    expected_df = sentiment_bars(scored_df, 0).drop("computed_at")
    assert_same_rows(store.sentiment_bars.read().drop("computed_at"), expected_df)


def test_rescoring_retracts_previous_score_and_preserves_unaffected_bars(
    store, landing
):
    def process_batch(now, posts, scores):
        landing.deliver(POSTS, posts)
        landing.deliver(POST_SCORES, scores)
        follow_scored_bars(store, landing, clock=lambda: now).awaitTermination()
        overall_df = store.sentiment_bars.read().filter("platform = 'all'")
        measures = (
            "post_count",
            "sentiment_median",
            "sentiment_velocity_1",
            "computed_at",
        )
        return values(overall_df, "ts_open", *measures)

    posts = [post("a"), post("b"), post("next", at(1)), post("far", at(9))]
    scores = [score("a", 0.25), score("c", 1.0), score("next", 0.5), score("far", 0.0)]
    assert process_batch(1, posts, [*scores, score("b", 0.9, run_id="unknown")]) == [
        (at(0), 1, 0.25, None, 1),
        (at(1), 1, 0.5, 0.25, 1),
        (at(9), 1, 0.0, None, 1),
    ]
    new_scores = [score("a", -0.75, run_id="run-2"), score("b", -0.25)]
    new_scores.append(score("far", None, run_id="run-2"))
    stale_score = score("next", -1.0, run_id="run-2", scored_at=NOW - 1)
    assert process_batch(
        2, [post("c"), *posts], [*new_scores, *scores, stale_score]
    ) == [
        (at(0), 3, -0.25, None, 2),
        (at(1), 1, 0.5, 0.5, 2),
        (at(9), 1, 0.0, None, 1),
    ]


def test_scores_are_buffered_until_their_run_is_registered(store, rows_of):
    def run_stream_and_summarize():
        follow_scored_bars(store).awaitTermination()
        overall_df = store.sentiment_bars.read().filter("platform = 'all'")
        pending_df = store.table(waiting_scores_of("scored_bars")).read()
        return values(overall_df, "post_count", "sentiment_median"), pending_df.count()

    early_scores = [
        score(post_id, -0.5, run_id="late", scored_at=NOW + 9) for post_id in "ab"
    ]
    early_scores.append(score("b", 1.0, run_id="never"))
    store.posts.append(rows_of(POSTS, post("a"), post("b")))
    store.scores.append(rows_of(POST_SCORES, score("a", 0.25), *early_scores))
    assert run_stream_and_summarize() == ([(1, 0.25)], 3)
    store.runs.append(rows_of(SCORING_RUNS, run("late")))
    assert run_stream_and_summarize() == ([(2, -0.5)], 1)
    assert_equal_to_batch(store)


def test_live_bars_include_late_arriving_scores(store, landing, rows_of):
    landing.deliver(POSTS, [post("a"), post("b"), post("c")])
    follow_sentiment(store, landing).awaitTermination()
    query = follow_sentiment(store, landing, Pace(interval="100 milliseconds"))
    try:
        store.scores.append(rows_of(POST_SCORES, *map(score, "abc", (1.0, 0.25, 0.25))))
        deadline = time.monotonic() + 180
        while store.table(LIVE_SENTIMENT).is_blank() and time.monotonic() < deadline:
            query.awaitTermination(0.2)
        query.processAllAvailable()
    finally:
        query.stop()
    live_df = store.table(LIVE_SENTIMENT).read()
    assert (
        values(live_df, "post_count", "sentiment_mean", "sentiment_median")
        == [(3, 0.5, 0.25)] * 2
    )


@pytest.mark.parametrize("way", ["stream", "repair"])
def test_replaced_post_is_removed_from_previous_bar(store, rows_of, monkeypatch, way):
    def update_bars():
        if way == "stream":
            follow_scored_bars(store).awaitTermination()
        else:
            sentiment.catch_up(store, NOW)

    other_posts = [post(n, at(1), upvotes=n, platform="ab"[n % 2]) for n in range(8)]
    store.posts.append(rows_of(POSTS, post("moves"), *other_posts))
    store.scores.append(rows_of(POST_SCORES, *(score(n, n // 3 / 4) for n in range(8))))
    store.scores.append(rows_of(POST_SCORES, score("moves", -0.5), score("waits", 1.0)))
    update_bars()
    incoming_df = rows_of(
        POSTS, post("moves", OLD_TS, asset="ETH", ingested_at=1), post("waits", at(1))
    )
    store.posts.append(incoming_df, replacing=rows_of(POSTS, post("moves")))
    with monkeypatch.context() as patch:
        patch.setattr(ranking, "MEDIAN_ROWS", 3)
        update_bars()
    assert_equal_to_batch(store)


def test_as_of_read_returns_point_in_time_bar_versions(store, rows_of):
    store.posts.append(
        rows_of(POSTS, post("a", ingested_at=10), post("b", ingested_at=30))
    )
    initial_scores = [score("a", 0.5, scored_at=20), score("b", 1.0, scored_at=5)]
    rescores = [
        score(post_id, 0.0, run_id="run-2", scored_at=t)
        for post_id, t in (("a", 40), ("b", 25))
    ]
    store.scores.append(rows_of(POST_SCORES, *initial_scores, *rescores))
    for _ in range(2):
        versions_df = sentiment.build_vintages(store).drop("asset", "ts_open")
    assert values(versions_df) == [
        (20, 30, 1, 1, 0.5),
        (30, 40, 2, 2, 0.25),
        (40, None, 3, 2, 0.0),
    ]
    actual = (
        values(sentiment.read_bars_as_of(store, ts), "version")
        for ts in (19, 29, 30, NOW)
    )
    assert list(actual) == [[], [(1,)], [(2,)], [(3,)]]


def test_batches_respect_byte_limit_while_bootstrapping_state(store, landing, rows_of):
    def make_historical_post(index):
        return post(
            index * 0x9E3779B97F4A7C15 % 2**62, OLD_TS + index, platform="twitter"
        )

    def ingest_tweets(start_seq, ids):
        landing.deliver(
            TWEETS_API, [tweet(seq, id=int(n)) for seq, n in enumerate(ids, start_seq)]
        )
        trigger = Pace(bytes_per_batch=max_bytes)
        follow_posts(store, landing, [], trigger, [LIVE_TWEETS]).awaitTermination()

    max_bytes = 160_000
    history = list(map(make_historical_post, range(1, 8001)))
    history_df = store.posts.append(rows_of(POSTS, *history))
    ingest_tweets(0, [1, *(row["post_id"] for row in history[::200])])
    batch_bytes = {}
    for log in Path(store.root, "_streams/posts/sources").glob("*/[0-9]*"):
        for entry in map(json.loads, log.read_text().splitlines()[1:]):
            file_bytes = Path(unquote(urlparse(entry["path"]).path)).stat().st_size
            batch_bytes[entry["batchId"]] = (
                batch_bytes.get(entry["batchId"], 0) + file_bytes
            )
    assert len(batch_bytes) > 2 and max(batch_bytes.values()) <= max_bytes
    assert store.posts.read().count() == 8001
    corrupt_files(history_df)
    ingest_tweets(100, [2, *(row["post_id"] for row in history[1::200])])
    assert values(store.posts.read(since=START), "post_id") == [("1",), ("2",)]
