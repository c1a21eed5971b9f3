import json

import pytest

from marketpanel.operators import posts, reddit, threads, tweets
from marketpanel.operators.assets import select_assets
from marketpanel.plans import intake
from marketpanel.plans import posts as jobs
from marketpanel.settings import DAY, DEFAULT_ASSETS, Asset
from marketpanel.sources.schemas import (
    REDDIT_COMMENTS,
    REDDIT_SUBMISSIONS,
    REJECTED_POSTS,
    TWEETS_API,
    TWEETS_ARCHIVE,
)
from tests.helpers import values
from tests.rows import NOW, TEXT, comment, submission, tweet


@pytest.fixture
def as_posts(rows_of):
    def convert(source, *payloads):
        return posts.deduplicate_source_posts(
            source, rows_of(source.shape, *payloads), DEFAULT_ASSETS
        )

    return convert


def test_submission_requires_twenty_code_points_after_stripping(as_posts):
    posts_df = as_posts(
        posts.SUBMISSIONS,
        submission(1, title="\xa0\n" + "🚀" * 19, selftext="\t"),
        submission(2, title=None, selftext=" " + "🚀" * 20),
    )
    assert values(posts_df, "post_id", "text_body") == [("s2", "🚀" * 20)]


def test_submission_is_tagged_before_truncation(as_posts):
    (row,) = as_posts(
        posts.SUBMISSIONS, submission(1, selftext="x" * 5000 + " $sol")
    ).collect()
    assert (row.asset, len(row.text_body)) == ("SOL", 4000)


def test_deduplication_keeps_first_valid_payload(as_posts):
    duplicates = [
        submission(3, id="a", score=3),
        submission(1, id="a", score=1, created_utc=None),
        submission(2, id="a", score=None),
    ]
    assert values(as_posts(posts.SUBMISSIONS, *duplicates), "seq", "upvotes") == [
        (2, None)
    ]


def test_comment_and_submission_ids_do_not_collide(rows_of):
    source_dfs = {
        posts.SUBMISSIONS: rows_of(REDDIT_SUBMISSIONS, submission(1, id="x")),
        posts.COMMENTS: rows_of(REDDIT_COMMENTS, comment(1, id="x")),
    }
    posts_df = posts.deduplicate_across_sources(source_dfs, DEFAULT_ASSETS)
    assert values(posts_df, "post_id", "is_original") == [("c_x", False), ("x", True)]


def test_tweets_fall_back_to_legacy_fields_and_defaults(as_posts):
    archived_df = as_posts(posts.ARCHIVE_TWEETS, tweet(1, raw_content="", content=TEXT))
    assert values(archived_df, "text_body", "author", "upvotes") == [(TEXT, None, 0)]
    live_df = as_posts(posts.LIVE_TWEETS, tweet(1, -0.5, tweet_text="gm"))
    assert values(live_df, "text_body", "author", "shares", "post_ts") == [
        ("gm", None, 0, -1)
    ]


def test_rejected_payloads_are_stored_in_full_without_duplicates(store, landing):
    too_short = submission(2, title="[deleted]")
    landing.deliver(
        REDDIT_SUBMISSIONS,
        [submission(1), too_short, too_short, submission(3, id=None)],
    )
    assert jobs.load_submissions(store, landing, DEFAULT_ASSETS, NOW).count() == 1
    assert jobs.load_submissions(store, landing, DEFAULT_ASSETS, NOW + 1).isEmpty()
    assert values(intake.count_rejects(store), "reject_reason", "rejected") == [
        ("missing_id", 1),
        ("too_short", 1),
    ]
    rejected_row = store.table(REJECTED_POSTS).read().filter("seq = 2").first()
    assert json.loads(rejected_row.payload) == too_short


def test_feed_limit_applies_before_length_filter(store, landing):
    payloads = [submission(rank, hot_rank=rank) for rank in (1, 3)]
    payloads += [
        submission(2, hot_rank=2, title="gm"),
        submission(4, hot_rank=1, subreddit="else"),
    ]
    landing.deliver(REDDIT_SUBMISSIONS, payloads)
    inserted_df = jobs.load_submissions(
        store, landing, DEFAULT_ASSETS, NOW, "hot", 2, ["Bitcoin"]
    )
    assert values(inserted_df, "post_id") == [("s1",)]


def test_unknown_feed_raises(rows_of):
    with pytest.raises(ValueError, match="rising"):
        reddit.feeds(rows_of(REDDIT_SUBMISSIONS), NOW, ["hot", "rising"])


def test_comments_can_be_limited_to_hot_threads(store, landing):
    landing.deliver(REDDIT_SUBMISSIONS, [submission(1, hot_rank=1), submission(2)])
    payloads = [comment(1), comment(2, submission_id="s2"), comment(3, reply_depth=1)]
    landing.deliver(REDDIT_COMMENTS, payloads)
    inserted_df = jobs.load_comments(
        store, landing, DEFAULT_ASSETS, NOW, hot_threads_only=True
    )
    assert values(inserted_df, "post_id") == [("c_r1",)]


def test_search_limit_applies_before_like_count_filter(rows_of):
    payloads = [
        tweet(rank, NOW - DAY - rank, raw_content="about $btc", like_count=likes)
        for rank, likes in enumerate([None, 1, 2, 9], start=1)
    ]
    results_df = tweets.search_archive(
        rows_of(TWEETS_ARCHIVE, *payloads),
        DEFAULT_ASSETS,
        NOW - 9 * DAY,
        NOW,
        max_tweets=3,
    )
    assert values(results_df, "result_rank", "like_count") == [(1, None), (3, 2)]


def test_search_uses_latest_payload_per_tweet(rows_of):
    payloads = [
        tweet(1, id=5, tweet_text="btc"),
        tweet(2, id=5, tweet_text="eth and sol"),
    ]
    results_df = tweets.search_live(rows_of(TWEETS_API, *payloads), DEFAULT_ASSETS, NOW)
    assert values(results_df, "asset") == [("ETH",), ("SOL",)]


def test_select_assets_preserves_requested_order():
    selected = select_assets(DEFAULT_ASSETS, ["NEW", "BTC", "NEW"])
    assert selected == [Asset("NEW", ("NEW",)), DEFAULT_ASSETS[0]]


def test_thread_rollup_handles_deep_chains_and_excludes_cycles(rows_of):
    chain = [
        comment(n, parent_id=f"r{n - 1}", author=f"a{n % 3}") for n in range(1, 20_001)
    ]
    cyclic_parents = {-1: "r-2", -2: "r-1", -3: "r-1", -4: "r-4"}
    cyclic = [comment(seq, parent_id=parent) for seq, parent in cyclic_parents.items()]
    rollup_df = threads.roll_up_threads(
        rows_of(REDDIT_COMMENTS, *chain, *cyclic, comment(-9))
    )
    assert values(rollup_df) == [
        ("r-9", "s1", False, 0, 0, 1, 0),
        ("r1", "s1", True, 19_999, 19_999, 20_000, 3),
    ]
