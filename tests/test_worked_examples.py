"""Test queries on small synthetic datasets against hand-calculated results.

Each example targets its query's handling of ties, nulls and boundary values.
"""

from dataclasses import dataclass
from datetime import date
from math import exp, log, sqrt

import pytest

from marketpanel.queries.catalog import QUERIES
from marketpanel.settings import DAY, HOUR
from marketpanel.sources.schemas import (
    ASSET_UNIVERSE,
    BARS,
    CANDLE_PAGES,
    LEXICON,
    POST_SCORES,
    POSTS,
    PRIOR_PANEL,
    QUALITY_LOG,
    REDDIT_SUBMISSIONS,
    SCORING_RUNS,
    TWEETS_API,
    TWEETS_ARCHIVE,
)
from tests.helpers import LandingFolder, assert_same_rows, run_checks_concurrently
from tests.rows import (
    NOW,
    TEXT,
    at,
    bar,
    candle,
    page,
    panel_row,
    post,
    run,
    score,
    submission,
    tweet,
)


@dataclass
class Example:
    tables: dict
    expected: list
    columns: tuple = ("*",)
    where: str = "true"


def listed(asset, priority, subreddits=(), keywords=None):
    return {
        "asset": asset,
        "priority": priority,
        "subreddits": subreddits,
        "keywords": keywords,
    }


def scored(*groups):
    """Build the post, score and run tables from (post count, score, post fields) tuples."""
    post_specs = [
        (compound, fields) for count, compound, fields in groups for _ in range(count)
    ]
    posts = [post(n, **fields) for n, (_, fields) in enumerate(post_specs)]
    scores = [
        score(n, x, platform=posts[n]["platform"])
        for n, (x, _) in enumerate(post_specs)
    ]
    return {POSTS: posts, POST_SCORES: scores, SCORING_RUNS: [run()]}


def panel(**columns):
    """Build a panel from column values, using consecutive bars unless `bars` is given."""
    bars = columns.pop("bars", range(99))
    rows = (dict(zip(columns, row)) for row in zip(*columns.values(), strict=True))
    return {PRIOR_PANEL: [panel_row(at(n), **row) for n, row in zip(bars, rows)]}


def day(day_of_month):
    return date(1970, 1, day_of_month)


COINS = [listed("SOL", 1), listed("BTC", 2), listed("ETH", 3)]
COVERAGE_INPUTS = {
    BARS: [bar(DAY - 1), bar(DAY), bar(0, asset="ETH", bar_interval="1h", volume=0.0)],
    POSTS: [post(1, 0), post(2, 2 * DAY), post(3, 0, asset="btc"), post(4, asset=None)],
}
ZERO_VOLUME_INPUTS = {
    BARS: [bar(0, volume=0.0), bar(0, exchange="x", volume=0.0), bar(1, volume=1e-9)]
}
CORRECTED_BAR_INPUTS = {
    BARS: [bar(at(0), volume=0.0), bar(at(1), volume=0.0)],
    CANDLE_PAGES: [page(1, candle(at(0)), candle(at(2), 9.0))],
}
TWITTER = {"platform": "twitter"}

PRICES_AND_QUALITY = {
    "asset_dimension": Example(
        {
            ASSET_UNIVERSE: [
                listed("A", 2, ["y", "x"]),
                listed("B", 1, keywords=["$b"]),
            ],
            BARS: [bar(0, asset="A"), bar(0, asset="a")],
        },
        [
            ("A", True, 2, "A/USDT", "AUSDT", ["A"], ["y", "x"]),
            ("B", True, 1, "B/USDT", "BUSDT", ["$b"], []),
            ("a", False, None, "a/USDT", "aUSDT", ["a"], []),
        ],
    ),
    "coverage_bars": Example(COVERAGE_INPUTS, [("BTC", 2, day(1), day(2))]),
    "coverage_posts": Example(
        COVERAGE_INPUTS,
        [("BTC", "reddit", 2, day(1), day(3)), ("btc", "reddit", 1, day(1), day(1))],
    ),
    "coverage_report": Example(
        COVERAGE_INPUTS,
        [
            ("bars", "BTC", "all", 2, day(1), day(2)),
            ("posts", "BTC", "reddit", 2, day(1), day(3)),
            ("posts", "btc", "reddit", 1, day(1), day(1)),
            ("issues", "all", "all", 1, None, None),
        ],
    ),
    "bars_high_water": Example(
        {
            BARS: [
                bar(0),
                bar(5, ingested_at=14_404),
                bar(0, -1.0, asset="X", ingested_at=14_400),
            ]
        },
        [
            ("BTC", "binance", "4h", 5, 6000, True),
            ("X", "binance", "4h", 0, 1000, False),
        ],
    ),
    "bars_resample": Example(
        {
            BARS: [
                *(
                    bar(n * HOUR, n + 5.0, bar_interval="1h", open=n + 1.0)
                    for n in range(4)
                ),
                bar(4 * HOUR, bar_interval="1h", volume_usd=None),
                bar(5 * HOUR, bar_interval="1h", high=9.0),
                bar(0),
            ]
        },
        [
            ("BTC", "binance", "1h", 0, 1.0, 3.0, 0.5, 8.0, 40.0, 260.0, 4, True),
            (
                "BTC",
                "binance",
                "1h",
                4 * HOUR,
                1.0,
                9.0,
                0.5,
                2.0,
                20.0,
                None,
                2,
                False,
            ),
        ],
    ),
    "bars_missing_ranges": Example(
        {
            BARS: [
                *(bar(at(n)) for n in (-1002, 0, 1, 2.5, 4, 29)),
                bar(at(0.5), asset="OFF"),
            ]
        },
        [
            (at(-1001), at(-1), 1001, 2, False),
            (at(2), at(3), 2, 1, False),
            (at(5), at(28), 24, 1, False),
            (at(30), at(30), 1, 1, True),
        ],
        ("gap_start", "gap_end", "missing_bars", "requests", "reaches_now"),
    ),
    "venue_price_divergence": Example(
        {
            BARS: [bar(n, close) for n, close in enumerate([4.0, 4.0, 4.0, 4.0, 0.0])]
            + [
                bar(n, close, exchange="x")
                for n, close in enumerate([4.5, 5.0, 3.0, 4.0, 1.0])
            ]
        },
        [("BTC", "x", "4h", 4, 0.125 / 4, 0.1875, 0.25, 1)],
    ),
    "realized_vol": Example(
        {
            BARS: [
                *(bar(at(n), exp(n % 2)) for n in (0, 1, 2, 3, 4, 5, 10)),
                bar(at(11), 0.0),
            ]
        },
        [
            ("BTC", at(5), 1.0, None),
            ("BTC", at(10), -1.0, sqrt(1.2)),
            ("BTC", at(11), None, None),
        ],
        where=f"ts_open >= {at(5)}",
    ),
    "dq_zero_volume": Example(
        ZERO_VOLUME_INPUTS, [("BTC", 0, "zero_volume", "warn", 0.0, "volume=0.0")]
    ),
    "dq_duplicate_bar": Example(
        ZERO_VOLUME_INPUTS, [("BTC", 0, "duplicate_bar", "error", 2.0, "count=2")]
    ),
    # A single outlier among n - 1 equal values has an absolute z-score of (n - 1) / sqrt(n).
    "dq_outlier_zscore": Example(
        panel(
            price_momentum_1=[-1.0, *[0.0] * 17],
            sentiment_mean=[None, 1.0, *[0.0] * 16],
        ),
        [("BTC", at(0), "price_outlier", "warn", -1.0, -17 / sqrt(18), NOW)],
    ),
    "dq_log_upsert": Example(
        CORRECTED_BAR_INPUTS,
        [(at(0), 0.0, NOW - 3 * DAY), (at(1), 0.0, NOW), (at(2), 4.5, NOW)],
        ("ts_open", "observed", "logged_at"),
    ),
    "dq_log_report": Example(
        CORRECTED_BAR_INPUTS,
        [("all", 3, 2, 1, 1), ("zero_volume", 2, 1, 1, 1), ("price_gap", 1, 1, 0, 1)]
        + [
            (name, 0, 0, 0, 0) for name in ("ohlc_invalid", "duplicate_bar", "time_gap")
        ],
    ),
    "dq_issue_count": Example(
        {
            BARS: [bar(0)],
            QUALITY_LOG: [{"asset": "BTC", "ts_open": n} for n in range(3)],
        },
        [(3,)],
    ),
    "panel_quality_flags": Example(
        {BARS: [bar(at(0)), bar(at(3), high=0.0), *(bar(at(n)) for n in range(4, 11))]},
        [
            ("BTC", at(0), [], False, False, True),
            ("BTC", at(3), ["ohlc_invalid", "time_gap"], True, True, True),
            *(("BTC", at(n), [], True, True, False) for n in range(4, 9)),
            ("BTC", at(9), [], True, False, False),
            ("BTC", at(10), [], False, False, False),
        ],
    ),
}

POSTS_AND_SCORES = {
    "reddit_asset_feeds": Example(
        {
            ASSET_UNIVERSE: [
                listed("A", 1, ["x"]),
                listed("B", 2, ["x", "y"]),
                listed("C", 3),
            ],
            REDDIT_SUBMISSIONS: [
                submission(0, subreddit="x", hot_rank=0, title="too short"),
                *(submission(n, subreddit="x", hot_rank=n) for n in range(1, 101)),
                submission(200, subreddit="y", id="fell", hot_rank=1),
                submission(201, subreddit="y", id="fell"),
            ],
        },
        [("A", 1, 100, 99), ("B", 1, 0, 0), ("C", 0, 0, 0)],
    ),
    "tweet_backfill_counts": Example(
        {
            ASSET_UNIVERSE: [
                listed("A", 1, keywords=["up"]),
                listed("B", 2),
                listed("C", 3),
            ],
            TWEETS_ARCHIVE: [
                tweet(1, NOW - DAY, raw_content=f"UP, b! {TEXT}"),
                tweet(2, NOW - DAY, raw_content=f"b {TEXT}", like_count=1),
                tweet(3, NOW - DAY, raw_content="", content="up"),
                tweet(4, NOW - DAY, raw_content=f"upward {TEXT}"),
                tweet(5, NOW, raw_content=f"up {TEXT}"),
            ],
        },
        [("A", 2, 1, 1), ("B", 2, 1, 0), ("C", 0, 0, 0)],
    ),
    "posts_retag": Example(
        {
            ASSET_UNIVERSE: COINS,
            POSTS: [
                post("a", at(0.9), text_body="btc and #solana"),
                post("b", text_body="btc_x"),
                post("c", text_body="nothing", asset=None),
                post("d", text_body="sol", **TWITTER),
                post("e", text_body="Btc!"),
            ],
        },
        [("reddit", "a", "BTC", "SOL", at(0)), ("reddit", "b", "BTC", None, at(0))],
    ),
    "asset_comentions": Example(
        {
            ASSET_UNIVERSE: COINS,
            POSTS: [
                post(text, text_body=text)
                for text in ("btc sol sol", "btc", "eth", "none")
            ],
        },
        [("SOL", "BTC", 1, 1, 2, 1.5)],
    ),
    "frequent_tags_approx": Example(
        {
            ASSET_UNIVERSE: COINS,
            POSTS: [post(1, text_body="$Btc $btc #up"), post(2, text_body="#UP $1x")],
        },
        [("$btc", 1, True), ("#up", 2, False)],
    ),
    "scoring_backlog": Example(
        {
            POSTS: [*map(post, "abcd"), post("short", text_body="x" * 19)],
            SCORING_RUNS: [run(), run("again"), run("other", "vader")],
            POST_SCORES: [
                score("a", 0.5, scored_at=5),
                score("b", None, scored_at=5),
                *(
                    score(post_id, None, run_id="again", scored_at=7)
                    for post_id in "ab"
                ),
                score("c", 0.5, run_id="unknown"),
                score("d", 0.5, run_id="other"),
            ],
        },
        [("b", 2, 7), ("c", 0, None), ("d", 0, None)],
        ("post_id", "failed_attempts", "last_attempt_at"),
    ),
    "scoring_run_audit": Example(
        {
            POSTS: [post("a"), post("b")],
            SCORING_RUNS: [run(), run("idle")],
            POST_SCORES: [
                score("a", 0.5),
                score("b", None),
                score("a", 0.1, **TWITTER),
                score("a", 0.1, run_id="unknown"),
            ],
        },
        [
            ("run-1", True, 2, 1, 1),
            ("idle", True, 0, 0, 0),
            ("unknown", False, 1, 0, 0),
        ],
        ("run_id", "registered", "posts_scored", "errors", "unknown_posts"),
    ),
    "model_agreement": Example(
        {
            POSTS: [post(n, asset=None) for n in range(3)],
            SCORING_RUNS: [run(), run("other", "Vader")],
            POST_SCORES: [score(n, x) for n, x in enumerate([0.05, 0.0, -0.05, 0.9])]
            + [
                score(n, y, run_id="other")
                for n, y in enumerate([0.25, 0.15, 0.05, -0.9])
            ],
        },
        [("Vader", "finbert", 3, 1.0, 0.15, 1 / 3)],
    ),
    "sentiment_weighted": Example(
        scored(
            (1, 0.5, {"upvotes": 3, "comments": -5, "shares": 4}),
            (1, -0.5, {"upvotes": -2, **TWITTER}),
        ),
        [
            ("reddit", 1, 1 + log(8), 0.5),
            ("twitter", 1, 1.0, -0.5),
            ("all", 2, 2 + log(8), 0.3),
        ],
        ("platform", "post_count", "weighted_post_count", "sentiment_weighted"),
    ),
    "platform_divergence": Example(
        scored(
            *((5, 0.5, {"post_ts": at(n)}) for n in range(3)),
            *((5 - n, 0.125, {"post_ts": at(n), **TWITTER}) for n in range(2)),
            (5, 0.0, {"post_ts": at(2), "platform": "telegram"}),
        ),
        [(at(0), 5, 5, 0.375, True), (at(1), 5, 4, 0.375, False)],
        ("ts_open", "reddit_posts", "twitter_posts", "divergence", "reliable"),
    ),
    "lexicon_induction": Example(
        {
            LEXICON: [
                {"token": "good", "valence": 2.0},
                {"token": "bad", "valence": -2.0},
            ],
            **scored(
                (20, 0.5, {"text_body": "Good, good"}),
                (20, -0.25, {"text_body": "bád"}),
                (19, 0.125, {"text_body": "rare"}),
            ),
        },
        [("good", 20, 0.1875, 2.0), ("bád", 20, -0.1875, None)],
    ),
}

RESEARCH = {
    "panel_profile": Example(
        panel(ret_1bar=[1.0, 2.0, 4.0, 9.0, None], ret_3bar=[5.0, *[None] * 4]),
        [
            ("BTC", "ret_1bar", 4, 1, 4.0, sqrt(38 / 3), 1.0, 3.0, 9.0),
            ("BTC", "ret_3bar", 1, 4, 5.0, None, 5.0, 5.0, 5.0),
            ("BTC", "ret_6bar", 0, 5, None, None, None, None, None),
        ],
        where="feature LIKE 'ret__bar'",
    ),
    "feature_correlations": Example(
        panel(
            bull_ratio=[1.0, 2.0, 3.0, 9.0, None],
            bear_ratio=[1.0, 3.0, 2.0, 0.0, 5.0],
            bar_range=[0.1] * 5,
            sentiment_quality=["high", "high", "high", "low", "high"],
        ),
        [
            ("bar_range", "bear_ratio", 4, None),
            ("bar_range", "bull_ratio", 3, None),
            ("bear_ratio", "bull_ratio", 3, 0.5),
        ],
        where="n > 0",
    ),
    "signal_ols": Example(
        panel(
            sentiment_mean=[1.0, 2.0, 3.0],
            ret_1bar=[1.0, 3.0, 2.0],
            ret_3bar=[4.0] * 3,
            ret_6bar=[1.0, 2.0, None],
        ),
        [
            ("BTC", "sentiment_mean", "ret_1bar", 3, 0.5, 1.0, 0.25, sqrt(0.75)),
            ("BTC", "sentiment_mean", "ret_3bar", 3, 0.0, 4.0, None, 0.0),
        ],
    ),
    "signal_rank_ic": Example(
        panel(
            bars=[0] * 5 + [1] * 4,
            asset="ABCDEABCD",
            sentiment_mean=[1.0, 2.0, 2.0, 4.0, 5.0, 1.0, 2.0, 3.0, 4.0],
            ret_1bar=[1.0, 2.0, 3.0, 4.0, 50.0, 1.0, 2.0, 3.0, 4.0],
        ),
        [("sentiment_mean", "ret_1bar", at(0), 5, sqrt(0.95))],
    ),
    "signal_quintile_returns": Example(
        panel(
            bars=[0] * 6 + [1] * 5 + [2] * 4,
            asset="FEDCBAABCDEABCD",
            sentiment_velocity_1=[0.0] * 15,
            ret_1bar=[6.0, 5.0, 4.0, 3.0, 2.0, 1.0, *[0.0] * 5, *[9.0] * 4],
        ),
        [
            ("ret_1bar", 1, 2, 3, 0.75, 1.5 / sqrt(2)),
            *(
                ("ret_1bar", q, 2, 2, (q + 1) / 2, (q + 1) / sqrt(2))
                for q in range(2, 6)
            ),
        ],
    ),
    "signal_lead_lag": Example(
        panel(
            bars=[0, 1, 2, 12, 13, 14],
            sentiment_mean=[1.0, 2.0, 3.0, 9.0, 1.0, 5.0],
            price_momentum_1=[None, None, None, 1.0, 3.0, 2.0],
            sentiment_quality=["high"] * 3 + ["low"] * 3,
        ),
        [("BTC", 12, 3, 0.5)],
    ),
    "signal_rolling_correlation": Example(
        panel(
            bars=[*range(10), 42, 44],
            sentiment_mean=range(12),
            ret_1bar=range(0, 24, 2),
        ),
        [(at(8), 9, None), (at(9), 10, 2.0), (at(42), 10, 2.0), (at(44), 9, None)],
        ("ts_open", "n", "slope"),
        f"ts_open >= {at(8)}",
    ),
    "sentiment_event_study": Example(
        panel(
            bars=[0, 0, 2, 2, 13],
            asset="ABABA",
            sentiment_velocity_1=[0.5, -0.49, 0.9, 0.0, 0.0],
            price_momentum_1=[0.3, 0.1, -0.1, 0.5, 1.0],
            sentiment_quality=["high", "high", "low", "high", "high"],
        ),
        [("surge", 0, 1, 0.1, 0.1), ("surge", 2, 1, -0.3, -0.2)],
    ),
    "walk_forward_forecast": Example(
        panel(
            bars=[*range(11), 10.5],
            sentiment_mean=[*range(10), 20, 0],
            ret_1bar=[*range(1, 21, 2), -5, 7],
        ),
        [("BTC", at(10), 10, 41.0, 10.0, -5.0), ("BTC", at(10.5), 10, 1.0, 10.0, 7.0)],
    ),
    "post_price_reaction": Example(
        {
            BARS: [bar(at(0), 2.0), bar(at(6), 8.0)],
            POSTS: [
                post(n, ts) for n, ts in enumerate([at(1) - 1, at(1), at(3) - 1, at(3)])
            ],
        },
        [("0", None, None), ("1", 2.0, log(4)), ("2", 2.0, log(4)), ("3", None, None)],
        ("post_id", "price_before", "ret_24h"),
    ),
    "author_track_record": Example(
        {
            BARS: [bar(at(0), 1.0), bar(at(6), exp(1))],
            **scored(
                *(
                    (n, x, {"author": "x"})
                    for n, x in [(3, 0.05), (2, -0.05), (1, 0.04)]
                ),
                (4, 0.5, {"author": "X"}),
            ),
        },
        [("reddit", "x", 5, 3, 0.6, 0.2)],
    ),
    "model_signal_comparison": Example(
        {
            BARS: [
                bar(at(n), exp(log_price))
                for n, log_price in enumerate([0, 1, 4, 6, 0])
            ],
            **scored(
                *((5 if n < 3 else 4, n / 10, {"post_ts": at(n)}) for n in range(4))
            ),
        },
        [("finbert", "all", 3, 1, 0.5, 5.0), ("finbert", "reddit", 3, 1, 0.5, 5.0)],
    ),
}

ONLY_BTC = [{"asset": "BTC", "priority": 1, "subreddits": ["Bitcoin"]}]

END_TO_END = {
    # The incremental run skips a late-arriving bar inside a gap; the final backfill ingests it.
    "ingest_schedule": Example(
        {
            ASSET_UNIVERSE: ONLY_BTC,
            CANDLE_PAGES: [
                page(1, candle(at(0)), candle(at(3)), fetched_at=NOW - 2 * DAY),
                page(2, candle(at(1)), candle(at(4)), fetched_at=NOW - 2 * DAY + 1),
            ],
            REDDIT_SUBMISSIONS: [
                submission(1, selftext="btc", fetched_at=NOW - 4 * HOUR)
            ],
            TWEETS_ARCHIVE: [
                tweet(days, NOW - days * DAY, fetched_at=0) for days in (17, 16, 0)
            ],
            TWEETS_API: [tweet(1, id=17), tweet(2, fetched_at=0), tweet(3)],
        },
        [
            (NOW - 2 * DAY, "BTC", 2, 0, 1, 1, 2, 1),
            (NOW - 4 * HOUR, "BTC", 1, 1, 1, 1, 3, 1),
            (NOW, "BTC", 4, 0, 2, 0, 4, 1),
        ],
    ),
    # The per-subreddit limit drops the lowest-scoring of 101 submissions in a subreddit configured
    # for an asset, but not in a general subreddit.
    "ingest_heads": Example(
        {
            ASSET_UNIVERSE: ONLY_BTC,
            CANDLE_PAGES: [page(1, candle(at(0)), candle(at(3)))],
            REDDIT_SUBMISSIONS: [
                submission(
                    offset + n, selftext="btc", score=2 if n else 1, subreddit=subreddit
                )
                for offset, subreddit in ((0, "Bitcoin"), (200, "bitcoin"))
                for n in range(101)
            ],
            TWEETS_ARCHIVE: [
                tweet(seq, NOW - DAY, id=1, raw_content=f"{TEXT} btc", like_count=likes)
                for seq, likes in ((1, 1), (2, 1000))
            ],
        },
        [("BTC", 2, 2, 1, 202, 1, 201, 1, 1402, 1401)],
    ),
    "store_live_views": Example(
        {
            BARS: [bar(at(0), 1.0)],
            PRIOR_PANEL: [panel_row(at(-1), post_count=2, has_price=False)],
            CANDLE_PAGES: [page(1, candle(at(1), 3.0))],
            **scored((5, 0.5, {})),
        },
        [
            (1, "BTC", at(0), 1.0, 0, 1, 0, 1, 0, 2.0, at(-1), at(-1)),
            (2, "BTC", at(1), 3.0, 0, 3, 2, 1, 0, 2.0, at(-1), at(1)),
            (3, "BTC", at(1), 3.0, 1, 3, 2, 2, 1, 3.5, at(-1), at(1)),
        ],
    ),
}

EXAMPLES = PRICES_AND_QUALITY | POSTS_AND_SCORES | RESEARCH | END_TO_END


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    landing_folders = {
        query: LandingFolder(spark, tmp_path_factory.mktemp(query))
        for query in EXAMPLES
    }

    def check_query(query):
        example = EXAMPLES[query]
        for schema, rows in example.tables.items():
            landing_folders[query].deliver(schema, rows)
        result_df = QUERIES[query](spark, landing_folders[query].root)
        assert_same_rows(
            result_df.filter(example.where).select(*example.columns), example.expected
        )

    return run_checks_concurrently(check_query, EXAMPLES)


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_calculated_result(comparisons, query):
    comparisons[query].result()
