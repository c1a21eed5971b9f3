"""Synthetic input tables covering the edge cases that the schemas allow.

Values come from small pools, so ties, duplicates and key collisions are common. Every optional
column is sometimes null. Timestamps include unaligned, pre-1970 and future values, and fall on
both sides of partition and time bucket (`STRETCH_SECONDS`) boundaries.
"""

from __future__ import annotations

import random
from datetime import datetime, timezone

from marketpanel.operators.series import STRETCH_SECONDS
from marketpanel.queries.snapshot import AS_OF
from marketpanel.settings import BAR_SECONDS, DAY, INTERVAL_SECONDS
from marketpanel.sources import schemas
from tests.helpers import LandingFolder

SCHEMAS = (
    schemas.ASSET_UNIVERSE,
    schemas.LEXICON,
    schemas.SCORING_RUNS,
    schemas.CANDLE_PAGES,
    schemas.REDDIT_SUBMISSIONS,
    schemas.REDDIT_COMMENTS,
    schemas.TWEETS_ARCHIVE,
    schemas.TWEETS_API,
    schemas.BARS,
    schemas.POSTS,
    schemas.POST_SCORES,
    schemas.PRIOR_PANEL,
)

UNIVERSE = [
    {
        "asset": "WUXC",
        "priority": 7,
        "subreddits": ["wux", "mart", "wux"],
        "keywords": ["WUX C"],
    },
    {
        "asset": "GAR",
        "priority": -2,
        "subreddits": ["mart"],
        "keywords": [*"vwxyz", "$GAR"],
    },
    {"asset": "WUX", "priority": 3, "subreddits": [], "keywords": None},
    {
        "asset": "SKY",
        "priority": 9,
        "subreddits": ["Mart", "void"],
        "keywords": ["a.b", "#sky"],
    },
    {"asset": "MUTE", "priority": 11, "subreddits": [], "keywords": []},
]
ASSETS = ["GAR", "GAR", "WUX", "gar", "SKY", "É", ""]
WORDS = [
    *"gar $GAR #garden $wuxc WUX wuxc_ éwux 𝐀gar 🚀gar gar² #sky #skyline $$sky a.b axb x".split(),
    *"good GOOD bad Élite flat 42 #Tag #tag $1 ## !!!!!!!!!!!!!!!!!!!!!!".split(),
    *("wux c", "\n", "\t", "\xa0", "\u3000", "", "good " * 300),
]
LEXICON = {"good": 3.5, "bad": -2.25, "élite": 0.75, "flat": 0.0, "42": -0.5}
PRICES = [1.0, 1.0, 2.0, 3.0, 3.5, 0.33, 0.25, 0.0, -1.0, 4e-7, 5e8]
SCORES = [0.05, -0.05, 0.0, 0.04, 0.5, -0.5, 1.0, -0.875]
COUNTS = [0, 1, 2, 2, 7, -3, 900]


class EdgeCaseTables:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def deliver_to(self, landing: LandingFolder) -> None:
        tables = {
            schemas.ASSET_UNIVERSE: UNIVERSE,
            schemas.LEXICON: [{"token": t, "valence": v} for t, v in LEXICON.items()],
            schemas.SCORING_RUNS: self.stored(schemas.SCORING_RUNS, self.run, 12),
            schemas.CANDLE_PAGES: self.landed(schemas.CANDLE_PAGES, self.page, 120),
            schemas.REDDIT_SUBMISSIONS: self.landed(
                schemas.REDDIT_SUBMISSIONS, self.reddit, 250
            ),
            schemas.REDDIT_COMMENTS: self.landed(
                schemas.REDDIT_COMMENTS, self.reddit, 250
            ),
            schemas.TWEETS_ARCHIVE: self.landed(
                schemas.TWEETS_ARCHIVE, self.tweet, 400
            ),
            schemas.TWEETS_API: self.landed(schemas.TWEETS_API, self.tweet, 400),
            schemas.BARS: self.stored(schemas.BARS, self.bar, 1500),
            schemas.POSTS: self.stored(schemas.POSTS, self.post, 3000),
            schemas.POST_SCORES: self.stored(schemas.POST_SCORES, self.score, 12000),
            schemas.PRIOR_PANEL: self.stored(schemas.PANEL, self.panel_row, 3000),
        }
        for schema, rows in tables.items():
            landing.deliver(schema, rows)

    def with_nulls(self, schema, row: dict) -> dict:
        return {
            name: (
                row.get(name)
                if name in schema.required or self.random.random() > 0.08
                else None
            )
            for name in schema.columns
        }

    def stored(self, schema, make_row, count: int) -> list[dict]:
        rows = (self.with_nulls(schema, make_row()) for _ in range(count))
        return list(
            {tuple(row[name] for name in schema.key): row for row in rows}.values()
        )

    def landed(self, schema, make_row, count: int) -> list[dict]:
        fetch_times = [AS_OF, AS_OF - 1, AS_OF - 3 * DAY, AS_OF - 90 * DAY]
        rows = [
            self.with_nulls(
                schema, {**make_row(), "seq": seq, "fetched_at": self.pick(fetch_times)}
            )
            for seq in range(-3, count)
        ]
        rows += self.random.sample(rows, count // 10)
        return self.random.sample(rows, len(rows))

    def bar_time(self, step: int = BAR_SECONDS) -> int:
        base_ts = self.pick([AS_OF, AS_OF, AS_OF - AS_OF % STRETCH_SECONDS])
        if step >= BAR_SECONDS and self.random.random() < 0.06:
            base_ts = self.pick([0, AS_OF - 365 * DAY, AS_OF - 30 * DAY])
        jitter = self.pick([0] * 25 + [1, 180])
        return base_ts - base_ts % step + self.random.randint(-22, 4) * step + jitter

    def moment(self) -> float:
        recent_ts = AS_OF - self.pick(
            [0, 3600, 3601, 4 * 3600, 4 * 3600 + 1, 10 * 3600]
        )
        return self.pick([recent_ts, self.bar_time()]) + self.pick(
            [0, 0, -1, 0.75, -0.25]
        )

    def text(self) -> str:
        words = self.random.choices(WORDS, k=self.pick([1, 5, 9]))
        return self.pick([" ", " ", "", "-"]).join(words)

    def series(self) -> dict:
        return {
            "asset": self.pick(ASSETS),
            "exchange": self.pick(["binance"] * 5 + ["Binance", "other"]),
            "bar_interval": self.pick(["4h"] * 12 + [*INTERVAL_SECONDS, "2h", "4H"]),
        }

    def candle(self, step: int) -> list | None:
        open_ms = self.bar_time(step) * 1000.0 + self.pick([0, 0, 999])
        complete = [open_ms, *self.random.choices(PRICES, k=5)]
        with_nulls = [
            None if self.random.random() < 0.3 else value for value in complete
        ]
        return self.pick(
            [complete] * 8 + [[*complete, None], complete[:5], [], None, with_nulls]
        )

    def page(self) -> dict:
        series = {**self.series(), "asset": self.pick([*ASSETS, "NEW"])}
        step = INTERVAL_SECONDS.get(series["bar_interval"], BAR_SECONDS)
        return {
            **series,
            "candles": [self.candle(step) for _ in range(self.pick([0, 3, 12]))],
        }

    def bar(self) -> dict:
        series = self.series()
        step = INTERVAL_SECONDS.get(series["bar_interval"], BAR_SECONDS)
        ts_open = self.bar_time(step)
        ts_close = ts_open - ts_open % step + step - 1
        times = {
            "ts_open": ts_open,
            "ts_close": ts_close,
            "ingested_at": ts_close + self.pick(COUNTS),
        }
        prices = {name: self.pick(PRICES) for name in schemas.PRICES}
        return {**series, **times, **prices, "trade_count": self.pick(COUNTS)}

    def reddit(self) -> dict:
        def make_id() -> str:
            return self.pick(["", "", "", "c_", "É", "🚀", "Ａ"]) + str(
                self.random.randrange(25)
            )

        return {
            **{name: make_id() for name in ("id", "parent_id", "submission_id")},
            **{name: self.text() for name in ("title", "selftext", "body")},
            **{
                n: self.pick(COUNTS)
                for n in ("score", "num_comments", "hot_rank", "sibling_rank")
            },
            "subreddit": self.pick(["mart", "mart", "Mart", "wux", "else"]),
            "created_utc": self.moment(),
            "author": self.pick(["ann", "Ann", ""]),
            "reply_depth": self.pick([0, 0, 1]),
        }

    def tweet(self) -> dict:
        metric_columns = ("like_count", "reply_count", "retweet_count")
        return {
            **{name: self.text() for name in ("content", "tweet_text")},
            **{name: self.pick(COUNTS) for name in metric_columns},
            "raw_content": self.pick(["", self.text()]),
            "query_asset": self.pick(ASSETS),
            "id": self.random.randrange(-5, 150),
            "created_at": datetime.fromtimestamp(self.moment(), timezone.utc),
            "lang": self.pick(["en"] * 6 + ["EN", "de"]),
            "is_retweet": self.random.random() < 0.1,
            "tweet_user": {"username": self.pick(["ann", None])},
            "author_id": self.pick(COUNTS),
            "public_metrics": {
                name: self.pick([*COUNTS, None]) for name in metric_columns
            },
        }

    def post_key(self) -> dict:
        platform = self.pick(["reddit", "twitter", "telegram"])
        return {"platform": platform, "post_id": str(self.random.randrange(1200))}

    def post(self) -> dict:
        return {
            **self.post_key(),
            **{name: self.pick(COUNTS) for name in ("upvotes", "comments", "shares")},
            "asset": self.pick([*ASSETS, "UNPRICED"]),
            "source": "somewhere",
            "post_ts": int(self.moment()),
            "text_body": self.text(),
            "author": self.pick(
                ["ann", "Ann", "", f"user{self.random.randrange(400)}"]
            ),
            "is_original": self.random.random() < 0.7,
            "ingested_at": AS_OF - 4 * DAY + self.pick([-9, -1, 0, 0, 0, 1]),
        }

    def run(self) -> dict:
        run_number = self.random.randrange(7)
        return {
            "run_id": f"run-{run_number}",
            "model_name": ["finbert", "vader", "finbert", "llm"][run_number % 4],
            "model_version": "1",
            "started_at": AS_OF - run_number,
            "completed_at": AS_OF,
            "params_json": "{}",
        }

    def score(self) -> dict:
        return {
            **self.post_key(),
            "run_id": f"run-{self.random.randrange(1, 8)}",
            "compound": self.pick(SCORES),
            "scored_at": AS_OF - 4 * DAY + self.pick([-60 * DAY, -1, 0, 0, 0, 1]),
        }

    def panel_row(self) -> dict:
        asset = self.pick([*ASSETS, "FLAT", "MORE"])
        metrics = {
            name: round(
                self.random.gauss(0, self.pick([0.4] * 60 + [9])), self.pick([1, 3])
            )
            for name, dtype in schemas.PANEL.columns.items()
            if dtype == "double"
        }
        if asset == "FLAT":
            metrics |= {"sentiment_mean": 0.1, "ret_3bar": 0.3}
        return {
            **metrics,
            **{
                flag: self.random.random() < 0.97
                for flag in ("has_price", "has_sentiment")
            },
            "asset": asset,
            "ts_open": self.bar_time(),
            "post_count": self.pick(COUNTS),
            "sentiment_quality": self.pick(["high"] * 20 + ["low", "High", "high "]),
            "updated_at": 1,
        }
