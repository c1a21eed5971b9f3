"""Schema definitions for all raw payloads and stored tables.

Times are UTC epoch seconds unless typed as timestamps. Null is valid data wherever a column is
not required: it means an untagged post or a bar without sentiment, and is never read as zero.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from marketpanel.settings import INTERVAL_SECONDS


@dataclass(frozen=True, eq=False)
class Schema:
    """Column names and types for a dataset. Columns in `required` are non-nullable."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...]

    def only(self, *names: str) -> Schema:
        """Return a schema for the same dataset, projected to the given columns."""
        required = tuple(name for name in self.required if name in names)
        return Schema(self.name, {name: self.columns[name] for name in names}, required)


@dataclass(frozen=True, eq=False)
class TableSchema(Schema):
    """Schema of a stored table with one row per `key`, optionally partitioned by `time_column`.

    `defaults` are SQL literals for columns missing from incoming rows. `notes` are internal
    metadata columns, such as a bar's arrival sequence number, which reads exclude by default.
    `lanes` are values of the key column `lane_column`; each is stored in separate partitions.
    `write_options` are passed to Spark's Parquet writer.
    """

    key: tuple[str, ...]
    time_column: str | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, str] = field(default_factory=dict)
    lane_column: str | None = None
    lanes: tuple[str, ...] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def file_columns(self) -> dict[str, str]:
        return {**self.columns, **self.notes}

    @property
    def file_order(self) -> tuple[str, ...]:
        """Sort columns for data files, chosen to enable data skipping on asset and key filters."""
        sort_by_asset = self.time_column is not None and "asset" in self.columns
        leading_columns = ("asset", self.time_column) if sort_by_asset else ()
        return tuple(dict.fromkeys((*leading_columns, *self.key)))


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def typed_columns(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to the same data type."""
    return dict.fromkeys(names, data_type)


SERIES_KEY = ("asset", "exchange", "bar_interval")
BAR_KEY = (*SERIES_KEY, "ts_open")
POST_KEY = ("platform", "post_id")
PANEL_KEY = ("asset", "ts_open")
# Join and grouping key for posts. Sorts are much faster with the high-cardinality column first.
POST_LOOKUP_KEY = ("post_id", "platform")

OHLCV = ("open", "high", "low", "close", "volume")
PRICES = (*OHLCV, "volume_usd")
SCORES = ("score_positive", "score_negative", "score_neutral", "compound")

# Feature columns, mapped to their lead or lag in bars.
RETURNS = {"ret_1bar": 1, "ret_3bar": 3, "ret_6bar": 6, "ret_12bar": 12}
MOMENTUM_LAGS = {"price_momentum_1": 1, "price_momentum_6": 6}
VELOCITY_LAGS = {
    "sentiment_velocity_1": 1,
    "sentiment_velocity_3": 3,
    "sentiment_velocity_6": 6,
}

PRICE_FEATURES = ("log_volume", *MOMENTUM_LAGS, "realized_vol_6", "bar_range")
SENTIMENT_CHANGES = (*VELOCITY_LAGS, "sentiment_accel_1")
POLARITY = ("bull_ratio", "bear_ratio", "controversy_score")
SIGNALS = ("sentiment_mean", "sentiment_weighted", *SENTIMENT_CHANGES, *POLARITY)

# Small per-deployment configuration tables.

ASSET_UNIVERSE = Schema(
    name="asset_universe",
    columns={
        "asset": "string",
        "priority": "bigint",
        **typed_columns("array<string>", "subreddits", "keywords"),
    },
    required=("asset", "priority", "subreddits"),
)

LEXICON = Schema(
    name="sentiment_lexicon",
    columns={"token": "string", "valence": "double"},
    required=("token", "valence"),
)

# Raw payloads. `seq` is the arrival sequence number: higher is later, equal values are duplicates.

_ENVELOPE = typed_columns("bigint", "seq", "fetched_at")
_TWEET = {
    **_ENVELOPE,
    "query_asset": "string",
    "id": "bigint",
    "created_at": "timestamp",
    "lang": "string",
    "is_retweet": "boolean",
}
_TWEET_COUNTS = typed_columns("bigint", "like_count", "reply_count", "retweet_count")

CANDLE_PAGES = Schema(
    name="candle_pages",
    columns={
        **_ENVELOPE,
        **typed_columns("string", *SERIES_KEY),
        "candles": "array<array<double>>",
    },
    required=(*_ENVELOPE, *SERIES_KEY),
)

REDDIT_SUBMISSIONS = Schema(
    name="reddit_submissions",
    columns={
        **_ENVELOPE,
        **typed_columns("string", "subreddit", "id", "title", "selftext"),
        "created_utc": "double",
        "author": "string",
        **typed_columns("bigint", "score", "num_comments", "hot_rank"),
    },
    required=(*_ENVELOPE, "subreddit"),
)

REDDIT_COMMENTS = Schema(
    name="reddit_comments",
    columns={
        **_ENVELOPE,
        **typed_columns("string", "subreddit", "submission_id", "id", "parent_id"),
        **typed_columns("bigint", "reply_depth", "sibling_rank"),
        "body": "string",
        "created_utc": "double",
        "author": "string",
        "score": "bigint",
    },
    required=(*_ENVELOPE, "subreddit", "submission_id"),
)

TWEETS_ARCHIVE = Schema(
    name="tweets_archive",
    columns={
        **_TWEET,
        **typed_columns("string", "raw_content", "content"),
        "tweet_user": "struct<username string>",
        **_TWEET_COUNTS,
    },
    required=(*_ENVELOPE, "query_asset"),
)

TWEETS_API = Schema(
    name="tweets_api",
    columns={
        **_TWEET,
        "tweet_text": "string",
        "author_id": "bigint",
        "public_metrics": f"struct<{to_ddl(_TWEET_COUNTS)}, quote_count bigint>",
    },
    required=(*_ENVELOPE, "query_asset"),
)

# Store tables.

BARS = TableSchema(
    name="ohlcv_raw",
    columns={
        **typed_columns("string", *SERIES_KEY),
        **typed_columns("bigint", "ts_open", "ts_close"),
        **typed_columns("double", *PRICES),
        **typed_columns("bigint", "trade_count", "ingested_at"),
    },
    required=(*BAR_KEY, "ts_close", *OHLCV, "ingested_at"),
    key=BAR_KEY,
    time_column="ts_open",
    notes=typed_columns("bigint", "seq", "candle_index"),
    lane_column="bar_interval",
    lanes=tuple(INTERVAL_SECONDS),
)

POSTS = TableSchema(
    name="social_posts_raw",
    columns={
        **typed_columns("string", "post_id", "platform", "asset", "source"),
        "post_ts": "bigint",
        **typed_columns("string", "text_body", "author"),
        **typed_columns("bigint", "upvotes", "comments", "shares"),
        "is_original": "boolean",
        "ingested_at": "bigint",
    },
    required=(*POST_KEY, "post_ts", "text_body", "ingested_at"),
    key=POST_LOOKUP_KEY,
    time_column="post_ts",
    defaults={"upvotes": "0", "comments": "0", "shares": "0", "is_original": "true"},
    notes={"source_rank": "int", "seq": "bigint"},
)

SCORING_RUNS = TableSchema(
    name="scoring_runs",
    columns={
        **typed_columns("string", "run_id", "model_name", "model_version"),
        **typed_columns(
            "bigint", "started_at", "completed_at", "posts_scored", "errors"
        ),
        "params_json": "string",
    },
    required=("run_id", "model_name", "started_at"),
    key=("run_id",),
)

POST_SCORES = TableSchema(
    name="post_sentiment",
    columns={
        **typed_columns("string", *POST_KEY, "run_id"),
        **typed_columns("double", *SCORES),
        "scored_at": "bigint",
    },
    required=(*POST_KEY, "run_id", "scored_at"),
    key=(*POST_LOOKUP_KEY, "run_id"),
    time_column="scored_at",
)

SENTIMENT_BARS = TableSchema(
    name="sentiment_bars",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        **typed_columns("string", "platform", "model_name"),
        "post_count": "bigint",
        "weighted_post_count": "double",
        **typed_columns(
            "double", "sentiment_mean", "sentiment_median", "sentiment_std"
        ),
        **typed_columns("double", "sentiment_weighted", *SENTIMENT_CHANGES, *POLARITY),
        "computed_at": "bigint",
    },
    required=(*PANEL_KEY, "platform", "model_name", "computed_at"),
    key=(*PANEL_KEY, "platform", "model_name"),
    time_column="ts_open",
)

PANEL = TableSchema(
    name="research_panel",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        **typed_columns("double", *PRICES, *RETURNS, *PRICE_FEATURES),
        "post_count": "bigint",
        **typed_columns("double", *SIGNALS),
        **typed_columns("boolean", "has_price", "has_sentiment"),
        "sentiment_quality": "string",
        "updated_at": "bigint",
    },
    required=(*PANEL_KEY, "updated_at"),
    key=PANEL_KEY,
    time_column="ts_open",
    defaults={"has_price": "false", "has_sentiment": "false"},
)

QUALITY_LOG = TableSchema(
    name="data_quality_log",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        **typed_columns("string", "check_name", "severity", "detail"),
        "logged_at": "bigint",
    },
    required=(*PANEL_KEY, "check_name", "severity", "logged_at"),
    key=(*PANEL_KEY, "check_name"),
    time_column="ts_open",
    notes=typed_columns("double", "observed", "z_score"),
)

STORE_TABLES = (
    BARS,
    POSTS,
    SCORING_RUNS,
    POST_SCORES,
    SENTIMENT_BARS,
    PANEL,
    QUALITY_LOG,
)

# A panel imported from an earlier study.
PRIOR_PANEL = Schema("prior_panel", PANEL.columns, PANEL.required)

# All valid candles as received, without deduplicating by bar.
ACCEPTED_CANDLES = TableSchema(
    name="accepted_candles",
    columns={
        **typed_columns("bigint", "seq", "candle_index", "fetched_at"),
        **typed_columns("string", *SERIES_KEY),
        **typed_columns("bigint", "ts_open", "ts_close"),
        **typed_columns("double", *PRICES),
    },
    required=("seq", "candle_index", "fetched_at", *BAR_KEY),
    key=("seq", "candle_index"),
    time_column="fetched_at",
)

# All successful scores joined to their posts. `asset` is null for scores with no matching post.
SCORES_BY_POST_TIME = TableSchema(
    name="scores_by_post_time",
    columns={
        **typed_columns("string", *POST_LOOKUP_KEY, "run_id", "asset"),
        "compound": "double",
        **typed_columns(
            "bigint",
            "scored_at",
            "post_ts",
            "upvotes",
            "comments",
            "shares",
            "ingested_at",
        ),
    },
    required=(*POST_KEY, "run_id", "compound", "scored_at", "post_ts"),
    key=POST_SCORES.key,
    time_column="post_ts",
)

# Sentiment bar history. Each version is valid from `known_from` to `known_until` (exclusive).
SENTIMENT_VINTAGES = TableSchema(
    name="sentiment_vintages",
    columns={
        **typed_columns("string", "asset", "model_name"),
        **typed_columns(
            "bigint", "ts_open", "known_from", "known_until", "version", "post_count"
        ),
        "sentiment_mean": "double",
    },
    required=(*PANEL_KEY, "model_name", "known_from"),
    key=(*PANEL_KEY, "model_name", "known_from"),
    time_column="ts_open",
)

# Landing files ingested by each job, covering data from `since` onward.
CONSUMED_FILES = TableSchema(
    name="consumed_files",
    columns={**typed_columns("string", "job", "file", "edition"), "since": "bigint"},
    required=("job", "file", "edition", "since"),
    key=("job", "file", "edition", "since"),
)

# Price series whose latest load was rejected.
FAILED_ASSETS = TableSchema(
    name="failed_assets",
    columns={
        **typed_columns("string", *SERIES_KEY, "reason"),
        **typed_columns("bigint", "bad_candles", "failed_at"),
    },
    required=(*SERIES_KEY, "reason"),
    key=SERIES_KEY,
)

# Quarantine tables: rejected records, stored in full with the rejection reason.

REJECTED_CANDLES = TableSchema(
    name="rejected_candles",
    columns={
        **typed_columns("bigint", "seq", "candle_index", "fetched_at"),
        **typed_columns("string", *SERIES_KEY, "reject_reason"),
        "candle": "array<double>",
    },
    required=("seq", "candle_index", "fetched_at", "reject_reason"),
    key=("seq", "candle_index"),
    time_column="fetched_at",
)

REJECTED_POSTS = TableSchema(
    name="rejected_posts",
    columns={
        "source_table": "string",
        **_ENVELOPE,
        **typed_columns("string", "native_id", "reject_reason"),
        "text_length": "bigint",
        "payload": "string",
    },
    required=("source_table", *_ENVELOPE, "reject_reason"),
    key=("source_table", "seq"),
    time_column="fetched_at",
)

REJECTED_ROWS = TableSchema(
    name="rejected_rows",
    columns=typed_columns("string", "source_table", "reject_reason", "payload"),
    required=("source_table", "reject_reason", "payload"),
    key=("source_table", "payload"),
)

QUARANTINE_TABLES = (REJECTED_CANDLES, REJECTED_POSTS, REJECTED_ROWS)
