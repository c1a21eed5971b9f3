"""Schemas of the tables that streaming jobs maintain alongside the store's core tables."""

from marketpanel.operators.audience import VOLUME_TOTALS
from marketpanel.operators.candles import ARRIVAL_ORDER
from marketpanel.operators.tallies import TALLY_KEY, TALLY_SUMS
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    OHLCV,
    PANEL_KEY,
    POST_KEY,
    SERIES_KEY,
    TableSchema,
    typed_columns,
)

PRICE_BOARD = TableSchema(
    name="price_board",
    columns={
        **typed_columns("string", *SERIES_KEY),
        "ts_open": "bigint",
        **typed_columns("double", *OHLCV),
        "seq": "bigint",
        "finished": "boolean",
    },
    required=SERIES_KEY,
    key=SERIES_KEY,
)

WATCHED_CLOSES = TableSchema(
    name="watched_closes",
    columns={"asset": "string", "ts_open": "bigint", "close": "double"},
    required=PANEL_KEY,
    key=PANEL_KEY,
    time_column="ts_open",
)

GAP_ALERTS = TableSchema(
    name="gap_alerts",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        "check_name": "string",
        "previous_ts": "bigint",
        "observed": "double",
    },
    required=(*PANEL_KEY, "check_name"),
    key=(*PANEL_KEY, "check_name"),
    time_column="ts_open",
)

POST_VOLUME = TableSchema(
    name="post_volume",
    columns={
        "asset": "string",
        **typed_columns("bigint", "window_start", *VOLUME_TOTALS),
    },
    required=("asset", "window_start"),
    key=("asset", "window_start"),
    time_column="window_start",
)

LIVE_SENTIMENT = TableSchema(
    name="live_sentiment_bars",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        "platform": "string",
        "post_count": "bigint",
        **typed_columns(
            "double", "sentiment_mean", "sentiment_median", "sentiment_std"
        ),
        **typed_columns("double", "bull_ratio", "bear_ratio"),
    },
    required=(*PANEL_KEY, "platform"),
    key=(*PANEL_KEY, "platform"),
    time_column="ts_open",
)

CURRENT_SCORES = TableSchema(
    name="current_scores",
    columns={
        **typed_columns("string", *POST_KEY, "model_name", "run_id"),
        "compound": "double",
        **typed_columns("bigint", "scored_at", "attempts", "failures"),
    },
    required=(*POST_KEY, "model_name"),
    key=(*POST_LOOKUP_KEY, "model_name"),
    time_column="last_attempt_at",
    notes={"last_attempt_at": "bigint"},
)

LIVE_PANEL = TableSchema(
    name="live_panel",
    columns={
        "asset": "string",
        "ts_open": "bigint",
        "close": "double",
        "post_count": "bigint",
        "sentiment_mean": "double",
        "sentiment_quality": "string",
    },
    required=PANEL_KEY,
    key=PANEL_KEY,
    time_column="ts_open",
    notes={"score_sum": "double", **typed_columns("bigint", *ARRIVAL_ORDER)},
)

COUNTED_TWEETS = TableSchema(
    name="live_panel_tweets",
    columns={
        **typed_columns("string", "post_id", "asset"),
        **typed_columns("bigint", "ts_open", "seq"),
        "compound": "double",
    },
    required=("post_id", *PANEL_KEY),
    key=("post_id",),
    time_column="ts_open",
)


def tallies_of(stream: str) -> TableSchema:
    """Return the schema for a stream's post counts and weights per sentiment bar and score."""
    bar_columns = {
        "asset": "string",
        "ts_open": "bigint",
        **typed_columns("string", "platform", "model_name"),
    }
    columns = {**bar_columns, "compound": "double", **TALLY_SUMS}
    return TableSchema(f"{stream}_tallies", columns, TALLY_KEY, TALLY_KEY, "ts_open")


def runs_of(stream: str) -> TableSchema:
    """Return the schema for a stream's scoring runs and the batch time each was first seen."""
    columns = {**typed_columns("string", "run_id", "model_name"), "known": "bigint"}
    return TableSchema(f"{stream}_runs", columns, ("run_id",), ("run_id",))


def waiting_scores_of(stream: str) -> TableSchema:
    """Return the schema for scores that a stream buffers until their run is registered."""
    key = (*POST_LOOKUP_KEY, "run_id")
    columns = {
        **typed_columns("string", *key),
        "scored_at": "bigint",
        "compound": "double",
    }
    return TableSchema(f"{stream}_waiting_scores", columns, key, key)


STREAM_TABLES = (
    *(
        build_schema(stream)
        for stream in ("scored_bars", "live_sentiment")
        for build_schema in (tallies_of, runs_of, waiting_scores_of)
    ),
    PRICE_BOARD,
    WATCHED_CLOSES,
    GAP_ALERTS,
    POST_VOLUME,
    LIVE_SENTIMENT,
    CURRENT_SCORES,
    LIVE_PANEL,
    COUNTED_TWEETS,
)
