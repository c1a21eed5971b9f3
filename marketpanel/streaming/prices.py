"""Streaming jobs for candles and bars."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.functions.times import interval_seconds
from marketpanel.operators import candles, quality
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.keyed import last_per_key
from marketpanel.plans import prices
from marketpanel.plans.changes import read_bars_near_changes
from marketpanel.plans.setup import validate_panel_market
from marketpanel.session import checkpoint
from marketpanel.settings import STUDY_MARKET, Market
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    BAR_KEY,
    BARS,
    CANDLE_PAGES,
    PANEL_KEY,
    SERIES_KEY,
    Schema,
)
from marketpanel.sources.store import Store
from marketpanel.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, start_stream
from marketpanel.streaming.tables import GAP_ALERTS, PRICE_BOARD, WATCHED_CLOSES


def follow_candles(
    store: Store,
    landing: DataFolder,
    pace: Pace = AVAILABLE_NOW,
    clock: Callable[[], float] = time.time,
    market: Market = STUDY_MARKET,
) -> StreamingQuery:
    """Upsert bars, including corrections and late arrivals, and sync the panel's prices."""
    validate_panel_market(store, market)

    def process_batch(batch: MicroBatch) -> None:
        as_of = int(clock())
        prices.upsert_pages(store, batch.rows[CANDLE_PAGES], as_of)
        prices.sync_panel(store, as_of, market=market)

    return start_stream(store, landing, "candles", [CANDLE_PAGES], process_batch, pace)


def follow_board(
    store: Store, landing: DataFolder, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest candle of each series into the price board.

    The state store holds one row per series, and each batch emits only the series in its input.
    """

    def get_latest_candles(inputs: Mapping[Schema, DataFrame]) -> DataFrame:
        accepted = candles.accepted_candles(inputs[CANDLE_PAGES])
        return last_per_key(accepted, SERIES_KEY, ["ts_open", *candles.ARRIVAL_ORDER])

    def process_batch(batch: MicroBatch) -> None:
        is_finished = F.col("fetched_at") >= F.col("ts_open") + interval_seconds()
        board = batch.recalled.withColumn("finished", is_finished).select(
            *PRICE_BOARD.columns
        )
        store.table(PRICE_BOARD).upsert(board)

    return start_stream(
        store,
        landing,
        "board",
        [CANDLE_PAGES],
        process_batch,
        pace,
        get_latest_candles,
        with_payloads=False,
    )


def follow_gaps(
    store: Store,
    landing: DataFolder,
    pace: Pace = AVAILABLE_NOW,
    market: Market = STUDY_MARKET,
) -> StreamingQuery:
    """Raise price and time gap alerts as bars arrive, and retract those invalidated by late bars."""
    closes = store.table(WATCHED_CLOSES)
    alerts = store.table(GAP_ALERTS)
    input_schema = BARS.only(*BAR_KEY, "close")

    def detect_gaps(bars: DataFrame, where: str = "true") -> DataFrame:
        return quality.gaps(bars, where).select(*GAP_ALERTS.columns)

    def process_batch(batch: MicroBatch) -> None:
        is_initial_load = closes.is_blank()
        upserted = closes.upsert(filter_by_market(batch.rows[input_schema], market))
        if is_initial_load:
            alerts.rebuild(detect_gaps(upserted))
            return
        nearby_bars = read_bars_near_changes(closes, upserted, rows=1)
        affected_bars = nearby_bars.filter("reached")
        detected = checkpoint(detect_gaps(nearby_bars, "reached"))
        nearby_alerts = alerts.read_beside(affected_bars)
        existing = checkpoint(
            nearby_alerts.join(affected_bars, list(PANEL_KEY), "left_semi")
        )
        alerts.append(
            detected.subtract(existing), replacing=existing.subtract(detected)
        )

    return start_stream(store, landing, "gaps", [input_schema], process_batch, pace)
