"""Queries for candles, bars and price features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import bars, candles, prices
from marketpanel.operators.keyed import stack
from marketpanel.plans import price_retry
from marketpanel.plans import prices as jobs
from marketpanel.plans.coverage import LATEST_BARS
from marketpanel.plans.intake import read_payloads
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.settings import BACKFILL_DAYS, DAY, NEW_SERIES_DAYS
from marketpanel.sources.schemas import (
    ACCEPTED_CANDLES,
    BAR_KEY,
    BARS,
    CANDLE_PAGES,
    MOMENTUM_LAGS,
    PANEL,
    PANEL_KEY,
    PRICES,
    REJECTED_CANDLES,
)


def bars_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw candle pages into one row per candle."""
    return candles.flatten_pages(Snapshot(spark, data_dir).read(CANDLE_PAGES))


def bars_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw candles as typed bars or rejects, and return both with the reject reason."""
    store, snapshot = create_scratch_store(spark, data_dir)
    jobs.split_candles(store, snapshot)
    all_candles = stack(
        store.table(schema).read() for schema in (ACCEPTED_CANDLES, REJECTED_CANDLES)
    )
    return all_candles.select(
        *candles.ARRIVAL_ORDER, *BAR_KEY, "ts_close", *PRICES, "reject_reason"
    )


def bars_backfill(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Return the bars that a backfill would load, without writing them."""
    study_candles = _read_study_candles(Snapshot(spark, data_dir))
    recent_candles = study_candles.filter(
        F.col("ts_open") >= as_of - BACKFILL_DAYS * DAY
    )
    return candles.to_bars(recent_candles, as_of).select(*BARS.columns)


def bars_incremental(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Return the bars that an incremental run would add, without writing them."""
    snapshot = Snapshot(spark, data_dir)
    new_candles = candles.filter_incremental_candles(
        _read_study_candles(snapshot),
        snapshot.study_bars(),
        as_of - NEW_SERIES_DAYS * DAY,
    )
    return candles.to_bars(new_candles, as_of).select(*BARS.columns)


def bars_upsert(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Upsert all landed candles into the bar table, and return each bar with its upsert outcome."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    previous_bars = store.bars.read(notes=True)
    jobs.upsert_pages(store, read_payloads(store, snapshot, CANDLE_PAGES), as_of)
    return candles.classify_upsert_outcomes(previous_bars, store.bars.read(notes=True))


def price_backfill(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Load a year of study candles into an empty store, and return the price panel."""
    store, snapshot = create_scratch_store(spark, data_dir)
    jobs.backfill(store, snapshot, as_of)
    status_columns = ("has_price", "has_sentiment", "updated_at")
    return store.panel.read().select(
        *PANEL_KEY, *prices.SYNCED_COLUMNS, *status_columns
    )


def price_incremental(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Incrementally load each study series from its high watermark, and return the bar table."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    jobs.resume(store, snapshot, as_of)
    return store.bars.read()


def price_asset_retry(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Backfill with per-asset failure isolation, retry the failed assets, and report both runs."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    runs = enumerate([price_retry.load_assets, price_retry.retry_failed], start=1)
    return stack(
        load(store, snapshot, as_of).selectExpr(f"{n}L AS run", "*") for n, load in runs
    )


def panel_price_sync(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Merge stored bars and their features into the stored panel, and return the panel."""
    store, _ = create_scratch_store(spark, data_dir, BARS, PANEL)
    jobs.sync_panel(store, as_of)
    return store.panel.read()


def panel_incremental_sync(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Upsert candles into a synced store, and return the panel rows rewritten by the next sync."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    jobs.sync_panel(store, as_of - DAY)
    jobs.upsert_pages(store, read_payloads(store, snapshot, CANDLE_PAGES), as_of)
    jobs.sync_panel(store, as_of)
    updated_rows = store.panel.read().filter(F.col("updated_at") == as_of)
    return updated_rows.select(*PANEL_KEY, *prices.SYNCED_COLUMNS)


def panel_price_refresh(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Apply corrected and late candles to a synced panel, and return the rows that changed."""
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    jobs.sync_panel(store, as_of)
    return jobs.apply_corrections(store, snapshot, as_of)


def bars_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high watermark and next fetch start time for each stored series."""
    return bars.get_high_watermarks(Snapshot(spark, data_dir).bars())


def latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored bar for each asset, across exchanges and intervals."""
    return Snapshot(spark, data_dir).summary(LATEST_BARS)


def bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute and hour bars to the study interval."""
    return bars.resample(Snapshot(spark, data_dir).bars())


def bars_missing_ranges(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Find missing time ranges in each stored series and the requests needed to refetch them."""
    return bars.find_missing_ranges(Snapshot(spark, data_dir).bars(), as_of)


def venue_price_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure close price divergence between the study exchange and other exchanges."""
    return bars.venue_divergence(Snapshot(spark, data_dir).bars())


def bar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log dollar volume and relative range for every stored bar."""
    features = prices.with_bar_features(Snapshot(spark, data_dir).bars())
    return features.select(*BAR_KEY, "log_volume", "bar_range")


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study bar's trailing log returns at lags of one and six rows."""
    return prices.price_panel(Snapshot(spark, data_dir).study_bars()).select(
        *PANEL_KEY, *MOMENTUM_LAGS
    )


def forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study bar's log returns over the next 4, 12, 24 and 48 hours."""
    return prices.forward_returns(Snapshot(spark, data_dir).study_bars())


def realized_vol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study bar's realized volatility over a six-bar window."""
    return prices.realized_volatility(Snapshot(spark, data_dir).study_bars())


def _read_study_candles(snapshot: Snapshot) -> DataFrame:
    return candles.accepted_candles(bars.filter_by_market(snapshot.read(CANDLE_PAGES)))
