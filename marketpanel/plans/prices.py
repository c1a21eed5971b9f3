"""Jobs that load landed candles into the bar table and keep the panel's prices in sync."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators import candles, prices
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import last_per_key
from marketpanel.plans.changes import read_bars_near_changes
from marketpanel.plans.coverage import totals_of
from marketpanel.plans.intake import filter_by_values, quarantine_candles, read_payloads
from marketpanel.plans.ledger import NewFiles, consuming
from marketpanel.plans.setup import validate_panel_market
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import (
    BACKFILL_DAYS,
    DAY,
    NEW_SERIES_DAYS,
    STUDY_MARKET,
    Market,
)
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    ACCEPTED_CANDLES,
    BAR_KEY,
    CANDLE_PAGES,
    PANEL_KEY,
    SERIES_KEY,
)
from marketpanel.sources.store import Store
from marketpanel.sources.versions import Progress

log = logging.getLogger(__name__)


def split_candles(store: Store, landing: DataFolder) -> None:
    """Write each landed candle exactly once, to either the accepted or the rejected table."""
    pages = read_payloads(store, landing, CANDLE_PAGES)
    accepted = candles.with_bar_columns(candles.accepted_candles(pages).distinct())
    run_concurrently(
        store.spark,
        lambda: store.table(ACCEPTED_CANDLES).insert_new(accepted),
        lambda: quarantine_candles(store, pages),
    )


def upsert_pages(
    store: Store, pages: DataFrame, as_of: int, since: int | None = None
) -> DataFrame:
    """Upsert candles into the bar table, optionally only from `since` on, and return those bars.

    Each bar records the arrival order of its source candle and is only overwritten by a later one,
    so replaying pages is always idempotent.
    """
    accepted = candles.accepted_candles(pages)
    if since is not None:
        accepted = accepted.filter(F.col("ts_open") >= since)
    bars = candles.to_bars(accepted, as_of)
    loaded_bars, _ = run_concurrently(
        store.spark,
        lambda: store.bars.upsert(bars, newest_by=candles.ARRIVAL_ORDER),
        lambda: quarantine_candles(store, pages),
    )
    return loaded_bars


def backfill_bars(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
    lookback_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Upsert the market's recent history into the bar table and return the loaded bars."""
    pages = _read_market_pages(store, landing, market, symbols)
    return upsert_pages(store, pages, as_of, since=as_of - lookback_days * DAY)


def resume_bars(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
) -> DataFrame:
    """Append and return the bars newer than the latest stored bar of each series.

    Stored bars are neither read nor modified. A series with no history uses a 30-day lookback.
    Files consumed by an earlier run contain no new bars, so they are skipped.
    """
    since = as_of - NEW_SERIES_DAYS * DAY

    def append_bars() -> DataFrame:
        watermarks = totals_of(store.bars).withColumnRenamed("last_ts", "ts_open")
        new_candles = candles.filter_incremental_candles(
            candles.accepted_candles(pages), watermarks, since
        )
        return store.bars.append(candles.to_bars(new_candles, as_of))

    with consuming(store, landing, _job(market, symbols), since) as files:
        pages = _read_market_pages(store, files, market, symbols)
        return run_concurrently(
            store.spark, append_bars, lambda: quarantine_candles(store, pages)
        )[0]


def prepare_backfill_files(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None,
    market: Market,
) -> tuple[NewFiles, Callable[[], None]]:
    """Return all backfill files and a callback that marks them consumed so `resume` skips them.

    A series that ends before the lookback window can still resume from older candles, so its files
    are left unconsumed.
    """
    since = as_of - BACKFILL_DAYS * DAY
    files = NewFiles(store, landing, _job(market, symbols), since, again=True)

    def mark_consumed() -> None:
        stale_series = filter_by_market(totals_of(store.bars), market).filter(
            F.col("last_ts") < since
        )
        pages = files.deliveries(CANDLE_PAGES, traced=True)
        files.consume(
            still_needed=pages.join(stale_series, list(SERIES_KEY), "left_semi")
        )

    return files, mark_consumed


def backfill(
    store: Store,
    landing: DataFolder,
    as_of: int,
    lookback_days: int = BACKFILL_DAYS,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
) -> int:
    """Backfill the bar table, sync the panel, and return the number of bars loaded."""
    validate_panel_market(store, market)
    loaded_bars = backfill_bars(store, landing, as_of, symbols, market, lookback_days)
    return _sync_and_count(store, loaded_bars, as_of, symbols, market)


def resume(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
) -> int:
    """Load every series incrementally, sync the panel, and return the number of bars loaded."""
    validate_panel_market(store, market)
    loaded_bars = resume_bars(store, landing, as_of, symbols, market)
    return _sync_and_count(store, loaded_bars, as_of, symbols, market)


def sync_panel(
    store: Store,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
) -> None:
    """Merge stored bars and their features into the panel, leaving its other columns unchanged.

    The panel records the bar table version it was last synced to. The first sync covers all
    history; later syncs update only the rows affected by bars written since that version. If a job
    fails between writing the two tables, the next run therefore completes the sync.
    """
    market_progress = validate_panel_market(store, market)
    progress_key = _job(market, symbols)
    synced_version = store.panel.progress(progress_key)
    current_version = store.bars.version().number
    if not store.bars.has_writes_after(synced_version):
        return

    def filter_bars(bars: DataFrame) -> DataFrame:
        return filter_by_values(filter_by_market(bars, market), "asset", symbols)

    changed_keys = store.bars.keys_written_after(synced_version)
    if changed_keys is None:
        updates = prices.price_panel(filter_bars(store.bars.read()))
    else:
        nearby_bars = read_bars_near_changes(
            store.bars, filter_bars(changed_keys), prices.LOOKBACK_ROWS, market
        )
        updates = prices.compute_affected_prices(nearby_bars).select(
            *PANEL_KEY, *prices.SYNCED_COLUMNS
        )
    run_concurrently(
        store.spark,
        lambda: _merge_prices(
            store, updates, as_of, {**market_progress, progress_key: current_version}
        ),
        lambda: totals_of(store.bars),
    )


def sync_assets(
    store: Store, assets: DataFrame, as_of: int, market: Market = STUDY_MARKET
) -> None:
    """Merge the full price history of each distinct `asset` in `assets` into the panel."""
    bars = join_lookup(
        filter_by_market(store.bars.read(), market), assets, ["asset"], "left_semi"
    )
    _merge_prices(
        store, prices.price_panel(bars), as_of, validate_panel_market(store, market)
    )


def apply_corrections(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
) -> DataFrame:
    """Upsert all landed candles, and update and return only the panel rows that change."""
    market_progress = validate_panel_market(store, market)
    pages = filter_by_values(
        read_payloads(store, landing, CANDLE_PAGES), "asset", symbols
    )
    incoming_bars = checkpoint(candles.to_bars(candles.accepted_candles(pages), as_of))
    market_bars = filter_by_market(incoming_bars, market)
    nearby_bars = read_bars_near_changes(
        store.bars, market_bars, prices.LOOKBACK_ROWS, market
    )
    existing_bars = checkpoint(nearby_bars.select(*market_bars.columns))
    merged_bars = last_per_key(
        existing_bars.unionByName(market_bars), BAR_KEY, candles.ARRIVAL_ORDER
    )
    changes = checkpoint(prices.diff_price_panels(existing_bars, merged_bars))

    # Write the panel first: if the job fails before the bars are written, a rerun finds the same diff.
    run_concurrently(
        store.spark,
        lambda: _merge_prices(
            store, changes.drop("change_kind"), as_of, market_progress
        ),
        lambda: quarantine_candles(store, pages),
    )
    store.bars.upsert(incoming_bars, newest_by=candles.ARRIVAL_ORDER)
    return changes


def _sync_and_count(
    store: Store,
    loaded_bars: DataFrame,
    as_of: int,
    symbols: Sequence[str] | None,
    market: Market,
) -> int:
    count, _ = run_concurrently(
        store.spark,
        loaded_bars.count,
        lambda: sync_panel(store, as_of, symbols, market),
    )
    log.info("loaded %d bars", count)
    return count


def _job(market: Market, symbols: Sequence[str] | None) -> str:
    scope = "all" if symbols is None else sorted(symbols)
    return f"bars of {market.exchange} {market.interval} for {scope}"


def _read_market_pages(
    store: Store, landing: DataFolder, market: Market, symbols: Sequence[str] | None
) -> DataFrame:
    return filter_by_values(
        filter_by_market(read_payloads(store, landing, CANDLE_PAGES), market),
        "asset",
        symbols,
    )


def _merge_prices(
    store: Store, updates: DataFrame, as_of: int, progress: Progress
) -> None:
    metadata_columns = {
        "has_price": F.lit(True),
        "has_sentiment": F.lit(False),
        "updated_at": epoch(as_of),
    }
    store.panel.upsert(
        updates.withColumns(metadata_columns), fill=["has_sentiment"], progress=progress
    )
