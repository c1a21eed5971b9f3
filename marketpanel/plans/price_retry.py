"""Price backfill with per-asset failure isolation: an invalid payload blocks only its own asset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.candles import rejected_candles
from marketpanel.operators.joins import join_lookup
from marketpanel.plans import prices
from marketpanel.plans.coverage import totals_of
from marketpanel.plans.intake import filter_by_values, quarantine_candles, read_payloads
from marketpanel.plans.setup import validate_panel_market
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import BACKFILL_DAYS, DAY, STUDY_MARKET, Market
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import CANDLE_PAGES, FAILED_ASSETS, SERIES_KEY
from marketpanel.sources.store import Store


def load_assets(
    store: Store,
    landing: DataFolder,
    as_of: int,
    strict: bool = True,
    only_failed: bool = False,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
    lookback_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill all assets with landed pages, or `only_failed` ones, and return a per-asset report.

    Invalid candles are always quarantined. In `strict` mode they also fail their asset: its bars
    and panel rows are left unchanged, and it is recorded as failed until a later run loads it.
    Failures are recorded last, so an interrupted run can safely be rerun.
    """
    validate_panel_market(store, market)
    pages = filter_by_values(
        filter_by_market(read_payloads(store, landing, CANDLE_PAGES), market),
        "asset",
        symbols,
    )
    if only_failed:
        pages = join_lookup(
            pages, failed_assets(store, market).select("asset"), ["asset"]
        )
    asset_statuses = checkpoint(_classify_pages(pages, strict))
    accepted_assets = asset_statuses.filter(F.col("status") == "loaded").select("asset")
    pages_with_status = join_lookup(
        pages, asset_statuses.select("asset", "status"), ["asset"]
    )
    since = as_of - lookback_days * DAY
    loaded_bars, _ = run_concurrently(
        store.spark,
        lambda: prices.upsert_pages(
            store, pages_with_status.filter("status = 'loaded'"), as_of, since
        ),
        lambda: quarantine_candles(
            store, pages_with_status.filter("status = 'failed'")
        ),
    )
    prices.sync_assets(store, accepted_assets, as_of, market)
    failures = asset_statuses.filter(F.col("status") == "failed").withColumn(
        "failed_at", epoch(as_of)
    )
    store.table(FAILED_ASSETS).append(failures, replacing=asset_statuses)
    return _build_retry_report(store, asset_statuses, loaded_bars, market)


def retry_failed(
    store: Store,
    landing: DataFolder,
    as_of: int,
    symbols: Sequence[str] | None = None,
    market: Market = STUDY_MARKET,
    lookback_days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Retry failed assets in non-strict mode, quarantining invalid candles and loading the rest."""
    return load_assets(
        store, landing, as_of, False, True, symbols, market, lookback_days
    )


def failed_assets(store: Store, market: Market = STUDY_MARKET) -> DataFrame:
    """Return the assets awaiting a retry, with their failure reasons."""
    return filter_by_market(store.table(FAILED_ASSETS).read(), market)


def _classify_pages(pages: DataFrame, strict: bool) -> DataFrame:
    first_error = F.min(F.struct("seq", "candle_index", "reject_reason"))
    reason = F.format_string(
        "%s candle %d of page %d",
        first_error.reject_reason,
        first_error.candle_index,
        first_error.seq,
    )
    rejected_by_asset = rejected_candles(pages).groupBy("asset")
    error_summary = rejected_by_asset.agg(
        F.count("*").alias("bad_candles"), reason.alias("reason")
    )
    series_summary = (
        pages.select(*SERIES_KEY).distinct().join(error_summary, "asset", "left")
    )
    status = F.when((F.col("bad_candles") > 0) & strict, "failed").otherwise("loaded")
    return series_summary.fillna({"bad_candles": 0}).withColumn("status", status)


def _build_retry_report(
    store: Store, asset_statuses: DataFrame, loaded_bars: DataFrame, market: Market
) -> DataFrame:
    bar_totals = totals_of(store.bars)
    panel_totals = totals_of(store.panel)
    count_columns = ["bad_candles", "bars_loaded", "bars", "panel_rows"]
    market_totals = filter_by_market(bar_totals, market).selectExpr(
        "asset", "row_count bars", "latest.close last_close"
    )
    loaded_counts = loaded_bars.groupBy("asset").agg(F.count("*").alias("bars_loaded"))
    return (
        asset_statuses.join(loaded_counts, "asset", "left")
        .join(market_totals, "asset", "left")
        .join(
            panel_totals.selectExpr("asset", "row_count AS panel_rows"), "asset", "left"
        )
        .fillna(0, count_columns)
        .select("asset", "status", *count_columns, "last_close")
    )
