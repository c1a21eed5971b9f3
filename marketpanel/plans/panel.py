"""Jobs that build the research panel and incrementally update its price and sentiment columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators import panel
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.joins import KeySet, filter_by_keys
from marketpanel.operators.posts import POST_SOURCES
from marketpanel.operators.prices import (
    LOOKBACK_ROWS,
    forward_returns,
    compute_affected_prices,
)
from marketpanel.operators.scores import scored_posts
from marketpanel.operators.sentiment import (
    filter_all_platform_bars,
    build_all_platform_signals,
)
from marketpanel.plans import posts, prices, scoring, sentiment, setup
from marketpanel.plans.changes import read_bars_near_changes
from marketpanel.plans.intake import read_payloads
from marketpanel.plans.ledger import FULL_LOAD_JOB, NewFiles, consuming
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import SCORING_MODEL, STUDY_MARKET, Asset, Market
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    CANDLE_PAGES,
    PANEL_KEY,
    RETURNS,
    VELOCITY_LAGS,
)
from marketpanel.sources.store import Store, Table
from marketpanel.sources.versions import Progress


def rebuild(
    store: Store,
    as_of: int,
    model: str = SCORING_MODEL,
    market: Market = STUDY_MARKET,
    replace: bool = False,
) -> DataFrame:
    """Rebuild the sentiment bars and panel from stored bars, posts and scores; return the panel.

    Loaded history that cannot be rebuilt from the store is preserved unless `replace` is set. This
    applies both to entire rows and to just the price or sentiment columns of a row.
    """
    setup.validate_panel_market(store, market)
    sentiment.build_bars(store, as_of, bar_seconds=market.bar_seconds)
    _write_full_panel(store, as_of, model, market, replace)
    setup.register_views(store)
    return store.panel.read()


def update(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    scorer: scoring.Scorer,
    run_id: str,
    as_of: int,
    market: Market = STUDY_MARKET,
) -> DataFrame:
    """Ingest newly landed candles and posts, score pending posts, and return the updated panel.

    Each derived table recomputes only the rows affected by writes since its last update and records
    its progress, so the job is idempotent and resumes after an interruption.
    """

    def update_prices(files: NewFiles) -> None:
        if files.has_news(CANDLE_PAGES):
            prices.upsert_pages(store, read_payloads(store, files, CANDLE_PAGES), as_of)

    def update_sentiment(files: NewFiles) -> None:
        if sources := [
            source for source in POST_SOURCES if files.has_news(source.shape)
        ]:
            posts.load_all_posts(store, files, assets, sources)
        scoring.process_scoring_queue(store, scorer, run_id, as_of)
        sentiment.catch_up(store, as_of, market.bar_seconds)

    setup.validate_panel_market(store, market)
    with consuming(store, landing, FULL_LOAD_JOB) as files:
        run_concurrently(
            store.spark, partial(update_prices, files), partial(update_sentiment, files)
        )
    update_incrementally(store, as_of, scorer.model_name, market)
    setup.register_views(store)
    return store.panel.read()


def update_incrementally(
    store: Store, as_of: int, model: str = SCORING_MODEL, market: Market = STUDY_MARKET
) -> None:
    """Propagate new and corrected price and sentiment bars to all affected panel columns."""
    sources = _get_source_tables(store, model)
    synced_versions = {
        table: store.panel.progress(name) for name, table in sources.items()
    }
    if not any(
        table.has_writes_after(version) for table, version in synced_versions.items()
    ):
        return
    progress = _build_progress(store, model, market)
    bar_keys, sentiment_keys = (
        table.keys_written_after(version) for table, version in synced_versions.items()
    )
    if bar_keys is None or sentiment_keys is None:
        _write_full_panel(store, as_of, model, market)
        return

    changed_keys, sentiment_keys = checkpoint(
        filter_by_market(bar_keys, market)
    ), filter_all_platform_bars(sentiment_keys, model)
    nearby_bars, returns, signals = run_concurrently(
        store.spark,
        lambda: read_bars_near_changes(store.bars, changed_keys, LOOKBACK_ROWS, market),
        lambda: _compute_affected_returns(store, changed_keys, market),
        lambda: filter_by_keys(
            store.sentiment_bars.read_beside(sentiment_keys),
            sentiment_keys,
            sentiment_keys.columns,
        ),
    )
    updates = panel.build_panel_updates(
        compute_affected_prices(nearby_bars), returns, signals
    )
    timestamped = updates.withColumn("updated_at", epoch(as_of))
    store.panel.merge(timestamped, panel.patched, progress, carry=[panel.HAS_RETURNS])


def build_from_landing(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    scorer: scoring.Scorer,
    run_id: str,
    as_of: int,
    market: Market = STUDY_MARKET,
) -> DataFrame:
    """Build a scored panel from landed candles and posts. An interrupted run resumes on restart."""

    def load_and_score_posts() -> None:
        posts.load_all_posts(store, landing, assets)
        scoring.score_posts(store, scorer, run_id, as_of)

    load_prices = partial(prices.backfill_bars, store, landing, as_of, market=market)
    run_concurrently(store.spark, load_prices, load_and_score_posts)
    return rebuild(store, as_of, scorer.model_name, market)


def merge_sentiment(
    store: Store,
    as_of: int,
    model: str = SCORING_MODEL,
    market: Market = STUDY_MARKET,
    since: int | None = None,
) -> None:
    """Merge the model's current sentiment into the panel, leaving the price columns unchanged.

    With `since`, only bars opening at or after that time are merged, and posts older than the
    velocity lookback are not read.
    """
    market_progress = setup.validate_panel_market(store, market)
    lookback_seconds = max(VELOCITY_LAGS.values()) * market.bar_seconds
    recent_posts = store.posts.read(
        since=None if since is None else since - lookback_seconds
    )
    scores = store.scores.read()
    if since is not None:
        scores = filter_by_keys(scores, recent_posts, POST_LOOKUP_KEY)
    scored = scored_posts(recent_posts, scores, store.runs.read(), model)
    updates = panel.select_sentiment_columns(
        build_all_platform_signals(scored, market.bar_seconds)
    )
    if since is not None:
        updates = updates.filter(F.col("ts_open") >= since)
    store.panel.upsert(
        updates.withColumn("updated_at", epoch(as_of)), progress=market_progress
    )


def fill_returns(
    store: Store, as_of: int, market: Market = STUDY_MARKET, since: int | None = None
) -> DataFrame:
    """Fill missing forward returns whose end bars have closed, and return the updated rows.

    With `since`, only rows at or after that time are considered.
    """
    setup.validate_panel_market(store, market)
    panel_rows = store.panel.read(since=since)
    bars = filter_by_market(store.bars.read(since=since), market)
    filled = checkpoint(
        panel.fill_missing_returns(panel_rows, bars, market.bar_seconds)
    )
    timestamped = filled.withColumn("updated_at", epoch(as_of))
    store.panel.upsert(timestamped.drop("filled"))
    return timestamped


def _get_source_tables(store: Store, model: str) -> dict[str, Table]:
    return {
        "all columns of bars": store.bars,
        f"sentiment bars of {model}": store.sentiment_bars,
    }


def _build_progress(store: Store, model: str, market: Market) -> Progress:
    versions = {
        name: table.version().number
        for name, table in _get_source_tables(store, model).items()
    }
    return {**setup.validate_panel_market(store, market), **versions}


def _write_full_panel(
    store: Store, as_of: int, model: str, market: Market, replace: bool = False
) -> None:
    progress = _build_progress(store, model, market)
    bars = filter_by_market(store.bars.read(), market)
    signals = filter_all_platform_bars(store.sentiment_bars.read(), model)
    new_panel = panel.build_panel(bars, signals, as_of, market.bar_seconds)
    if replace:
        store.panel.rebuild(new_panel, progress)
    else:
        store.panel.merge(new_panel, panel.over_history, progress)


def _compute_affected_returns(
    store: Store, changed_keys: DataFrame, market: Market
) -> DataFrame:
    """Compute forward returns for bars with a return window starting or ending at a changed bar."""
    offsets = [n * market.bar_seconds for n in (0, *RETURNS.values())]
    ts_open = F.col("ts_open")
    max_offset = max(offsets)
    start_ts = F.explode(F.array(*(ts_open - offset for offset in offsets)))
    affected_keys = changed_keys.select("asset", start_ts.alias("ts_open")).distinct()

    # Both ends of an affected window fall in the changed bar's time bucket or an adjacent one.
    bucket = F.floor(ts_open / max_offset)
    nearby_buckets = F.explode(F.array(bucket - 1, bucket, bucket + 1))
    bucket_keys = checkpoint(
        changed_keys.select("asset", nearby_buckets.alias("block")).distinct()
    )
    nearby_bars = store.bars.read_spans(
        changed_keys,
        f"ts_open - {max_offset}",
        f"ts_open + {max_offset}",
        market.interval,
    )
    bars = KeySet(bucket_keys, bucket_keys.columns).near(
        filter_by_market(nearby_bars, market).withColumn("block", bucket)
    )
    return forward_returns(bars, market.bar_seconds).join(
        affected_keys, list(PANEL_KEY), "left_semi"
    )
