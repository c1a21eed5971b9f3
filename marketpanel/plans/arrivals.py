"""Periodic incremental load whose cost scales with new data rather than stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.keyed import stack
from marketpanel.operators.posts import POST_SOURCES, deduplicate_across_sources
from marketpanel.plans import coverage, prices, quality, setup
from marketpanel.plans.ingest import load_asset_universe
from marketpanel.plans.intake import quarantine_posts, read_payloads
from marketpanel.plans.ledger import FULL_LOAD_JOB, NewFiles, consuming
from marketpanel.plans.post_table import insert_posts
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import STUDY_MARKET, Market
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import CANDLE_PAGES
from marketpanel.sources.store import Store

_REPORT_KEY = ["section", "asset", "platform"]


def load_new_files(
    store: Store, landing: DataFolder, as_of: int, market: Market = STUDY_MARKET
) -> DataFrame:
    """Ingest unprocessed files and return a coverage report for the store.

    Candles are upserted as bars regardless of age or market, and posts are inserted if their keys
    are new. Panel prices and the quality log are then refreshed only around the changed bars.

    The report covers the market's bars per asset and posts per asset and platform. `offered`
    counts the distinct records in this run's files, and `added` counts those newly inserted.
    A run with no new files changes no rows, and rerunning after an interruption completes the
    unfinished work.
    """
    setup.validate_panel_market(store, market)
    setup.create_tables(store)
    with consuming(store, landing, FULL_LOAD_JOB) as files:
        bar_counts, post_counts = run_concurrently(
            store.spark,
            lambda: _load_prices(store, files, as_of, market),
            lambda: _load_posts(store, landing, files),
        )
    report = coverage.report(store, market).filter(F.col("section") != "issues")
    zero_counts = report.select(
        *_REPORT_KEY, F.lit(0).alias("offered"), F.lit(0).alias("added")
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("offered", "added"))
    return (
        stack([zero_counts, *bar_counts, *post_counts])
        .groupBy(_REPORT_KEY)
        .agg(*sum_exprs)
        .join(report, _REPORT_KEY)
    )


def _load_prices(
    store: Store, files: NewFiles, as_of: int, market: Market
) -> list[DataFrame]:
    counts = []
    if files.has_news(CANDLE_PAGES):
        totals_before = coverage.totals_of(store.bars)
        incoming = prices.upsert_pages(
            store, read_payloads(store, files, CANDLE_PAGES), as_of
        )
        counts = [(incoming, "1 AS offered"), (totals_before, "-row_count AS added")]
    *_, totals_after = run_concurrently(
        store.spark,
        lambda: prices.sync_panel(store, as_of, market=market),
        lambda: quality.log_new_findings(store, as_of, market),
        lambda: coverage.totals_of(store.bars),
    )
    counts += [(totals_after, "row_count AS added")] if counts else []
    key_exprs = ("'bars' AS section", "asset", "'all' AS platform")
    return [
        filter_by_market(df, market).selectExpr(*key_exprs, expr) for df, expr in counts
    ]


def _load_posts(store: Store, landing: DataFolder, files: NewFiles) -> list[DataFrame]:
    sources = [source for source in POST_SOURCES if files.has_news(source.shape)]
    if not sources:
        return []
    payloads = {source: read_payloads(store, files, source.shape) for source in sources}
    incoming = checkpoint(
        deduplicate_across_sources(payloads, load_asset_universe(landing))
    )
    inserted, _ = run_concurrently(
        store.spark,
        lambda: insert_posts(store, incoming),
        lambda: quarantine_posts(store, payloads),
    )
    key_exprs = ("'posts' AS section", "asset", "platform")
    return [
        incoming.selectExpr(*key_exprs, "1 AS offered"),
        inserted.selectExpr(*key_exprs, "1 AS added"),
    ]
