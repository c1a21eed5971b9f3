"""Jobs that run the data quality checks and maintain the quality log.

Findings are upserted, so a recurring finding replaces its earlier row. Nothing is deleted, so a
resolved issue stays in the log with the time it was last seen.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators import quality
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.keyed import stack
from marketpanel.plans.changes import read_bars_near_changes
from marketpanel.plans.coverage import totals_of
from marketpanel.plans.following import TimestampWatermark, read_incremental
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import OUTLIER_DEVIATIONS, STUDY_MARKET, Market
from marketpanel.sources.schemas import PANEL_KEY
from marketpanel.sources.store import Store
from marketpanel.sources.versions import Progress

log = logging.getLogger(__name__)


def check_bars(
    store: Store, as_of: int, market: Market = STUDY_MARKET, since: int | None = None
) -> int:
    """Run `log_bar_findings` and return the number of findings from this run."""
    return count_findings(store, log_bar_findings(store, as_of, market, since))[0]


def log_bar_findings(
    store: Store, as_of: int, market: Market = STUDY_MARKET, since: int | None = None
) -> DataFrame:
    """Run the five bar checks, then log and return their findings.

    All stored bars are checked by default. With `since`, findings are limited to those involving a
    bar opened or ingested at or after that time, even if it is compared with an older bar. If the
    previous check's watermark is before `since`, only bars written after that check are scanned
    for late arrivals.
    """
    watermark = TimestampWatermark(store.bars, store.quality_log, "ingested_at")
    if since is None:
        progress = {_checkpoint_key(market): store.bars.version().number}
        findings = quality.check_bars(store.bars.read(), market)
    else:
        recent_bars = stack([store.bars.read(since=since), watermark.since(since)])
        progress, findings = {}, _check_changed_bars(store, recent_bars, market)
    # Refresh the totals so the next check can find where each series ends without a full scan.
    return run_concurrently(
        store.spark,
        lambda: log_findings(
            store, findings, as_of, {**progress, **watermark.progress()}
        ),
        lambda: totals_of(store.bars),
    )[0]


def log_new_findings(
    store: Store, as_of: int, market: Market = STUDY_MARKET
) -> DataFrame:
    """Log and return the findings that involve a bar written since the last complete check.

    Only the partitions around those bars are read. Afterwards, the log covers every stored bar.
    """
    changes = read_incremental(store.bars, store.quality_log, _checkpoint_key(market))
    if changes.whole:
        return log_bar_findings(store, as_of, market)
    if changes.rows is None:
        return store.quality_log.read(notes=True).limit(0)
    watermark_progress = TimestampWatermark(
        store.bars, store.quality_log, "ingested_at"
    ).progress()
    findings = _check_changed_bars(store, changes.rows, market)
    return log_findings(
        store, findings, as_of, {**changes.progress, **watermark_progress}
    )


def check_outliers(
    store: Store, as_of: int, z_threshold: float = OUTLIER_DEVIATIONS
) -> int:
    """Log outliers in the panel's returns and sentiment, and return their count."""
    findings = quality.find_outliers(store.panel.read(), z_threshold)
    detail = F.format_string("z=%.2f", "z_score")
    logged = log_findings(store, findings.withColumn("detail", detail), as_of)
    return count_findings(store, logged)[0]


def log_findings(
    store: Store, findings: DataFrame, as_of: int, progress: Progress | None = None
) -> DataFrame:
    """Upsert findings into the quality log with `logged_at` set to `as_of`, and return them."""
    timestamped = findings.withColumn("logged_at", epoch(as_of))
    return store.quality_log.upsert(timestamped, progress=progress)


def count_findings(store: Store, findings: DataFrame) -> tuple[int, int]:
    """Return the number of findings from one run and the total row count of the quality log."""
    run_count, total_count = run_concurrently(
        store.spark, findings.count, store.quality_log.read().count
    )
    log.info(
        "logged %d data-quality findings; the log holds %d", run_count, total_count
    )
    return run_count, total_count


def _checkpoint_key(market: Market) -> str:
    return f"all checks for {market.exchange} {market.interval}"


def _check_changed_bars(store: Store, bars: DataFrame, market: Market) -> DataFrame:
    keys = checkpoint(bars.select(*store.bars.shape.key).distinct())
    matching_bars, nearby_bars = run_concurrently(
        store.spark,
        lambda: filter_by_keys(store.bars.read_beside(keys), keys, PANEL_KEY),
        lambda: read_bars_near_changes(
            store.bars, filter_by_market(keys, market), 1, market
        ),
    )
    return stack(
        [quality.run_point_checks(matching_bars), quality.gaps(nearby_bars, "reached")]
    )
