"""Queries for data quality checks and the quality log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import coverage, quality
from marketpanel.plans import prices
from marketpanel.plans import quality as jobs
from marketpanel.plans.intake import read_payloads
from marketpanel.queries.snapshot import AS_OF, Snapshot, create_scratch_store
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS, CANDLE_PAGES, PANEL, QUALITY_LOG
from marketpanel.sources.store import Store


def dq_suite(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Run the five checks over all stored bars, and return the quality log."""
    store, _ = create_scratch_store(spark, data_dir, BARS)
    jobs.check_bars(store, as_of)
    return _read_quality_log(store, "detail")


def dq_log_upsert(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, days_between: int = 3
) -> DataFrame:
    """Check the bars before and after upserting the landed candles, and return the merged log."""
    return _read_quality_log(
        _run_checks_twice(spark, data_dir, as_of, days_between), "detail"
    )


def dq_log_report(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, days_between: int = 3
) -> DataFrame:
    """Summarize the `dq_log_upsert` log: total entries, and open and resolved issues per check."""
    store = _run_checks_twice(spark, data_dir, as_of, days_between)
    return quality.summarize_quality_log(store.quality_log.read(), as_of)


def dq_recent(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF, whole_days: int = 5
) -> DataFrame:
    """Incrementally update an earlier day's quality log by checking only the new bars."""
    store, snapshot = create_scratch_store(spark, data_dir)
    since = as_of - as_of % DAY - whole_days * DAY
    is_old = (F.col("ts_open") < since) & (F.col("ingested_at") < since)
    store.bars.append(snapshot.bars().filter(is_old))
    jobs.check_bars(store, since)
    store.bars.append(snapshot.bars().filter(~is_old))
    jobs.check_bars(store, as_of, since=since)
    return _read_quality_log(store, "detail")


def dq_outlier_zscore(
    spark: SparkSession, data_dir: str, as_of: int = AS_OF
) -> DataFrame:
    """Log and report panel returns and sentiment values with an absolute z-score above four."""
    store, _ = create_scratch_store(spark, data_dir, PANEL)
    jobs.check_outliers(store, as_of)
    return _read_quality_log(store, "z_score")


def dq_zero_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with zero volume."""
    return quality.zero_volume(Snapshot(spark, data_dir).bars())


def dq_ohlc_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid OHLC prices."""
    return quality.find_invalid_prices(Snapshot(spark, data_dir).bars())


def dq_duplicate_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bar timestamps for each asset."""
    return quality.find_duplicate_timestamps(Snapshot(spark, data_dir).bars())


def dq_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study bars whose close-to-close change exceeds the price gap threshold."""
    gaps = quality.gaps(Snapshot(spark, data_dir).study_bars())
    return gaps.filter(F.col("check_name") == "price_gap")


def dq_time_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find study bars that come more than eight hours after the previous bar."""
    gaps = quality.gaps(Snapshot(spark, data_dir).study_bars())
    return gaps.filter(F.col("check_name") == "time_gap")


def dq_issue_count(spark: SparkSession, data_dir: str, as_of: int = AS_OF) -> DataFrame:
    """Count logged issues, including resolved ones. Run the checks first if no log exists."""
    snapshot = Snapshot(spark, data_dir)
    if snapshot.holds(QUALITY_LOG) or Store(spark, data_dir).quality_log.exists():
        return coverage.count_issues(snapshot.read(QUALITY_LOG))
    return coverage.count_issues(dq_suite(spark, data_dir, as_of))


def panel_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each study bar's failed checks, and whether its features or returns use a bad bar."""
    bars = Snapshot(spark, data_dir).bars()
    return quality.build_panel_flags(bars, quality.check_bars(bars))


def _run_checks_twice(
    spark: SparkSession, data_dir: str, as_of: int, days_between: int
) -> Store:
    store, snapshot = create_scratch_store(spark, data_dir, BARS)
    jobs.log_bar_findings(store, as_of - days_between * DAY)
    prices.upsert_pages(store, read_payloads(store, snapshot, CANDLE_PAGES), as_of)
    jobs.check_bars(store, as_of)
    return store


def _read_quality_log(store: Store, detail_column: str) -> DataFrame:
    quality_log = store.quality_log.read(notes=True)
    return quality_log.select(
        *QUALITY_LOG.key, "severity", "observed", detail_column, "logged_at"
    )
