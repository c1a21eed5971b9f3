"""Data quality checks. Each returns one finding per asset, ts_open and failed check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import stack
from marketpanel.operators.prices import LOOKBACK_ROWS
from marketpanel.operators.series import value_at_offset, apply_market_window
from marketpanel.settings import HOUR, OUTLIER_DEVIATIONS, STUDY_MARKET, Market
from marketpanel.sources.schemas import PANEL_KEY, RETURNS

# A close outside these multiples of the previous close is more likely bad data than a real move.
MIN_CLOSE_RATIO = 0.33
MAX_CLOSE_RATIO = 3.0
# The smallest gap between bars that exceeds 8.0 hours when rounded to one decimal place.
TIME_GAP_SECONDS = 28_980

BAR_CHECKS = ("zero_volume", "ohlc_invalid", "duplicate_bar", "price_gap", "time_gap")
OUTLIER_CHECKS = {
    "price_outlier": "price_momentum_1",
    "sentiment_outlier": "sentiment_mean",
}


def check_bars(bars: DataFrame, market: Market = STUDY_MARKET) -> DataFrame:
    """Run all five bar checks in two scans. The gap checks apply to `market` only."""
    return stack(
        [
            run_point_checks(bars),
            gaps(filter_by_market(bars, market)).drop("previous_ts"),
        ]
    )


def run_point_checks(bars: DataFrame) -> DataFrame:
    """Run the volume, OHLC and duplicate checks per asset and timestamp in one aggregation."""
    price_range = F.struct(
        (F.col("high") - F.col("low")).alias("height"), "high", "low"
    )
    stats = bars.groupBy(*PANEL_KEY).agg(
        F.bool_or(_has_no_volume()).alias("idle"),
        F.min(F.when(_has_invalid_prices(), price_range)).alias("worst"),
        F.count("*").alias("count"),
    )
    ohlc_detail = F.concat(F.lit("h="), "worst.high", F.lit(" l="), "worst.low")
    volume_finding = _build_finding(
        "zero_volume", "warn", F.lit(0.0), F.lit("volume=0.0")
    )
    ohlc_finding = _build_finding(
        "ohlc_invalid", "error", F.col("worst.height"), ohlc_detail
    )
    duplicate_finding = _build_finding(
        "duplicate_bar", "error", F.col("count"), F.concat(F.lit("count="), "count")
    )
    findings = F.array(
        F.when(F.col("idle"), volume_finding),
        F.when(F.col("worst").isNotNull(), ohlc_finding),
        F.when(F.col("count") > 1, duplicate_finding),
    )
    failed_df = stats.filter("idle OR worst IS NOT NULL OR count > 1")
    return failed_df.select(*PANEL_KEY, F.inline(findings)).filter(
        F.col("check_name").isNotNull()
    )


def zero_volume(bars: DataFrame) -> DataFrame:
    """Find timestamps where any of an asset's series has a bar with zero or null volume."""
    return run_point_checks(bars.filter(_has_no_volume())).filter(
        "check_name = 'zero_volume'"
    )


def find_invalid_prices(bars: DataFrame) -> DataFrame:
    """Find bars with the high below the low, or a non-positive open or close.

    If several series fail at the same timestamp, the bar with the smallest high - low is reported.
    """
    return run_point_checks(bars.filter(_has_invalid_prices())).filter(
        "check_name = 'ohlc_invalid'"
    )


def find_duplicate_timestamps(bars: DataFrame) -> DataFrame:
    """Find timestamps where an asset has multiple bars, regardless of exchange or interval."""
    return run_point_checks(bars).filter("check_name = 'duplicate_bar'")


def gaps(bars: DataFrame, condition: str = "true") -> DataFrame:
    """Find price and time gaps from an asset's previous bar, whose ts_open is `previous_ts`.

    Only bars matching `condition` are checked.
    """

    def add_lag_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumns(
            {
                "previous_ts": F.lag("ts_open").over(window),
                "ratio": F.try_divide(F.col("close"), F.lag("close").over(window)),
            }
        )

    ratio = F.col("ratio")
    elapsed = F.col("ts_open") - F.col("previous_ts")
    hours = elapsed / HOUR
    price_gap = _build_finding(
        "price_gap", "warn", ratio, F.format_string("ratio=%.2f", ratio)
    )
    time_gap = _build_finding(
        "time_gap", "warn", hours, F.format_string("gap_hours=%.1f", hours)
    )
    findings = F.array(
        F.when(~ratio.between(MIN_CLOSE_RATIO, MAX_CLOSE_RATIO), price_gap),
        F.when(elapsed >= TIME_GAP_SECONDS, time_gap),
    )
    return (
        apply_market_window(bars, add_lag_columns)
        .filter(condition)
        .select(*PANEL_KEY, F.inline(findings), "previous_ts")
        .filter(F.col("check_name").isNotNull())
    )


def find_outliers(
    panel: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find return and sentiment outliers by per-asset z-score.

    The mean covers the full history, including later bars, so the flags have look-ahead bias and
    must not be used in a signal.
    """
    metric_cols = [
        F.col(column).alias(check) for check, column in OUTLIER_CHECKS.items()
    ]
    observations = panel.unpivot(
        list(PANEL_KEY), metric_cols, "check_name", "observed"
    ).dropna()
    stats = (
        observations.groupBy("asset", "check_name")
        .agg(
            F.avg("observed").alias("mean"),
            F.stddev_samp("observed").alias("deviation"),
            (F.min("observed") < F.max("observed")).alias("varies"),
        )
        .filter("varies")
    )
    z_score = F.try_divide(F.col("observed") - F.col("mean"), F.col("deviation")).alias(
        "z_score"
    )
    return (
        join_lookup(observations, stats, ["asset", "check_name"])
        .select(
            *PANEL_KEY,
            "check_name",
            F.lit("warn").alias("severity"),
            "observed",
            z_score,
        )
        .filter(F.abs("z_score") > z_threshold)
    )


def summarize_quality_log(quality_log: DataFrame, last_run: int) -> DataFrame:
    """Summarize the quality log per check, with an 'all' row for the totals.

    Counts log rows, findings still open at `last_run`, resolved findings and distinct assets.
    """
    check_names = quality_log.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*BAR_CHECKS, "all"])).alias("check_name")
    )
    exploded_log = quality_log.withColumn(
        "check_name", F.explode(F.array("check_name", F.lit("all")))
    )
    counts = exploded_log.groupBy("check_name").agg(
        F.count("*").alias("log_rows"),
        F.count_if(F.col("logged_at") >= last_run).alias("standing"),
        F.count_if(F.col("logged_at") < last_run).alias("mended"),
        F.count_distinct("asset").alias("assets"),
    )
    return check_names.join(counts, "check_name", "full").fillna(0)


def build_panel_flags(
    bars: DataFrame, findings: DataFrame, market: Market = STUDY_MARKET
) -> DataFrame:
    """Return each of the market's bars with its failed `checks` and derived quality flags.

    A bar with invalid prices or a price gap is suspect. The flag propagates to features whose
    lookback window includes that bar and to forward returns that start or end at it. `spans_gap`
    marks features computed across missing bars.
    """

    def compute_flags(df: DataFrame, window: WindowSpec) -> DataFrame:
        horizon_flags = (
            value_at_offset("suspect", window, n * market.bar_seconds)
            for n in RETURNS.values()
        )
        is_end_suspect = F.greatest(*horizon_flags)
        has_time_gap = F.array_contains("checks", "time_gap")
        return df.select(
            *PANEL_KEY,
            "checks",
            F.bool_or("suspect").over(window.rowsBetween(-LOOKBACK_ROWS, 0)),
            F.bool_or(has_time_gap).over(window.rowsBetween(1 - LOOKBACK_ROWS, 0)),
            is_end_suspect.isNotNull() & (is_end_suspect | F.col("suspect")),
        ).toDF(*PANEL_KEY, "checks", "features_suspect", "spans_gap", "returns_suspect")

    check_names = F.sort_array(F.collect_set("check_name")).alias("checks")
    failed_checks = findings.groupBy(*PANEL_KEY).agg(check_names)
    bar_checks = (
        filter_by_market(bars, market)
        .select(*PANEL_KEY)
        .join(failed_checks, list(PANEL_KEY), "left")
    )
    bar_checks = bar_checks.withColumn("checks", F.coalesce("checks", F.array()))
    is_suspect = F.arrays_overlap("checks", F.lit(["ohlc_invalid", "price_gap"]))
    return apply_market_window(
        bar_checks.withColumn("suspect", is_suspect), compute_flags
    )


def _has_no_volume() -> Column:
    return (F.col("volume") == 0) | F.col("volume").isNull()


def _has_invalid_prices() -> Column:
    return (F.col("high") < F.col("low")) | (F.col("open") <= 0) | (F.col("close") <= 0)


def _build_finding(
    check: str, severity: str, observed: Column, detail: Column
) -> Column:
    return F.struct(
        F.lit(check).alias("check_name"),
        F.lit(severity).alias("severity"),
        observed.cast("double").alias("observed"),
        detail.alias("detail"),
    )
