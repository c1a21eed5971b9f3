"""Lead-lag correlations, event studies and rolling regressions of returns on sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions import moments
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.panel import clean_rows, is_clean
from marketpanel.operators.series import apply_range_window, with_neighbours
from marketpanel.settings import BAR_SECONDS, DAY
from marketpanel.sources.schemas import PANEL_KEY


def lead_lag(
    panel: DataFrame, max_offset: int = 12, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Compute the cross-correlation of clean sentiment and returns per asset and bar offset.

    A positive offset means that sentiment leads returns.
    """
    series = panel.select(
        *PANEL_KEY,
        F.when(is_clean(), F.col("sentiment_mean")).alias("x"),
        F.col("price_momentum_1").alias("y"),
    )
    return (
        _returns_at_offsets(series, "x", max_offset, max_offset, bar_seconds)
        .groupBy("asset", "bar_offset")
        .agg(*moments.pair_moments("x", "y"))
        .filter(F.col("n") >= 3)
        .select("asset", "bar_offset", "n", moments.correlation().alias("correlation"))
    )


def event_study(
    panel: DataFrame,
    threshold: float = 0.5,
    bars_before: int = 6,
    bars_after: int = 12,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Compute mean abnormal (market-adjusted) returns around sentiment surges and slumps."""
    velocity = F.when(is_clean(), F.col("sentiment_velocity_1"))
    event_kind = F.when(velocity >= threshold, "surge").when(
        velocity <= -threshold, "slump"
    )
    market_returns = panel.groupBy("ts_open").agg(
        F.avg("price_momentum_1").alias("market")
    )
    asset_returns = panel.select(
        *PANEL_KEY, "price_momentum_1", event_kind.alias("event_kind")
    )
    series = join_lookup(asset_returns, market_returns, ["ts_open"]).selectExpr(
        *PANEL_KEY, "event_kind", "price_momentum_1 - market AS y"
    )
    offset_window = Window.partitionBy("event_kind").orderBy("bar_offset")
    return (
        _returns_at_offsets(series, "event_kind", bars_before, bars_after, bar_seconds)
        .groupBy("event_kind", "bar_offset")
        .agg(F.count("*").alias("n"), F.avg("y").alias("mean_abnormal"))
        .withColumn("cumulative_abnormal", F.sum("mean_abnormal").over(offset_window))
    )


def rolling_regression(
    panel: DataFrame, window_seconds: int = 7 * DAY, min_rows: int = 10
) -> DataFrame:
    """Compute the rolling correlation and slope of the next return on sentiment per clean row."""

    def add_rolling_moments(df: DataFrame, window: WindowSpec) -> DataFrame:
        trailing_window = window.rangeBetween(1 - window_seconds, 0)
        return df.select(
            "*", *moments.pair_moments("sentiment_mean", "ret_1bar", trailing_window)
        )

    clean_df = clean_rows(panel, "sentiment_mean", "ret_1bar")
    is_estimable = (F.col("n") >= min_rows) & moments.both_have_variance()
    return apply_range_window(
        clean_df, ["asset"], add_rolling_moments, back=window_seconds
    ).select(
        *PANEL_KEY,
        "n",
        F.when(is_estimable, moments.correlation()).alias("correlation"),
        F.when(is_estimable, moments.slope()).alias("slope"),
    )


def _returns_at_offsets(
    series: DataFrame,
    anchor_col: str,
    bars_before: int,
    bars_after: int,
    bar_seconds: int,
) -> DataFrame:
    """Pair each non-null `anchor_col` value with its asset's non-null `y` at each `bar_offset`."""
    offset = F.expr(f"(neighbour.ts_open - ts_open) div {bar_seconds}")
    return (
        with_neighbours(series, ["asset"], ["y"], bars_before, bars_after, bar_seconds)
        .filter(F.col(anchor_col).isNotNull())
        .withColumn("neighbour", F.explode("neighbours"))
        .select("asset", anchor_col, offset.alias("bar_offset"), "neighbour.y")
    )
