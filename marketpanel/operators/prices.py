"""Compute price features and forward returns from one market's bars.

Momentum and volatility use row-based windows, so they span missing bars. Forward returns use exact
time offsets, so a missing bar is never replaced by its neighbour. Only forward returns look ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.numeric import log_ratio, log_return
from marketpanel.operators.series import value_at_offset, apply_market_window
from marketpanel.settings import BAR_SECONDS
from marketpanel.sources.schemas import (
    MOMENTUM_LAGS,
    PANEL_KEY,
    PRICE_FEATURES,
    PRICES,
    RETURNS,
)

VOLATILITY_BARS = 6
LOOKBACK_ROWS = max(*MOMENTUM_LAGS.values(), VOLATILITY_BARS)
SYNCED_COLUMNS = (*PRICES, "log_volume", "bar_range", *MOMENTUM_LAGS)


def with_bar_features(bars: DataFrame) -> DataFrame:
    """Add per-bar features: log dollar volume and high-low range relative to the open."""
    return bars.withColumns(
        {
            "log_volume": F.log("volume_usd"),
            "bar_range": F.try_divide(F.col("high") - F.col("low"), F.col("open")),
        }
    )


def price_panel(bars: DataFrame) -> DataFrame:
    """Return each bar's prices and the features maintained during ingestion."""
    momentum_df = apply_market_window(bars.select(*PANEL_KEY, *PRICES), _with_momentum)
    return with_bar_features(momentum_df).select(*PANEL_KEY, *SYNCED_COLUMNS)


def compute_affected_prices(bars: DataFrame) -> DataFrame:
    """Return prices and backward-looking features for the bars flagged `reached`.

    The remaining bars only provide closes for the lookback windows.
    """
    features_df = apply_market_window(
        bars.select(*PANEL_KEY, *PRICES, "reached"), _with_volatility
    )
    return with_bar_features(features_df.filter("reached")).select(
        *PANEL_KEY, *PRICES, *PRICE_FEATURES
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute each bar's return and the sample standard deviation of the last six returns.

    The standard deviation is null unless all six returns exist.
    """
    features_df = apply_market_window(
        bars.select(*PANEL_KEY, "close"), _with_volatility
    )
    return features_df.select(*PANEL_KEY, "price_momentum_1", "realized_vol_6")


def forward_returns(bars: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Compute log returns from each bar to the closed bars 1, 3, 6 and 12 intervals later."""

    def add_returns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_forward_returns(rows, window, bar_seconds)

    closes = bars.select(*PANEL_KEY, "close", _final_close())
    return apply_market_window(closes, add_returns).select(
        *PANEL_KEY, "close", *RETURNS
    )


def all_price_columns(bars: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Compute all of the panel's price columns with a single shuffle of the bars."""

    def add_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return _with_volatility(
            _with_forward_returns(rows, window, bar_seconds), window
        )

    prices = bars.select(*PANEL_KEY, *PRICES, _final_close())
    features_df = apply_market_window(prices, add_features)
    return with_bar_features(features_df).select(
        *PANEL_KEY, *PRICES, *RETURNS, *PRICE_FEATURES
    )


def diff_price_panels(old_bars: DataFrame, new_bars: DataFrame) -> DataFrame:
    """Return the price panel rows added or changed between `old_bars` and `new_bars`.

    `change_kind` is 'added' for a new bar, 'revised' for changed prices, and 'knock_on' when only
    a lagged close used to compute momentum has changed.
    """

    def add_diff_columns(rows: DataFrame, window: WindowSpec) -> DataFrame:
        lagged_closes = F.array(
            *(F.lag("close", lag).over(window) for lag in MOMENTUM_LAGS.values())
        )
        return _with_momentum(rows, window).withColumns(
            {"prices": F.array(*PRICES), "bases": lagged_closes}
        )

    old_df = apply_market_window(old_bars.select(*PANEL_KEY, *PRICES), add_diff_columns)
    new_df = apply_market_window(new_bars.select(*PANEL_KEY, *PRICES), add_diff_columns)
    old_values = old_df.selectExpr(
        *PANEL_KEY, "prices AS old_prices", "bases AS old_bases"
    )
    change_kind = (
        F.when(F.col("old_prices").isNull(), "added")
        .when(F.col("old_prices") != F.col("prices"), "revised")
        .when(F.col("old_bases") != F.col("bases"), "knock_on")
    )
    return (
        with_bar_features(new_df.join(old_values, list(PANEL_KEY), "left"))
        .select(*PANEL_KEY, *SYNCED_COLUMNS, change_kind.alias("change_kind"))
        .filter(F.col("change_kind").isNotNull())
    )


def _final_close() -> Column:
    """Return the close, or null if the bar was ingested while still open."""
    return F.when(F.col("ingested_at") > F.col("ts_close"), F.col("close")).alias(
        "final_close"
    )


def _with_momentum(rows: DataFrame, window: WindowSpec) -> DataFrame:
    return rows.withColumns(
        {
            name: log_ratio(F.col("close"), F.lag("close", lag).over(window))
            for name, lag in MOMENTUM_LAGS.items()
        }
    )


def _with_volatility(rows: DataFrame, window: WindowSpec) -> DataFrame:
    rolling_window = window.rowsBetween(1 - VOLATILITY_BARS, 0)
    is_complete = F.count("price_momentum_1").over(rolling_window) == VOLATILITY_BARS
    stddev = F.stddev_samp("price_momentum_1").over(rolling_window)
    return _with_momentum(rows, window).withColumn(
        "realized_vol_6", F.when(is_complete, stddev)
    )


def _with_forward_returns(
    rows: DataFrame, window: WindowSpec, bar_seconds: int
) -> DataFrame:
    return rows.withColumns(
        {
            name: log_return(
                value_at_offset("final_close", window, horizon * bar_seconds),
                F.col("close"),
            )
            for name, horizon in RETURNS.items()
        }
    )
