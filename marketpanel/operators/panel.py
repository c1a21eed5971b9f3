"""Build the research panel: one row per asset and bar, with prices, sentiment or both."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import sentiment_quality
from marketpanel.functions.times import epoch
from marketpanel.operators.keyed import get_changed_rows, stack
from marketpanel.operators.prices import all_price_columns, forward_returns
from marketpanel.settings import BAR_SECONDS
from marketpanel.sources.schemas import (
    PANEL,
    PANEL_KEY,
    PRICE_FEATURES,
    PRICES,
    RETURNS,
    SIGNALS,
)

HAS_RETURNS = "has_returns"


def is_clean() -> Column:
    """Return a predicate for analysis-ready rows: those with price, sentiment and enough posts."""
    return (
        F.col("has_price")
        & F.col("has_sentiment")
        & (F.col("sentiment_quality") == "high")
    )


def clean_rows(panel: DataFrame, *present: str) -> DataFrame:
    """Filter to analysis-ready rows, dropping those with a null in any `present` column."""
    clean_df = panel.filter(is_clean())
    return clean_df.dropna(subset=list(present)) if present else clean_df


def select_sentiment_columns(signals: DataFrame) -> DataFrame:
    """Select the panel's sentiment columns from one model's all-platform sentiment bars."""
    return signals.select(
        *PANEL_KEY,
        "post_count",
        *SIGNALS,
        F.lit(True).alias("has_sentiment"),
        sentiment_quality(F.col("post_count")).alias("sentiment_quality"),
    )


def build_panel(
    bars: DataFrame, signals: DataFrame, as_of: int, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Full outer join one market's bars with one model's sentiment.

    Missing price or sentiment values stay null and are never filled with 0.
    """
    prices = all_price_columns(bars, bar_seconds).withColumn("has_price", F.lit(True))
    return (
        prices.join(select_sentiment_columns(signals), list(PANEL_KEY), "full")
        .fillna(
            {"has_price": False, "has_sentiment": False, "sentiment_quality": "missing"}
        )
        .withColumn("updated_at", epoch(as_of))
        .select(*PANEL.columns)
    )


def over_history(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Return the rows to upsert when merging a newly built panel into the stored one.

    If a built row has no price or no sentiment, those columns keep their stored values.
    """
    columns_by_condition = {
        "new.has_price": (*PRICES, *RETURNS, *PRICE_FEATURES, "has_price"),
        "new.has_sentiment": (
            "post_count",
            *SIGNALS,
            "has_sentiment",
            "sentiment_quality",
        ),
        "true": ("updated_at",),
    }
    update_conditions = {
        name: cond for cond, names in columns_by_condition.items() for name in names
    }
    return get_changed_rows(
        stored, built, PANEL_KEY, update_conditions, stamp="updated_at"
    )


def build_panel_updates(
    prices: DataFrame, returns: DataFrame, signals: DataFrame
) -> DataFrame:
    """Combine new prices, forward returns and sentiment into one row per key, with presence flags."""
    inputs_by_flag = {
        "has_price": prices,
        HAS_RETURNS: returns,
        "has_sentiment": signals.select(*PANEL_KEY, "post_count", *SIGNALS),
    }
    flagged = stack(
        df.withColumn(flag, F.lit(True)) for flag, df in inputs_by_flag.items()
    )
    agg_exprs = (
        F.max(name).alias(name) for name in flagged.columns if name not in PANEL_KEY
    )
    quality = F.when(F.col("has_sentiment"), sentiment_quality(F.col("post_count")))
    updates = (
        flagged.groupBy(*PANEL_KEY).agg(*agg_exprs).fillna(False, list(inputs_by_flag))
    )
    return updates.withColumn(
        "sentiment_quality", quality.when(F.col("has_price"), "missing")
    )


def patched(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the rows to upsert for the partial updates from `build_panel_updates`.

    Columns that an update does not provide keep their stored values.
    """
    needs_quality = "new.has_price AND old.sentiment_quality IS NULL"
    update_conditions = {
        **dict.fromkeys((*PRICES, *PRICE_FEATURES, "has_price"), "new.has_price"),
        **dict.fromkeys(RETURNS, f"new.{HAS_RETURNS}"),
        **dict.fromkeys(("post_count", *SIGNALS, "has_sentiment"), "new.has_sentiment"),
        "close": f"new.has_price OR new.{HAS_RETURNS}",
        "sentiment_quality": f"new.has_sentiment OR {needs_quality}",
        "updated_at": "true",
    }
    return get_changed_rows(
        stored, changes, PANEL_KEY, update_conditions, stamp="updated_at"
    )


def fill_missing_returns(
    panel: DataFrame, bars: DataFrame, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Backfill null forward returns from `bars` and return only the rows that changed.

    Existing returns are never overwritten.
    """
    incomplete_df = panel.select(*PANEL_KEY, *RETURNS).filter(
        " OR ".join(f"{name} IS NULL" for name in RETURNS)
    )
    known_returns = forward_returns(bars, bar_seconds).withColumnsRenamed(
        {name: f"known_{name}" for name in RETURNS}
    )
    filled_count = sum(
        (F.col(name).isNull() & F.col(f"known_{name}").isNotNull()).cast("bigint")
        for name in RETURNS
    )
    return_cols = [F.coalesce(name, f"known_{name}").alias(name) for name in RETURNS]
    return (
        incomplete_df.join(known_returns, list(PANEL_KEY))
        .select(*PANEL_KEY, *return_cols, filled_count.alias("filled"))
        .filter(F.col("filled") > 0)
    )
