"""Filters and aggregations over stored price bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.times import bar_start, epoch, interval_seconds
from marketpanel.operators.keyed import first_per_key
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.operators.series import apply_row_window
from marketpanel.session import checkpoint
from marketpanel.settings import (
    BAR_SECONDS,
    CANDLES_PER_REQUEST,
    INTERVAL_SECONDS,
    STUDY_MARKET,
    Market,
)
from marketpanel.sources.schemas import BAR_KEY, SERIES_KEY


def in_market(market: Market = STUDY_MARKET) -> Column:
    """Return a predicate matching bars or candle pages with the market's exchange and interval."""
    return (F.col("exchange") == market.exchange) & (
        F.col("bar_interval") == market.interval
    )


def filter_by_market(df: DataFrame, market: Market = STUDY_MARKET) -> DataFrame:
    """Filter bars or candle pages to one exchange and interval."""
    return df.filter(in_market(market))


def get_high_watermarks(bars: DataFrame) -> DataFrame:
    """Return each series' high watermark, next fetch start and whether its last bar was open."""
    is_unfinished = F.col("ingested_at") <= F.col("ts_close")
    return bars.groupBy(*SERIES_KEY).agg(
        F.max("ts_open").alias("last_ts"),
        ((F.max("ts_open") + 1) * 1000).alias("since_ms"),
        F.max_by(is_unfinished, "ts_open").alias("last_unfinished"),
    )


def latest_per_asset(bars: DataFrame) -> DataFrame:
    """Return the latest bar per asset, breaking ties by exchange and then interval, ascending."""
    with_sort_key = bars.withColumn("_age", -F.col("ts_open"))
    latest = first_per_key(
        with_sort_key, ["asset"], ["_age", "exchange", "bar_interval"]
    )
    return latest.select(*bars.columns)


def resample(bars: DataFrame, bar_seconds: int = BAR_SECONDS) -> DataFrame:
    """Downsample finer series to bars of `bar_seconds`, separately for each source interval."""
    finer_intervals = [
        label
        for label, seconds in INTERVAL_SECONDS.items()
        if seconds < bar_seconds and bar_seconds % seconds == 0
    ]
    source_bars = bars.filter(
        F.col("bar_interval").isin(finer_intervals)
    ).withColumnsRenamed({"bar_interval": "source_interval", "ts_open": "source_ts"})
    bucket = bar_start("source_ts", bar_seconds).alias("ts_open")
    resampled = source_bars.groupBy("asset", "exchange", "source_interval", bucket).agg(
        F.min_by("open", "source_ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "source_ts").alias("close"),
        F.sum("volume").alias("volume"),
        F.when(F.count("volume_usd") == F.count("*"), F.sum("volume_usd")).alias(
            "volume_usd"
        ),
        F.count("*").alias("source_bars"),
    )
    covered_seconds = F.col("source_bars") * interval_seconds("source_interval")
    return resampled.withColumn("complete", covered_seconds == bar_seconds)


def find_missing_ranges(
    bars: DataFrame, as_of: int, page_size: int = CANDLES_PER_REQUEST
) -> DataFrame:
    """Return the ranges of missing bars in each series up to `as_of`, as a backfill plan.

    Gaps are derived from adjacent bars, so the cost does not depend on gap length.
    """
    step = interval_seconds()
    current_bar_ts = epoch(as_of) - F.pmod(epoch(as_of), step)
    is_aligned = F.pmod("ts_open", step) == 0
    existing = bars.filter(is_aligned & (F.col("ts_open") <= as_of)).select(
        *SERIES_KEY, "ts_open"
    )

    def add_previous_ts(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_ts", F.lag("ts_open").over(window))

    interior_gaps = apply_row_window(
        existing, SERIES_KEY, add_previous_ts, rows_back=1
    ).select(
        *SERIES_KEY,
        (F.col("previous_ts") + step).alias("gap_start"),
        (F.col("ts_open") - step).alias("gap_end"),
    )
    trailing_gaps = existing.groupBy(*SERIES_KEY).agg(
        (F.max("ts_open") + step).alias("gap_start"), current_bar_ts.alias("gap_end")
    )
    missing_count = ((F.col("gap_end") - F.col("gap_start")) / step).cast("bigint") + 1
    return (
        interior_gaps.unionByName(trailing_gaps)
        .filter(F.col("gap_start") <= F.col("gap_end"))
        .withColumn("missing_bars", missing_count)
        .withColumn("requests", F.ceil(F.col("missing_bars") / page_size))
        .withColumn("reaches_now", F.col("gap_end") == current_bar_ts)
    )


def venue_divergence(
    bars: DataFrame, exchange: str = STUDY_MARKET.exchange
) -> DataFrame:
    """Summarize the relative close price spread between other venues and `exchange`, per series."""
    join_key = ["asset", "bar_interval", "ts_open"]
    priced = bars.filter(F.col("close") > 0)
    reference_bars = priced.filter(F.col("exchange") == exchange)
    spreads = checkpoint(
        priced.filter(F.col("exchange") != exchange)
        .join(
            reference_bars.select(*join_key, F.col("close").alias("home_close")),
            join_key,
        )
        .select(*BAR_KEY, (F.col("close") / F.col("home_close") - 1).alias("spread"))
        .withColumn("distance", F.abs("spread"))
    )
    summary = aggregate_with_medians(
        spreads,
        SERIES_KEY,
        {"median_abs_spread": "distance"},
        F.count("*").alias("bars"),
        F.avg("spread").alias("mean_spread"),
        F.max("distance").alias("max_abs_spread"),
        F.min_by("ts_open", F.struct(-F.col("distance"), "ts_open")).alias("worst_ts"),
    )
    return summary.select(
        *SERIES_KEY,
        "bars",
        "mean_spread",
        "median_abs_spread",
        "max_abs_spread",
        "worst_ts",
    )
