"""Transform pages of exchange candles into rows of the bar table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch, interval_seconds
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import last_per_key
from marketpanel.sources.schemas import BAR_KEY, BARS, OHLCV, SERIES_KEY

# Deduplication order for a bar's candles: keep the latest page, then the highest index within it.
ARRIVAL_ORDER = ("seq", "candle_index")


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per candle, keeping the page metadata.

    Each candle is an array of [open time in ms, open, high, low, close, volume].
    """
    candles = F.posexplode("candles").alias("candle_index", "candle")
    return pages.select("seq", "fetched_at", *SERIES_KEY, candles).withColumn(
        "candle_index", F.col("candle_index").cast("bigint")
    )


def validate_candles(pages: DataFrame) -> DataFrame:
    """Return every candle with a `reject_reason`, which is null for valid candles."""
    any_null_sql = " OR ".join(
        f"get(candle, {i}) IS NULL" for i in range(1 + len(OHLCV))
    )
    reason = F.when(interval_seconds().isNull(), "unknown_interval").when(
        F.expr(any_null_sql), "incomplete"
    )
    return flatten_pages(pages).withColumn("reject_reason", reason)


def rejected_candles(pages: DataFrame) -> DataFrame:
    """Return the candles that fail validation, deduplicated by page and index."""
    rejected = validate_candles(pages).filter(F.col("reject_reason").isNotNull())
    return rejected.dropDuplicates(list(ARRIVAL_ORDER))


def accepted_candles(pages: DataFrame) -> DataFrame:
    """Parse valid candles into typed columns, without deduplicating them."""
    return (
        validate_candles(pages)
        .filter(F.col("reject_reason").isNull())
        .select(
            *ARRIVAL_ORDER,
            "fetched_at",
            *SERIES_KEY,
            F.floor(F.get("candle", 0) / 1000).alias("ts_open"),
            *(F.get("candle", i).alias(name) for i, name in enumerate(OHLCV, start=1)),
        )
    )


def with_bar_columns(candles: DataFrame) -> DataFrame:
    """Add `ts_close` (the bar's last second) and `volume_usd` (volume times the close price)."""
    return candles.withColumns(
        {
            "ts_close": F.col("ts_open") + interval_seconds() - 1,
            "volume_usd": F.col("close") * F.col("volume"),
        }
    )


def to_bars(candles: DataFrame, as_of: int) -> DataFrame:
    """Convert the latest candle per bar to a bar table row, keeping the arrival order columns."""
    latest = last_per_key(candles.drop("fetched_at"), BAR_KEY, ARRIVAL_ORDER)
    constant_columns = {
        "trade_count": F.lit(None).cast("bigint"),
        "ingested_at": epoch(as_of),
    }
    return (
        with_bar_columns(latest)
        .withColumns(constant_columns)
        .select(*BARS.file_columns)
    )


def filter_incremental_candles(
    candles: DataFrame, bars: DataFrame, new_series_since: int
) -> DataFrame:
    """Keep candles past their series' high watermark. New series start at `new_series_since`."""
    watermarks = bars.groupBy(*SERIES_KEY).agg(
        (F.max("ts_open") + 1).alias("_resume_at")
    )
    return (
        join_lookup(candles, watermarks, SERIES_KEY, "left")
        .filter(F.col("ts_open") >= F.coalesce("_resume_at", epoch(new_series_since)))
        .drop("_resume_at")
    )


def classify_upsert_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each bar after an upsert as 'inserted', 'replaced' or 'kept'.

    Both inputs must include the arrival order columns, which are null for bars that were not
    ingested from candles.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    outcome = (
        F.when(F.col("earlier").isNull(), "inserted")
        .when(F.col("earlier") != arrival, "replaced")
        .otherwise("kept")
    )
    candle_bars = (
        after.filter(F.col("seq").isNotNull())
        .join(before.select(*BAR_KEY, arrival.alias("earlier")), list(BAR_KEY), "left")
        .select(*BARS.columns, outcome.alias("outcome"))
    )
    non_candle_bars = after.filter(F.col("seq").isNull()).select(*BARS.columns)
    return candle_bars.unionByName(non_candle_bars.withColumn("outcome", F.lit("kept")))
