"""Window functions that scale to time series of any length.

A window partitioned only by asset puts the asset's entire history in one task. To avoid this, each
series is split into time buckets, and each bucket is padded with copies of the few neighbouring
rows that its window frames need. The results match those of an unbucketed window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.operators.spreading import repartition_small_input
from marketpanel.settings import BAR_SECONDS, DAY

STRETCH_SECONDS = 180 * DAY
TIME_BUCKET = "_stretch"

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def time_bucket_id(shift: int = 0) -> Column:
    """Return the ID of the time bucket containing `ts_open` plus `shift` seconds."""
    return F.floor((F.col("ts_open") + shift) / STRETCH_SECONDS)


def value_at_offset(column: Column | str, window: WindowSpec, seconds: int) -> Column:
    """Return the value exactly `seconds` later (earlier if negative), or null if no row exists."""
    return F.max(column).over(window.rangeBetween(seconds, seconds))


def apply_market_window(bars: DataFrame, transform: WindowTransform) -> DataFrame:
    """Add window features over each asset's bars in one market, using one scan and one shuffle.

    Series length is bounded (2,190 rows a year for 4-hour bars), so no time bucketing is needed.
    """
    return transform(
        repartition_small_input(bars, "asset"),
        Window.partitionBy("asset").orderBy("ts_open"),
    )


def apply_range_window(
    rows: DataFrame,
    series_key: Sequence[str],
    transform: WindowTransform,
    back: int = 0,
    ahead: int = 0,
) -> DataFrame:
    """Add window features that span at most `back` seconds before and `ahead` after `ts_open`.

    `transform` takes a DataFrame and a window ordered by `ts_open`, and adds the feature columns.
    """
    return _apply_bucket_features(
        _explode_overlapping_buckets(rows, back, ahead), series_key, transform
    )


def apply_row_window(
    rows: DataFrame,
    series_key: Sequence[str],
    transform: WindowTransform,
    rows_back: int,
) -> DataFrame:
    """Add window features that read `ts_open` up to `rows_back` rows back, regardless of gaps.

    Each series must have at most one row per `ts_open`.
    """
    lookback_rows = _get_bucket_lookback_rows(rows, series_key, rows_back)
    bucketed = _explode_overlapping_buckets(rows, 0, 0).unionByName(
        lookback_rows, allowMissingColumns=True
    )
    return _apply_bucket_features(bucketed, series_key, transform)


def with_neighbours(
    rows: DataFrame,
    series_key: Sequence[str],
    value_cols: Sequence[str],
    bars_back: int,
    bars_ahead: int,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Add `neighbours`, a time-ordered array of `ts_open` and `value_cols` from nearby rows.

    The current row is included unless `bars_ahead` is negative. Rows with a null value are
    excluded, as are rows that are not a whole number of bars away, which bounds the array size.
    """
    back = bars_back * bar_seconds
    ahead = bars_ahead * bar_seconds

    def add_neighbours(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_complete = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in value_cols)
        )
        neighbours = F.collect_list(
            F.when(is_complete, F.struct("ts_open", *value_cols))
        )
        return df.withColumn(
            "neighbours", neighbours.over(window.rangeBetween(-back, ahead))
        )

    with_phase = rows.withColumn("_phase", F.pmod("ts_open", F.lit(bar_seconds)))
    return apply_range_window(
        with_phase, [*series_key, "_phase"], add_neighbours, back, max(ahead, 0)
    ).drop("_phase")


def _explode_overlapping_buckets(rows: DataFrame, back: int, ahead: int) -> DataFrame:
    if not (back or ahead):
        return rows.withColumn(TIME_BUCKET, time_bucket_id())
    return rows.withColumn(
        TIME_BUCKET, F.explode(F.sequence(time_bucket_id(-ahead), time_bucket_id(back)))
    )


def _get_bucket_lookback_rows(
    rows: DataFrame, series_key: Sequence[str], count: int
) -> DataFrame:
    """Return the `count` rows preceding each bucket. Only each bucket's last rows are shuffled."""
    bucket_window = Window.partitionBy(*series_key, TIME_BUCKET).orderBy(
        F.desc("ts_open")
    )
    tail_rows = (
        rows.select(*series_key, "ts_open", time_bucket_id().alias(TIME_BUCKET))
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(F.col("_place") <= count)
    )
    series_window = Window.partitionBy(*series_key).orderBy("ts_open")
    preceding_rows = F.collect_list(F.struct("ts_open")).over(
        series_window.rowsBetween(-count, -1)
    )
    is_bucket_start = F.lag(TIME_BUCKET).over(series_window) != F.col(TIME_BUCKET)
    with_lookback = tail_rows.withColumn(
        "_before", F.when(is_bucket_start, preceding_rows)
    )
    return with_lookback.select(*series_key, TIME_BUCKET, F.inline("_before"))


def _apply_bucket_features(
    bucketed: DataFrame, series_key: Sequence[str], transform: WindowTransform
) -> DataFrame:
    window = Window.partitionBy(*series_key, TIME_BUCKET).orderBy("ts_open")
    partitioned = repartition_small_input(bucketed, *series_key, TIME_BUCKET)
    return (
        transform(partitioned, window)
        .filter(F.col(TIME_BUCKET) == time_bucket_id())
        .drop(TIME_BUCKET)
    )
