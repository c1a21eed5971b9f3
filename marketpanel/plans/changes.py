"""Read only the part of a bar table that new or corrected bars can affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.joins import join_lookup
from marketpanel.plans.coverage import totals_of
from marketpanel.session import checkpoint
from marketpanel.settings import DAY, Market
from marketpanel.sources.schemas import PANEL_KEY
from marketpanel.sources.store import Table

# Initial search margin for neighbouring bars on each side of a change.
_DEFAULT_MARGIN_SECONDS = 7 * DAY


def read_bars_near_changes(
    table: Table, changes: DataFrame, rows: int, market: Market | None = None
) -> DataFrame:
    """Read the stored bars matching the keys in `changes`, plus `rows` bars on either side.

    The `reached` column flags each changed bar and the `rows` bars after it. `market` filters the
    table to one series per asset. Only partitions within a week of a change are scanned, unless a
    series continues after a longer gap.
    """

    def apply_market_filter(df: DataFrame) -> DataFrame:
        return df if market is None else filter_by_market(df, market)

    def read_ranges(ranges: DataFrame) -> DataFrame:
        stored = apply_market_filter(
            table.read_spans(ranges, lane=market and market.interval)
        )
        return checkpoint(
            _select_nearest_bars(join_lookup(stored, ranges, ["asset"]), rows)
        )

    ranges = checkpoint(_group_changes_into_ranges(changes))
    bars = read_ranges(ranges)
    widened = checkpoint(
        _widen_incomplete_ranges(
            ranges, bars, apply_market_filter(totals_of(table)), rows
        )
    )
    if not widened.isEmpty():
        bars = bars.union(read_ranges(widened))

    changed_keys = changes.select(*PANEL_KEY, F.lit(True).alias("changed"))
    flagged = bars.join(changed_keys, list(PANEL_KEY), "left").repartition("asset")
    trailing_window = (
        Window.partitionBy("asset").orderBy("ts_open").rowsBetween(-rows, 0)
    )
    is_affected = (F.count("changed").over(trailing_window) > 0).alias("reached")
    return flagged.dropDuplicates(list(PANEL_KEY)).select(
        *table.shape.file_columns, is_affected
    )


def _group_changes_into_ranges(changes: DataFrame) -> DataFrame:
    """Group each asset's nearby changes into `start` to `end` ranges with padded read bounds."""
    window = Window.partitionBy("asset").orderBy("ts_open")
    has_gap = (
        F.col("ts_open") - F.lag("ts_open").over(window) > 2 * _DEFAULT_MARGIN_SECONDS
    )
    with_range_ids = changes.withColumn("pause", has_gap).select(
        *PANEL_KEY, F.count_if("pause").over(window).alias("episode")
    )
    start, end = F.min("ts_open"), F.max("ts_open")
    return with_range_ids.groupBy("asset", "episode").agg(
        start.alias("start"),
        end.alias("end"),
        (start - _DEFAULT_MARGIN_SECONDS).alias("first"),
        (end + _DEFAULT_MARGIN_SECONDS).alias("last"),
    )


def _select_nearest_bars(bars: DataFrame, rows: int) -> DataFrame:
    """Select the bars inside each change range and the nearest `rows` bars on each side."""
    ts = F.col("ts_open")
    side = F.when(ts < F.col("start"), -1).when(ts > F.col("end"), 1).otherwise(0)
    distance_window = Window.partitionBy("asset", "episode", "side").orderBy(
        F.col("side") * ts
    )
    in_bounds = bars.filter(ts.between(F.col("first"), F.col("last"))).withColumn(
        "side", side
    )
    ranked = in_bounds.withColumn("place", F.row_number().over(distance_window))
    return ranked.filter((F.col("side") == 0) | (F.col("place") <= rows))


def _widen_incomplete_ranges(
    ranges: DataFrame, bars: DataFrame, bounds: DataFrame, rows: int
) -> DataFrame:
    """Return ranges short of bars on a side where the series continues, widened to its bounds."""
    before, after = (F.count_if(F.col("side") == side) >= rows for side in (-1, 1))
    flags = bars.groupBy("asset", "episode").agg(
        before.alias("before"), after.alias("after")
    )
    first = F.when(F.col("before"), F.col("first")).otherwise(
        F.least("first", "first_ts")
    )
    last = F.when(F.col("after"), F.col("last")).otherwise(
        F.greatest("last", "last_ts")
    )
    joined = ranges.join(flags, ["asset", "episode"], "left").join(bounds, "asset")
    incomplete = joined.filter((first < F.col("first")) | (last > F.col("last")))
    return incomplete.withColumns({"first": first, "last": last}).select(
        *ranges.columns
    )
