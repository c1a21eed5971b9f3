"""Read-only lookups of stored rows by key or time range."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_lookup
from marketpanel.operators.key_ranges import build_key_range_filter
from marketpanel.plans.key_index import KeyIndex
from marketpanel.session import checkpoint
from marketpanel.settings import DAY
from marketpanel.sources.schemas import POST_LOOKUP_KEY
from marketpanel.sources.store import Store, Table
from marketpanel.sources.versions import EARLIEST, LATEST


def read_posts_by_key(store: Store, keys: DataFrame) -> DataFrame:
    """Read the stored posts for any number of (`platform`, `post_id`) keys, without duplicates."""
    return KeyIndex(store.posts).fetch(
        checkpoint(keys.select(*POST_LOOKUP_KEY).distinct())
    )


def read_rows_in_ranges(
    table: Table, ranges: DataFrame, key_col: str = "asset"
) -> DataFrame:
    """Read full rows for any number of ranges, given as `key_col`, `first` and `last` columns.

    Bounds are inclusive epoch seconds. A row is returned once for each distinct range that contains
    it, with that range's `first` and `last`. Only partitions overlapping the ranges are scanned.
    Rows are joined to ranges on key and day.
    """
    valid_ranges = ranges.select(key_col, "first", "last").filter(
        F.col("first") <= F.col("last")
    )
    valid_ranges = checkpoint(valid_ranges.distinct())
    exploded = valid_ranges.withColumn(
        "_day", F.explode(F.sequence(_day("first"), _day("last")))
    )
    range_list = F.collect_list(F.struct("first", "last")).alias("_spans")
    ranges_by_day = exploded.groupBy(key_col, "_day").agg(range_list)
    time_col = table.shape.time_column
    df = table.read_spans(valid_ranges).filter(
        build_key_range_filter(valid_ranges, key_col)
    )
    joined = join_lookup(
        df.withColumn("_day", _day(time_col)), ranges_by_day, [key_col, "_day"]
    )
    candidates = joined.select(*table.shape.columns, F.inline("_spans"))
    return candidates.filter(F.col(time_col).between(F.col("first"), F.col("last")))


def _day(time_col: str) -> Column:
    """Return the epoch day, clamped like the store's partitions to bound open-ended ranges."""
    return F.expr(
        f"least(greatest(bigint(`{time_col}`), {EARLIEST}), {LATEST}) div {DAY}"
    )
