"""Exact ranks, top-N rows and medians for groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint

# Maximum group size to sort in a single task.
WINDOW_ROWS = 1_000_000
# Maximum group size for computing a median in memory.
MEDIAN_ROWS = 50_000

_TOP_N_SALT_BUCKETS = 1024
_SIZE_BUCKETS = 32_768

Transform = Callable[[DataFrame], DataFrame]


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    identity: str,
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top `limit` rows per group, ranked from 1, breaking ties by lowest `identity`.

    Rows are first ranked within salt buckets, so only each bucket's top rows reach the group's
    final task. Salting by input partition id lets Spark drop the other rows before the shuffle.
    """
    if limit < 0:
        raise ValueError("limit must not be negative")

    def take_top_n(df: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order, identity)
        )
        return df.withColumn(rank, row_number).filter(F.col(rank) <= limit)

    salted_df = rows.withColumn("_slice", F.spark_partition_id() % _TOP_N_SALT_BUCKETS)
    candidates = take_top_n(salted_df, *group, "_slice").drop("_slice", rank)
    return take_top_n(candidates, *group).withColumn(rank, F.col(rank).cast("bigint"))


def with_running_totals(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], weight: Column
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight` per group, and the group's `total`.

    Rows are range-partitioned, so a large group spans many tasks; each partition is then offset by
    the sum of the preceding ones. Range boundaries are sampled, so a checkpoint keeps them stable.
    """
    repartitioned_df = rows.withColumn("_weight", weight).repartitionByRange(
        *group, *order
    )
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("_slice", F.spark_partition_id())
    )
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed_df.groupBy(*group, "_slice")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group,
            "_slice",
            F.coalesce(F.sum("_weight").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
            F.sum("_weight").over(group_window).alias("total"),
        )
    )
    partition_window = Window.partitionBy(*group, "_slice").orderBy(*order)
    running_sum = F.sum("_weight").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed_df.join(offsets, [*group, "_slice"])
        .withColumn("running", F.col("_offset") + running_sum)
        .drop("_slice", "_weight", "_offset")
    )


def with_row_numbers(
    rows: DataFrame, group: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `place`, the 1-based row number within each group, and the group's `total` row count."""

    def number_small_groups(small_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*group)
        row_number = F.row_number().over(group_window.orderBy(*order)).cast("bigint")
        return small_df.withColumns(
            {"place": row_number, "total": F.count("*").over(group_window)}
        )

    def number_large_groups(large_df: DataFrame) -> DataFrame:
        return with_running_totals(large_df, group, order, F.lit(1)).withColumnRenamed(
            "running", "place"
        )

    return _apply_by_group_size(
        rows, group, WINDOW_ROWS, number_small_groups, number_large_groups
    )


def average_ranks(
    rows: DataFrame, group: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each of `value_cols` with its rank in the group, averaging the ranks of ties.

    The columns must not contain nulls.
    """

    def rank_small_groups(small_df: DataFrame) -> DataFrame:
        windows = {
            name: Window.partitionBy(*group).orderBy(name) for name in value_cols
        }
        return small_df.withColumns(
            {
                name: (F.rank().over(w) + F.count("*").over(w)) / 2
                for name, w in windows.items()
            }
        )

    def rank_large_groups(large_df: DataFrame) -> DataFrame:
        ranked_df = large_df
        for name in value_cols:
            mean_rank = (F.col("running") - (F.col("count") - 1) / 2).alias("_rank")
            lookup = _count_ties(large_df, group, name).select(*group, name, mean_rank)
            ranked_df = join_lookup(ranked_df, lookup, [*group, name])
            ranked_df = ranked_df.drop(name).withColumnRenamed("_rank", name)
        return ranked_df

    return _apply_by_group_size(
        rows, group, WINDOW_ROWS, rank_small_groups, rank_large_groups
    )


def aggregate_with_medians(
    rows: DataFrame,
    group: Sequence[str],
    medians: Mapping[str, str],
    *aggregates: Column,
    times: str | None = None,
) -> DataFrame:
    """Compute `aggregates` and exact medians per group.

    `medians` maps output names to input columns. `times` optionally names a column of frequency
    weights, which apply to the medians only.
    """
    rows = rows.withColumn("_times", F.col(times) if times else F.lit(1))

    def aggregate_small_groups(small_df: DataFrame) -> DataFrame:
        sorted_arrays = (
            _sorted_values(c, bool(times)).alias(name) for name, c in medians.items()
        )
        median_exprs = {name: _median(F.col(name), bool(times)) for name in medians}
        return (
            small_df.groupBy(*group)
            .agg(*aggregates, *sorted_arrays)
            .withColumns(median_exprs)
        )

    def aggregate_large_groups(large_df: DataFrame) -> DataFrame:
        value_cols = [
            F.col(column).cast("double").alias(name) for name, column in medians.items()
        ]
        unpivoted_df = large_df.unpivot(
            [*group, "_times"], value_cols, "_name", "_value"
        ).dropna()
        max_rank = F.col("running")
        min_rank = F.col("running") - F.col("count") + 1
        medians_df = (
            _count_ties(unpivoted_df, [*group, "_name"], "_value", "_times")
            .filter(
                (2 * max_rank >= F.col("total")) & (2 * min_rank <= F.col("total") + 2)
            )
            .groupBy(*group)
            .pivot("_name", list(medians))
            .avg("_value")
        )
        summary = (
            large_df.groupBy(*group)
            .agg(F.count("*").alias("_rows"), *aggregates)
            .drop("_rows")
        )
        return summary.join(medians_df, list(group), "left")

    # Hash bucket counts give an upper bound on group size without shuffling the group keys.
    bucket_counts = rows.groupBy(
        F.pmod(F.xxhash64(F.struct(*group)), F.lit(_SIZE_BUCKETS))
    ).count()
    if bucket_counts.filter(F.col("count") > MEDIAN_ROWS).isEmpty():
        return aggregate_small_groups(rows)
    return _apply_by_group_size(
        rows, group, MEDIAN_ROWS, aggregate_small_groups, aggregate_large_groups
    )


def _sorted_values(column: str, weighted: bool) -> Column:
    """Collect a group's non-null values into a sorted array, with their weights if `weighted`.

    For small groups, an array is far cheaper than the per-group hash map that `percentile` builds.
    """
    value = F.col(column).cast("double")
    if weighted:
        value = F.when(value.isNotNull(), F.struct(value.alias("value"), "_times"))
    return F.sort_array(F.collect_list(value))


def _median(values: Column, weighted: bool) -> Column:
    """Return the median of a `_sorted_values` array, or null if it is empty."""

    def midpoint(low: Column, high: Column) -> Column:
        return F.when(low == high, low).otherwise(0.5 * low + 0.5 * high)

    if not weighted:
        return midpoint(
            *(F.get(values, F.shiftright(F.size(values) - n, 1)) for n in (1, 0))
        )

    def build_state(balance: Column, low: Column, high: Column) -> Column:
        return F.struct(balance.alias("lead"), low.alias("low"), high.alias("high"))

    def update_state(acc: Column, x: Column) -> Column:
        # `lead` is the remaining weight minus the weight already processed.
        low = F.when(acc["lead"] > 0, x["value"]).otherwise(acc["low"])
        high = F.when(acc["lead"] >= 0, x["value"]).otherwise(acc["high"])
        return build_state(acc["lead"] - 2 * x["_times"], low, high)

    total_weight = F.aggregate(
        values, F.lit(0).cast("long"), lambda acc, x: acc + x["_times"]
    )
    initial_state = build_state(total_weight, *[F.lit(None).cast("double")] * 2)
    return F.aggregate(
        values,
        initial_state,
        update_state,
        lambda acc: midpoint(acc["low"], acc["high"]),
    )


def _apply_by_group_size(
    rows: DataFrame,
    group: Sequence[str],
    limit: int,
    transform_small: Transform,
    transform_large: Transform,
) -> DataFrame:
    """Apply `transform_large` to groups with over `limit` rows and `transform_small` to the rest.

    Group keys must not be null.
    """
    group_sizes = rows.groupBy(*group).agg(F.count("*").alias("_size"))
    large_groups = checkpoint(group_sizes.filter(F.col("_size") > limit))
    if large_groups.isEmpty():
        return transform_small(rows)
    joined_df = join_lookup(rows, large_groups, group, "left")
    is_large = F.col("_size").isNotNull()
    small_df, large_df = (
        joined_df.filter(cond).drop("_size") for cond in (~is_large, is_large)
    )
    return transform_small(small_df).unionByName(transform_large(large_df))


def _count_ties(
    rows: DataFrame, group: Sequence[str], value_col: str, times: str = "1"
) -> DataFrame:
    value_counts = rows.groupBy(*group, value_col).agg(
        F.sum(F.expr(times)).alias("count")
    )
    return with_running_totals(value_counts, group, [value_col], F.col("count"))
