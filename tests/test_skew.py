"""Check that the code paths for skewed groups and large lookups match the default results."""

import random
import statistics
from collections import defaultdict
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketpanel.operators import joins, ranking, series, threads
from marketpanel.queries.catalog import QUERIES
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    explain_plan,
    run_checks_concurrently,
    values,
)

SKEW_SPLIT_QUERIES = [
    "author_track_record",
    "bars_incremental",
    "bars_missing_ranges",
    "comment_thread_rollup",
    "dq_outlier_zscore",
    "dq_price_gap",
    "panel_profile",
    "post_price_reaction",
    "post_volume_spikes",
    "reddit_top_comments",
    "research_panel",
    "sentiment_bars",
    "sentiment_decay",
    "sentiment_event_study",
    "signal_lead_lag",
    "signal_quintile_returns",
    "signal_rank_ic",
    "signal_rolling_correlation",
    "venue_price_divergence",
    "walk_forward_forecast",
]


@contextmanager
def tiny_limits(spark):
    """Lower the thresholds so a few rows count as a skewed group or as too large to broadcast."""
    coalesce_key = "spark.sql.adaptive.coalescePartitions.enabled"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "ROWS_PER_TASK", 7)
        patch.setattr(ranking, "WINDOW_ROWS", 5)
        patch.setattr(ranking, "MEDIAN_ROWS", 3)
        patch.setattr(threads, "BROADCAST_POINTERS", 0)
        patch.setattr(series, "STRETCH_SECONDS", 50_000)
        # Disable AQE coalescing so small shuffles keep eight partitions and groups span tasks.
        spark.conf.set(coalesce_key, "false")
        try:
            yield
        finally:
            spark.conf.unset(coalesce_key)


@pytest.fixture(scope="module")
def split_comparisons(spark, odd_dir):
    def compare(query):
        assert assert_matches_sql(QUERIES[query](spark, odd_dir), query, odd_dir)

    with tiny_limits(spark):
        return run_checks_concurrently(compare, SKEW_SPLIT_QUERIES)


@pytest.mark.parametrize("query", SKEW_SPLIT_QUERIES)
def test_skew_split_results_match_reference_sql(split_comparisons, query):
    split_comparisons[query].result()


def test_small_lookup_is_broadcast(spark):
    joined = joins.join_lookup(spark.range(100), spark.range(5), ["id"])
    assert "BroadcastHashJoin" in explain_plan(joined)


@pytest.mark.parametrize(
    "holder",
    [
        "wide",
        "binary(wide)",
        "array(wide)",
        "map(1, wide)",
        "named_struct('a.b', array(wide))",
    ],
)
def test_wide_values_count_towards_broadcast_limit_at_any_depth(
    spark, monkeypatch, holder
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 4000)
    for width, should_broadcast in [(10, True), (1000, False)]:
        texts = spark.range(6).selectExpr(
            "id", f"IF(id > 0, repeat('x', {width}), NULL) AS wide"
        )
        joined = joins.join_lookup(
            spark.range(100), texts.selectExpr("id", holder), ["id"]
        )
        assert ("SortMergeJoin" not in explain_plan(joined)) == should_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_join_distributes_hot_key_across_partitions(spark, how):
    df = spark.range(400, numPartitions=40).selectExpr(
        "IF(id < 200, 0, nullif(id % 7, 6)) key"
    )
    lookup = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    with tiny_limits(spark):
        joined = joins.join_lookup(df, lookup, ["key"], how)
        assert_same_rows(joined, df.join(lookup, "key", how))
        key_partitions = values(joined.select("key", F.spark_partition_id()))
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) > 4
    if how == "left":
        assert (
            len({partition_id for key, partition_id in key_partitions if key is None})
            > 4
        )


def test_medians_are_exact_below_and_above_memory_limit(spark):
    limit, rng = ranking.MEDIAN_ROWS, random.Random(3)
    sizes = [1, 2, 3, 4, limit, limit + 1, limit + 2]
    groups = {size: [rng.gauss(0, 1) for _ in range(size)] for size in sizes}
    pairs = [(size, value) for size, samples in groups.items() for value in samples]
    df = spark.createDataFrame(
        [*pairs, (0, None)], "size int, value double"
    ).repartition(5)
    medians = ranking.aggregate_with_medians(df, ["size"], {"median": "value"})
    expected = [(size, statistics.median(samples)) for size, samples in groups.items()]
    assert values(medians) == [(0, None), *expected]


def test_top_n_per_group_matches_full_sort(spark):
    rng, groups = random.Random(5), defaultdict(list)
    for row_id in range(4000):
        groups[min(row_id % 5, 1)].append((rng.randrange(40), row_id))
    df = spark.createDataFrame(
        [(group, *row) for group in groups for row in groups[group]],
        "g int, v int, id int",
    )
    top = ranking.top_n_per_group(df, ["g"], [F.asc("v")], "id", 1500, "rank")
    assert values(top) == [
        (group, *row, rank)
        for group in (0, 1)
        for rank, row in enumerate(sorted(groups[group])[:1500], start=1)
    ]


def test_row_lag_spans_empty_and_sparse_time_buckets(spark):
    span = series.STRETCH_SECONDS
    timestamps = [-3 * span, -1, 0, 1, 2, 3, 4, span, 5 * span, 9 * span - 1, 9 * span]
    df = spark.createDataFrame(
        [("a", ts) for ts in timestamps], "asset string, ts_open bigint"
    )

    def add_lag(input_df, window):
        return input_df.withColumn("back", F.lag("ts_open", 3).over(window))

    asset_window = Window.partitionBy("asset").orderBy("ts_open")
    assert_same_rows(
        series.apply_row_window(df, ["asset"], add_lag, 3), add_lag(df, asset_window)
    )
