"""Test the correctness and I/O cost of inserts, key lookups and range lookups."""

import random

import pytest
from pyspark.sql import functions as F

from marketpanel import Store
from marketpanel.operators.key_ranges import build_key_range_filter
from marketpanel.plans import lookup
from marketpanel.plans.post_table import insert_posts
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS, POSTS
from tests.helpers import bytes_read, corrupt_files, values
from tests.rows import NOW, START, bar, post

OLD_TS = START - 500 * DAY
# Minimum number of bytes fetched by a read from the middle of a file.
READ_BUFFER = 64 * 1024


@pytest.fixture
def cost_of_100_posts(store, rows_of):
    """Provide a function that measures the bytes read to insert 91 new and 9 existing posts.

    It takes the table's initial row count and a SQL expression that generates the post IDs.
    """

    def measure_insert_bytes(row_count, post_id_expr):
        def insert_range(start, end):
            ids_df = store.spark.range(start, end).selectExpr(
                f"{post_id_expr} AS post_id"
            )
            defaults_df = F.broadcast(rows_of(POSTS, post(0)).drop("post_id"))
            insert_posts(target_store, ids_df.crossJoin(defaults_df))

        target_store = Store(store.spark, f"{store.root}-{row_count}")
        insert_range(0, row_count)
        num_bytes = bytes_read(
            store.spark, lambda: insert_range(row_count - 9, row_count + 91)
        )
        assert target_store.posts.read().count() == row_count + 91
        return num_bytes

    return measure_insert_bytes


def test_insert_into_10x_larger_store_reads_few_extra_buffers(cost_of_100_posts):
    monotonic_id = "string(1700000000000 + 7919 * id)"
    small_bytes, large_bytes = (
        cost_of_100_posts(size, monotonic_id) for size in (70_000, 700_000)
    )
    assert 0 < large_bytes < small_bytes + 3 * READ_BUFFER


def test_hashed_ids_read_at_most_one_buffer_per_key_and_column(cost_of_100_posts):
    assert 0 < cost_of_100_posts(1_000_000, "md5(string(id))") < 100 * 2 * READ_BUFFER


def test_key_range_filter_is_selective_for_monotonic_ids(spark):
    def make_ids_df(numbers):
        return spark.createDataFrame(
            [(f"17{number:08d}",) for number in numbers], "id string"
        )

    keys = [*range(90_000, 100_000), 5, 40_000]
    matched_df = make_ids_df(range(100_000)).filter(
        build_key_range_filter(make_ids_df(keys), "id")
    )
    assert values(matched_df) == values(make_ids_df(keys))


def test_range_lookup_matches_plain_filter_and_prunes_partitions(store, rows_of):
    rng = random.Random(1)
    keys = {
        (rng.choice("AB"), START + rng.randrange(-9 * DAY, 9 * DAY)) for _ in range(300)
    }
    store.bars.append(rows_of(BARS, *(bar(ts, asset=asset) for asset, ts in keys)))
    corrupt_files(store.bars.append(rows_of(BARS, bar(OLD_TS, asset="A"))))
    timestamps = [ts for _, ts in sorted(keys)]
    ranges = [(rng.choice("ABC"), *rng.sample(timestamps, 2)) for _ in range(30)]
    ranges += [("A", START, 2**63 - 1), ("A", timestamps[0], timestamps[0])]
    ranges_df = store.spark.createDataFrame(
        [*ranges * 2, ("A", None, NOW)], ["asset", "first", "last"]
    )
    matched_df = lookup.read_rows_in_ranges(store.bars, ranges_df)
    assert matched_df.columns == [*BARS.columns, "first", "last"]
    assert values(matched_df, "asset", "ts_open", "first", "last") == sorted(
        (asset, ts, first, last)
        for asset, ts in keys
        for range_asset, first, last in set(ranges)
        if asset == range_asset and first <= ts <= last
    )
