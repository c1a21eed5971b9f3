from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from marketpanel import Store
from marketpanel.operators import clustering
from marketpanel.settings import DAY, FOLDER_ROWS
from marketpanel.sources.schemas import BARS, PANEL, POSTS
from tests.helpers import values
from tests.rows import START, bar, panel_row, post

OLD_TS = START - 200 * DAY


def closes(table):
    return values(table.read(), "ts_open", "close")


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert store.bars.read().columns == list(BARS.columns)
    assert store.bars.read().count() == 0
    assert not store.bars.exists()


def test_insert_new_keeps_first_row_per_key(store, rows_of):
    store.posts.insert_new(rows_of(POSTS, post("a", upvotes=1)))
    batch = rows_of(
        POSTS, post("a", OLD_TS, upvotes=9), post("a", platform="twitter", upvotes=2)
    )
    assert values(store.posts.insert_new(batch), "platform") == [("twitter",)]
    assert values(store.posts.read(), "platform", "upvotes") == [
        ("reddit", 1),
        ("twitter", 2),
    ]


def test_upsert_rewrites_only_affected_partitions(store, rows_of):
    store.bars.upsert(rows_of(BARS, bar(OLD_TS, 1.0), bar(START, 2.0), bar(-5, 3.0)))
    before = store.bars.version().folders
    store.bars.upsert(rows_of(BARS, bar(START, 4.0), bar(START + 1, 5.0)))
    after = store.bars.version().folders
    assert closes(store.bars) == [
        (-5, 3.0),
        (OLD_TS, 1.0),
        (START, 4.0),
        (START + 1, 5.0),
    ]
    changed = [
        partition for partition in after if after[partition] != before[partition]
    ]
    assert [partition // store.bars.version().lanes for partition in changed] == [
        START // DAY
    ]


def test_upsert_rewrites_only_files_with_changed_rows(store, rows_of):
    def upsert_and_get_replaced_files(*bars):
        before = set(store.bars.read().inputFiles())
        store.bars.upsert(rows_of(BARS, *bars))
        return before - set(store.bars.read().inputFiles())

    large_partition = [bar(START + DAY, asset=str(n)) for n in range(FOLDER_ROWS)]
    others = [
        *large_partition,
        bar(START, bar_interval="1h"),
        bar(START, bar_interval="odd"),
    ]
    store.bars.upsert(rows_of(BARS, bar(START), bar(START, asset="ETH"), *others))
    assert (
        upsert_and_get_replaced_files(bar(START + 1), bar(START, asset="NEW")) == set()
    )
    version = store.bars.version()
    assert (
        upsert_and_get_replaced_files(bar(START), *others) == set()
        and store.bars.version() == version
    )
    rewritten = store.spark.read.parquet(
        *upsert_and_get_replaced_files(bar(START, 9.0), *others)
    )
    assert values(rewritten, "asset", "bar_interval", "ts_open") == [
        ("BTC", "4h", START),
        ("ETH", "4h", START),
    ]


def test_files_are_sorted_by_asset_and_time(store, rows_of):
    keys = [(asset, START + offset) for offset in (2, 0, 1) for asset in "CAB"]
    (path,) = store.bars.append(
        rows_of(BARS, *(bar(t, asset=a) for a, t in keys))
    ).inputFiles()
    assert store.spark.read.parquet(path).select(
        "asset", "ts_open"
    ).collect() == sorted(keys)


def test_upsert_overwrites_only_supplied_columns(store, rows_of):
    stored = panel_row(START, close=1.0, open=1.0, post_count=7, has_sentiment=None)
    store.panel.upsert(rows_of(PANEL, stored))
    changes = rows_of(
        PANEL, panel_row(START, close=None), panel_row(START + 1, close=2.0)
    )
    store.panel.upsert(changes.select("asset", "ts_open", "close", "updated_at"))
    assert values(
        store.panel.read(), "ts_open", "close", "post_count", "has_sentiment"
    ) == [
        (START, None, 7, None),
        (START + 1, 2.0, None, False),
    ]


def test_append_can_move_a_row_to_another_partition(store, rows_of):
    store.posts.append(rows_of(POSTS, post("a", OLD_TS), post("b", OLD_TS), post("c")))
    untouched_files = store.posts.append(rows_of(POSTS, post("d", OLD_TS))).inputFiles()
    store.posts.append(
        rows_of(POSTS, post("a")), replacing=rows_of(POSTS, post("a", OLD_TS))
    )
    stored = values(store.posts.read(), "post_id", "post_ts")
    assert stored == [("a", START), ("b", OLD_TS), ("c", START), ("d", OLD_TS)]
    assert set(untouched_files) <= set(store.posts.read().inputFiles())


def test_unused_folders_contain_exactly_the_unreferenced_files(store, rows_of):
    store.bars.upsert(rows_of(BARS, bar(OLD_TS, 1.0), bar(START, 2.0)))
    store.bars.upsert(rows_of(BARS, bar(START, 3.0)))
    unused_prefixes = tuple(f"{folder}/" for folder in store.bars.unused_folders())
    files = Path(store.bars.path).rglob("*.parquet")
    active_files = {
        file.as_uri() for file in files if not str(file).startswith(unused_prefixes)
    }
    assert set(map(unquote, active_files)) == set(store.bars.read().inputFiles())


def test_reader_snapshot_is_isolated_from_later_writes(store, rows_of):
    store.bars.upsert(rows_of(BARS, bar(START, 1.0)))
    snapshot_df = store.bars.read()
    store.bars.rebuild(rows_of(BARS, bar(OLD_TS, 2.0)))
    assert values(snapshot_df, "close") == [(1.0,)]
    assert closes(store.bars) == [(OLD_TS, 2.0)]


def test_external_data_is_read_in_place_and_never_modified(store, landing, rows_of):
    landing.deliver(BARS, [bar(OLD_TS, 1.0), bar(START, 2.0), bar(START + 1, 3.0)])
    (source_file,) = Path(landing.path(BARS)).iterdir()
    original_bytes = source_file.read_bytes()
    for _ in range(2):
        store.bars.adopt(landing.path(BARS))
        store.bars.upsert(rows_of(BARS, bar(START, 4.0)))
    assert closes(store.bars) == [(OLD_TS, 1.0), (START, 4.0), (START + 1, 3.0)]
    assert source_file.read_bytes() == original_bytes
    with pytest.raises(ValueError, match="already holds"):
        store.bars.adopt("elsewhere")


def test_read_since_prunes_older_folders(store, rows_of):
    store.bars.append(rows_of(BARS, bar(OLD_TS), bar(START), bar(START + 1)))
    recent = store.bars.read(since=START + 1)
    assert values(recent, "ts_open") == [(START + 1,)]
    scanned = store.spark.read.parquet(*recent.inputFiles())
    assert values(scanned, "ts_open") == [(START,), (START + 1,)]


def test_changed_keys_are_tracked_until_rebuild(store, rows_of):
    store.bars.append(rows_of(BARS, bar(OLD_TS), bar(START)))
    version = store.bars.version().number
    store.bars.upsert(rows_of(BARS, bar(START + 1)))
    store.bars.upsert(rows_of(BARS, bar(START + 1), bar(OLD_TS, 9.0), bar(START)))
    assert values(store.bars.keys_written_after(version), "ts_open") == [
        (OLD_TS,),
        (START + 1,),
    ]
    store.bars.rebuild(rows_of(BARS, bar(START)))
    assert store.bars.keys_written_after(version) is None


def test_compaction_merges_folders_and_preserves_rows(store, rows_of):
    for post_id in range(3):
        store.posts.append(rows_of(POSTS, post(post_id)))
    assert store.posts.compact(max_small_folders=2) == 1
    assert len(store.posts.read().inputFiles()) == 1
    assert values(store.posts.read(), "post_id") == [("0",), ("1",), ("2",)]


def test_many_small_appends_trigger_auto_compaction(store, landing, rows_of):
    landing.deliver(POSTS, [post("adopted")])
    store.posts.adopt(landing.path(POSTS))
    for post_id in range(17):
        assert store.posts.append(rows_of(POSTS, post(post_id))).count() == 1
    assert [len(paths) for paths in store.posts.version().folders.values()] == [2]
    assert store.posts.read().count() == 18
    assert store.posts.keys_written_after(0).count() == 17


def test_table_keeps_its_original_partition_granularity(store, rows_of):
    weekly_store = Store(store.spark, store.root, partition_days=7)
    weekly_store.bars.upsert(rows_of(BARS, bar(START, 1.0), bar(START + 7 * DAY, 2.0)))
    store.bars.upsert(rows_of(BARS, bar(START, 3.0)))
    version = store.bars.version()
    week = START // (7 * DAY)
    assert [partition // version.lanes for partition in sorted(version.folders)] == [
        week,
        week + 1,
    ]
    assert closes(weekly_store.bars) == [(START, 3.0), (START + 7 * DAY, 2.0)]


def test_upsert_requires_key_that_determines_partition(store, rows_of):
    with pytest.raises(ValueError, match="partition"):
        store.posts.upsert(rows_of(POSTS, post("a")))


def test_adjacent_partitions_cluster_per_subpartition_within_size_and_span_limits():
    sizes = {0: 4, 2: 6, 4: 1, 6: 99, 8: 1, 68: 1, 130: 1, 1: 1, 3: 1}
    expected_folders = {0: 0, 2: 0, 4: 4, 6: 6, 8: 8, 68: 8, 130: 130, 1: 1, 3: 1}
    assert clustering.plan_clusters(sizes, folder_rows=10, lanes=2) == expected_folders


def test_multi_day_folders_support_read_upsert_and_compaction(store, rows_of):
    days = [START + day * DAY for day in range(300)]
    store.bars.append(rows_of(BARS, *map(bar, days)))
    assert len(store.bars.read().inputFiles()) == 1
    store.bars.upsert(rows_of(BARS, bar(days[5], 9.0), bar(days[7] + 1, 9.0)))
    assert store.bars.compact(max_small_folders=1) == 1
    expected = {**dict.fromkeys(days, 2.0), days[5]: 9.0, days[7] + 1: 9.0}
    assert closes(store.bars) == sorted(expected.items())
    assert values(store.bars.read(since=days[-1]), "ts_open") == [(days[-1],)]
    dated = store.bars.read_dated().selectExpr("ts_open", "unix_date(partition_date)")
    assert values(dated) == [(ts, ts // DAY) for ts in sorted(expected)]


def test_large_day_is_range_partitioned_even_within_one_asset(
    store, rows_of, monkeypatch
):
    monkeypatch.setattr(clustering, "FILE_ROWS", 1000)
    written = store.posts.append(
        rows_of(POSTS, *(post(f"{n:04d}") for n in range(4000)))
    )
    file_stats = written.groupBy("_metadata.file_name").agg(
        F.min("post_id"), F.max("post_id")
    )
    ranges = sorted((int(first), int(last)) for _, first, last in file_stats.collect())
    assert len(ranges) == 4 and all(500 < last - first < 1500 for first, last in ranges)
    assert [first for first, _ in ranges[1:]] == [last + 1 for _, last in ranges[:-1]]
