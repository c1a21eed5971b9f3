"""Test that batch loads read only unprocessed files and that reports use precomputed totals."""

import json
import os
from pathlib import Path

import pytest

from marketpanel import Store
from marketpanel.operators import bars, quality
from marketpanel.operators import coverage as recount
from marketpanel.plans import coverage, ledger, prices
from marketpanel.plans import quality as checks
from marketpanel.plans.arrivals import load_new_files
from marketpanel.plans.ingest import ingest
from marketpanel.plans.posts import TweetSearch
from marketpanel.settings import DAY
from marketpanel.sources.schemas import (
    BARS,
    CANDLE_PAGES,
    PANEL,
    POSTS,
    TWEETS_API,
    TWEETS_ARCHIVE,
)
from tests.helpers import LandingFolder, corrupt_files, values
from tests.rows import NOW, START, at, bar, candle, page, panel_row, post, tweet

OLD_TS = START - 500 * DAY


def corrupt_preserving_metadata(landing):
    """Corrupt every file in the landing folder, preserving its size and timestamps."""
    for path in filter(Path.is_file, Path(landing.root).rglob("*")):
        original_stat = path.stat()
        path.write_bytes(b"x" * original_stat.st_size)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def consume_new_files(store, landing, job="job", **options):
    with ledger.consuming(
        Store(store.spark, store.root), landing, job, **options
    ) as files:
        return [seq for (seq,) in values(files.read(CANDLE_PAGES), "seq")]


def test_files_are_processed_once_per_job_even_if_late_and_reprocessed_on_change(
    store, tmp_path
):
    landing = LandingFolder(store.spark, tmp_path / "odd name 100%")
    folder = Path(landing.root, "candle_pages.jsonl")
    folder.mkdir(parents=True)

    def write_pages(name, mtime, *seqs):
        (folder / name).write_text("\n".join(json.dumps(page(seq)) for seq in seqs))
        os.utime(folder / name, (mtime, mtime))

    write_pages("b é", NOW, 1)
    assert consume_new_files(store, landing, since=5) == [1]
    write_pages("a", 1000, 2)
    assert consume_new_files(store, landing, since=6) == [2]
    assert consume_new_files(store, landing, since=6) == []
    write_pages("a", 1000, 2, 3)
    assert consume_new_files(store, landing, since=6) == [2, 3]
    assert (
        consume_new_files(store, landing, since=4)
        == consume_new_files(store, landing, "other")
        == [1, 2, 3]
    )


def test_processes_all_new_files_when_named_files_limit_is_exceeded(
    store, landing, monkeypatch
):
    monkeypatch.setattr(ledger, "NAMED_FILES", 1)
    landing.deliver(CANDLE_PAGES, [page(1)])
    assert consume_new_files(store, landing) == [1]
    corrupt_preserving_metadata(landing)
    for seq in (2, 3, 4):
        landing.deliver(CANDLE_PAGES, [page(seq)])
    assert consume_new_files(store, landing) == [2, 3, 4]


def test_incremental_load_skips_files_processed_by_backfill(store, landing):
    landing.deliver(CANDLE_PAGES, [page(1, candle(at(0)))])
    landing.deliver(TWEETS_API, [tweet(1)])
    ingest(store, landing, "backfill", NOW, skip=["reddit"]).complete()
    corrupt_preserving_metadata(landing)
    landing.deliver(CANDLE_PAGES, [page(2, candle(at(5)))])
    report = ingest(
        store, landing, "incremental", NOW + 1, skip=["reddit"], check_new=True
    )
    assert (report.failures, report.bars_loaded, report.findings) == ({}, 1, 1)
    assert values(report.coverage, "bars", "twitter_posts") == [(2, 1)]


def test_files_with_out_of_window_rows_remain_available_to_later_runs(
    store, landing, rows_of
):
    store.bars.append(rows_of(BARS, bar(OLD_TS)))
    landing.deliver(CANDLE_PAGES, [page(1, candle(OLD_TS + DAY))])
    landing.deliver(TWEETS_ARCHIVE, [tweet(1, NOW - DAY), tweet(2, NOW)])
    options = {"skip": ["reddit"], "search": TweetSearch("archive")}
    assert (
        ingest(store, landing, "backfill", NOW, **options).complete().bars_loaded == 0
    )
    assert (
        ingest(store, landing, "incremental", NOW + DAY, **options)
        .complete()
        .bars_loaded
        == 1
    )
    assert values(store.posts.read(), "post_id", "ingested_at") == [
        ("1", NOW),
        ("2", NOW + DAY),
    ]


def test_asset_filtered_run_does_not_consume_files_for_other_assets(store, landing):
    landing.deliver(
        CANDLE_PAGES, [page(1, candle(at(0))), page(2, candle(at(0)), asset="ETH")]
    )
    assert values(prices.resume_bars(store, landing, NOW, ["BTC"]), "asset") == [
        ("BTC",)
    ]
    assert values(prices.resume_bars(store, landing, NOW), "asset") == [("ETH",)]


def test_totals_match_full_recount_after_each_write_type(store, landing, rows_of):
    def assert_totals_match_recount():
        bars_df = store.bars.read()
        panel_df = panel.read()
        expected_df = recount.coverage_report(
            bars_df, store.posts.read(), store.quality_log.read()
        )
        assert values(coverage.report(store).drop("last_close")) == values(expected_df)
        assert values(coverage.latest_bars(store)) == values(
            bars.latest_per_asset(bars_df)
        )
        assert values(coverage.panel_coverage(store)) == values(
            recount.panel_coverage(panel_df)
        )

    panel = store.panel
    landing.deliver(
        BARS, [bar(OLD_TS), bar(at(0)), bar(at(1)), bar(at(1), asset="ETH")]
    )
    store.bars.adopt(landing.path(BARS))
    store.posts.append(
        rows_of(POSTS, post("a", OLD_TS), post("b"), post("c", asset="ETH"))
    )
    panel.upsert(rows_of(PANEL, panel_row(at(0), post_count=3), panel_row(at(1))))
    assert_totals_match_recount()

    store.bars.upsert(
        rows_of(BARS, bar(at(1), 9.0), bar(at(1), asset="ETH", exchange="a"))
    )
    stale_df = rows_of(POSTS, post("a", OLD_TS), post("c"))
    store.posts.append(
        rows_of(POSTS, post("a", NOW), post("c", asset=None)), replacing=stale_df
    )
    panel.upsert(
        rows_of(
            PANEL, panel_row(at(0), has_price=False), panel_row(at(2), post_count=4)
        )
    )
    store.bars.compact(max_small_folders=1)
    assert_totals_match_recount()

    store.bars.rebuild(rows_of(BARS, bar(at(7))))
    assert values(coverage.latest_bars(store), "ts_open") == [(at(7),)]


def test_incremental_quality_check_reads_only_partitions_near_new_bars(store, rows_of):
    late_ts = START - 200 * DAY
    old_batch = store.bars.append(rows_of(BARS, bar(OLD_TS, ingested_at=1)))
    adjacent_bars = [bar(ts, ingested_at=1) for ts in (late_ts - 1, late_ts + 1, START)]
    store.bars.append(rows_of(BARS, *adjacent_bars))
    checks.check_bars(store, 1)
    store.bars.append(rows_of(BARS, bar(late_ts, 9.0), bar(START + 1, volume=0.0)))
    expected = values(quality.check_bars(store.bars.read()), "ts_open", "check_name")
    corrupt_files(old_batch)
    assert checks.check_bars(store, NOW, since=START + 1) == 3
    assert values(store.quality_log.read(), "ts_open", "check_name") == expected
