import random
from math import log

import pytest

from marketpanel.operators import bars, candles, prices, quality
from marketpanel.plans import panel
from marketpanel.plans import prices as jobs
from marketpanel.plans.quality import check_bars
from marketpanel.queries.snapshot import create_scratch_store
from marketpanel.settings import DAY, Market
from marketpanel.sources.schemas import (
    BARS,
    CANDLE_PAGES,
    PANEL,
    PANEL_KEY,
    REJECTED_CANDLES,
)
from tests.helpers import assert_same_rows, corrupt_files, values
from tests.rows import NOW, START, at, bar, candle, page, panel_row


def assert_panel_reflects_bars(store):
    rebuilt_df = prices.price_panel(bars.filter_by_market(store.bars.read()))
    assert_same_rows(
        store.panel.read().select(*PANEL_KEY, *prices.SYNCED_COLUMNS), rebuilt_df
    )


def test_converts_candle_to_bar(rows_of):
    pages_df = rows_of(
        CANDLE_PAGES, page(1, [1_699_992_000_999.0, 1.0, 3.0, 0.5, 2.0, 10.0, 99.0])
    )
    bars_df = candles.to_bars(candles.accepted_candles(pages_df), as_of=7)
    assert values(
        bars_df, "ts_open", "ts_close", "volume_usd", "trade_count", "ingested_at"
    ) == [(1_699_992_000, 1_700_006_399, 20.0, None, 7)]


def test_market_rejects_unknown_interval():
    with pytest.raises(ValueError, match="2h"):
        Market("binance", "2h")


def test_rejected_candles_are_deduplicated_and_do_not_overwrite_bars(store, rows_of):
    malformed = page(2, candle(START)[:5], None)
    pages = [
        page(1, candle(START, 5.0)),
        malformed,
        malformed,
        page(3, candle(0), bar_interval="2h"),
    ]
    for _ in range(2):
        jobs.upsert_pages(store, rows_of(CANDLE_PAGES, *pages), NOW)
    assert values(store.bars.read(), "close") == [(5.0,)]
    assert values(
        store.table(REJECTED_CANDLES).read(), "seq", "reject_reason", "candle"
    ) == [
        (2, "incomplete", None),
        (2, "incomplete", candle(START)[:5]),
        (3, "unknown_interval", candle(0)),
    ]


def test_stale_page_does_not_overwrite_correction(store, rows_of):
    store.bars.append(rows_of(BARS, bar(START, 1.0)))
    for payload in (
        page(9, candle(START, 2.0), candle(START, 3.0)),
        page(4, candle(START, 4.0)),
    ):
        jobs.upsert_pages(store, rows_of(CANDLE_PAGES, payload), NOW)
    assert values(store.bars.read(), "close") == [(3.0,)]


def test_replay_does_not_finalize_incomplete_bar(store, rows_of):
    pages_df = rows_of(CANDLE_PAGES, page(1, candle(at(0), 1.0), candle(at(1), 2.0)))
    jobs.upsert_pages(store, pages_df, as_of=at(1.5))
    before = values(store.bars.read(notes=True))
    assert jobs.upsert_pages(store, pages_df, as_of=at(9)).count() == 2
    assert values(store.bars.read(notes=True)) == before
    assert values(prices.forward_returns(store.bars.read()), "ret_1bar") == [
        (None,),
        (None,),
    ]


def test_backfill_filters_by_lookback_assets_and_market(store, landing):
    cutoff = NOW - 2 * DAY
    raw_candles = [candle(cutoff - 1), candle(cutoff)]
    hourly = {"bar_interval": "1h"}
    landing.deliver(
        CANDLE_PAGES,
        [
            page(1, *raw_candles, **hourly),
            page(2, *raw_candles, asset="ETH", **hourly),
            page(3, *raw_candles),
        ],
    )
    assert jobs.backfill(store, landing, NOW, 2, ["BTC"], Market("binance", "1h")) == 1
    assert values(store.bars.read(), "asset", "ts_close") == [("BTC", cutoff + 3599)]
    assert values(store.panel.read(), "asset", "ts_open") == [("BTC", cutoff)]


def test_resume_skips_last_stored_bar_and_backfills_30_days_for_new_series(
    store, landing, rows_of
):
    store.bars.append(rows_of(BARS, bar(at(1), 1.0)))
    cutoff = NOW - 30 * DAY
    btc_page = page(1, candle(at(0)), candle(at(1)), candle(at(2)))
    landing.deliver(
        CANDLE_PAGES,
        [btc_page, page(2, candle(cutoff - 1), candle(cutoff), asset="NEW")],
    )
    assert [jobs.resume(store, landing, NOW) for _ in range(2)] == [2, 0]
    assert values(store.bars.read(), "asset", "ts_open", "close") == [
        ("BTC", at(1), 1.0),
        ("BTC", at(2), 2.0),
        ("NEW", cutoff, 2.0),
    ]


def test_incremental_sync_updates_only_affected_rows(store, rows_of):
    history = [bar(at(n), 20.0 + n) for n in range(20) if n != 3]
    store.bars.append(
        rows_of(BARS, bar(START - 900 * DAY), *history, bar(at(5), asset="ETH"))
    )
    jobs.sync_panel(store, as_of=1)
    jobs.upsert_pages(store, rows_of(CANDLE_PAGES, page(1, candle(at(3), 7.0))), NOW)
    jobs.sync_panel(store, as_of=2)
    updated_df = store.panel.read().filter("updated_at = 2")
    assert values(updated_df, "asset", "ts_open") == [
        ("BTC", at(n)) for n in range(3, 10)
    ]
    assert_panel_reflects_bars(store)


def test_sync_of_recent_bars_prunes_old_partitions(store, rows_of):
    old_df = store.bars.append(rows_of(BARS, bar(START - 900 * DAY)))
    store.bars.append(rows_of(BARS, *(bar(at(n)) for n in range(8))))
    jobs.sync_panel(store, as_of=1)
    corrupt_files(old_df)
    store.bars.append(rows_of(BARS, bar(at(8), 4.0)))
    jobs.sync_panel(store, as_of=2)
    updated_df = store.panel.read().filter("updated_at = 2")
    assert_same_rows(
        updated_df.select("ts_open", "price_momentum_6"), [(at(8), log(2))]
    )


def test_resume_with_new_asset_prunes_old_partitions(store, landing, rows_of):
    old_df = store.bars.append(rows_of(BARS, bar(START - 900 * DAY)))
    store.bars.append(rows_of(BARS, *(bar(at(n)) for n in range(8))))
    jobs.sync_panel(store, as_of=1)
    corrupt_files(old_df)
    landing.deliver(
        CANDLE_PAGES, [page(1, candle(at(8))), page(2, candle(at(8)), asset="NEW")]
    )
    assert jobs.resume(store, landing, NOW) == 2
    assert store.panel.read().filter(f"updated_at = {NOW}").count() == 2


def test_sync_of_late_bar_reads_only_nearby_partitions(store, rows_of):
    late_ts = START - 300 * DAY
    unaffected_df = store.bars.append(rows_of(BARS, bar(START - 100 * DAY)))
    nearby_bars = [bar(ts + n) for ts in (late_ts, START) for n in range(-7, 8) if n]
    store.bars.append(rows_of(BARS, *nearby_bars))
    jobs.sync_panel(store, as_of=1)
    corrupt_files(unaffected_df)
    store.bars.append(rows_of(BARS, bar(late_ts, 4.0), bar(START, 4.0)))
    jobs.sync_panel(store, as_of=2)
    updated_rows = values(store.panel.read().filter("updated_at = 2"), "ts_open")
    assert updated_rows == [(ts + n,) for ts in (late_ts, START) for n in range(7)]


def test_incremental_sync_matches_full_rebuild_across_long_gaps(store, rows_of):
    rng = random.Random(1)
    days = [day + step for day in (0, 12, 40, 300) for step in range(5)]
    bar_keys = [(asset, START - day * DAY) for asset in "ABC" for day in days]
    for batch_size in (30, 4, 8):
        changes = (
            bar(t, rng.random(), asset=a) for a, t in rng.sample(bar_keys, batch_size)
        )
        store.bars.upsert(rows_of(BARS, *changes))
        jobs.sync_panel(store, NOW)
    assert_panel_reflects_bars(store)


def test_panel_rejects_second_market(store, landing, rows_of):
    hourly = Market("binance", "1h")
    store.bars.append(
        rows_of(BARS, bar(START, 1.0), bar(START, 2.0, bar_interval="1h"))
    )
    jobs.sync_panel(store, NOW, market=hourly)
    for job in (
        jobs.sync_panel,
        panel.rebuild,
        panel.merge_sentiment,
        panel.fill_returns,
    ):
        with pytest.raises(ValueError, match="holds the market binance 1h"):
            job(store, NOW)
    with pytest.raises(ValueError, match="holds the market"):
        jobs.backfill(store, landing, NOW, market=Market("kraken", "1h"))
    assert values(store.panel.read(), "close") == [(2.0,)]


def test_incremental_check_reports_issues_involving_new_or_late_bars(store, rows_of):
    since = at(10)
    old_ts = START - 400 * DAY
    ingested_earlier = {"ingested_at": at(9)}
    bars = [
        bar(old_ts, 1.0, volume=0.0, **ingested_earlier),
        bar(at(0), 1.0, bar_interval="1h", **ingested_earlier),
        bar(at(0), 1.0, ingested_at=since),
        bar(at(1), 9.0, **ingested_earlier),
        bar(at(9), 1.0, **ingested_earlier),
        bar(since, 1.0, volume=0.0, **ingested_earlier),
    ]
    store.bars.append(rows_of(BARS, *bars))
    assert check_bars(store, NOW, since=since) == 4
    assert values(store.quality_log.read(), "ts_open", "check_name") == [
        (at(0), "duplicate_bar"),
        (at(0), "time_gap"),
        (at(1), "price_gap"),
        (since, "zero_volume"),
    ]


def test_incremental_check_matches_full_check_over_same_range(spark, odd_dir):
    store, snapshot = create_scratch_store(spark, odd_dir, BARS)
    since = NOW - 200 * DAY
    expected_df = quality.check_bars(snapshot.bars()).filter(f"ts_open >= {since}")
    assert check_bars(store, NOW, since=since) == store.quality_log.read().count()
    logged_df = store.quality_log.read(notes=True, since=since)
    assert_same_rows(logged_df.select(*expected_df.columns), expected_df)
    assert check_bars(store, NOW, since=NOW + 99 * DAY) == 0


def test_price_sync_preserves_existing_sentiment(store, rows_of):
    existing_rows = [
        panel_row(at(0), sentiment_mean=0.5),
        panel_row(at(1), has_sentiment=None),
    ]
    store.panel.append(rows_of(PANEL, *existing_rows))
    store.bars.append(rows_of(BARS, bar(at(0)), bar(at(1)), bar(at(2))))
    jobs.sync_panel(store, NOW)
    assert values(
        store.panel.read(), "ts_open", "sentiment_mean", "has_sentiment", "close"
    ) == [
        (at(0), 0.5, True, 2.0),
        (at(1), None, False, 2.0),
        (at(2), None, False, 2.0),
    ]


def test_features_of_invalid_bars_are_null(rows_of):
    invalid_df = rows_of(
        BARS, bar(at(0), 0.0, open=0.0), bar(at(1), 2.0), bar(at(2), -2.0)
    )
    features = ("ts_open", "log_volume", "bar_range", "price_momentum_1")
    assert values(prices.price_panel(invalid_df), *features) == [
        (at(0), None, None, None),
        (at(1), log(20), 2.5, None),
        (at(2), None, 2.5, None),
    ]


def test_momentum_uses_row_offsets_and_forward_returns_use_time_offsets(rows_of):
    gapped_df = rows_of(BARS, *(bar(at(n), 2.0**n) for n in (0, 1, 2, 4, 5, 6, 7)))
    momentum_df = prices.price_panel(gapped_df).dropna(subset=["price_momentum_6"])
    assert_same_rows(
        momentum_df.select("ts_open", "price_momentum_6"), [(at(7), log(128))]
    )
    returns_df = prices.forward_returns(gapped_df).filter(f"ts_open = {at(2)}")
    assert_same_rows(returns_df.select("ret_1bar", "ret_3bar"), [(None, log(8))])


def test_gap_checks_flag_only_values_beyond_thresholds(rows_of):
    ratios = {"a": 3.0, "b": 3.01, "c": 0.33, "d": 0.32}
    gap_seconds = {"e": 28_979, "f": 28_980, "g": 43_200}
    issues_df = quality.gaps(
        rows_of(
            BARS,
            *(bar(START, 1.0, asset=asset) for asset in "abcdefg"),
            *(bar(at(1), ratio, asset=asset) for asset, ratio in ratios.items()),
            *(bar(START + gap, 1.0, asset=asset) for asset, gap in gap_seconds.items()),
        )
    )
    assert values(issues_df, "asset", "detail") == [
        ("b", "ratio=3.01"),
        ("d", "ratio=0.32"),
        ("f", "gap_hours=8.1"),
        ("g", "gap_hours=12.0"),
    ]


def test_close_above_high_is_not_flagged_as_invalid(rows_of):
    issues_df = quality.find_invalid_prices(
        rows_of(BARS, bar(at(0), 99.0), bar(at(1), high=0.25))
    )
    assert values(issues_df, "ts_open", "observed", "detail") == [
        (at(1), -0.25, "h=0.25 l=0.5")
    ]
