"""Test named stores, store comparison, asset mentions and a hand-calculated backtest."""

from math import log

import pytest

from marketpanel import Store
from marketpanel.operators import mentions
from marketpanel.plans import setup
from marketpanel.plans.compare import compare_stores
from marketpanel.research.backtest import backtest
from marketpanel.settings import Asset
from marketpanel.sources.schemas import BARS, CANDLE_PAGES, PANEL, POSTS
from tests.helpers import assert_same_rows, values, list_table_versions
from tests.rows import at, bar, candle, page, panel_row, post


def test_named_store_views_stay_isolated_across_sessions(spark, store, rows_of):
    def get_close_prices(session, store_name):
        return values(session.table(f"{store_name}_v_latest_ohlcv"), "close")

    other_store = Store(spark, f"{store.root}-other")
    setup.initialize(store, name="live")
    setup.initialize(other_store, name="rebuilt")
    store.bars.append(rows_of(BARS, bar(at(0), 1.0)))
    other_store.bars.append(rows_of(BARS, bar(at(0), 2.0)))
    with pytest.raises(ValueError, match="already show"):
        setup.register_views(other_store, "live")
    with pytest.raises(ValueError, match="already named"):
        setup.set_store_name(other_store, "live")
    assert (get_close_prices(spark, "live"), get_close_prices(spark, "rebuilt")) == (
        [(1.0,)],
        [(2.0,)],
    )

    new_session = spark.newSession()
    setup.register_views(Store(new_session, other_store.root))
    assert get_close_prices(new_session, "rebuilt") == [(2.0,)]
    setup.unregister_views(store)
    assert not spark.catalog.tableExists("live_ohlcv_raw") and get_close_prices(
        spark, "rebuilt"
    )


def test_compare_stores_ignores_audit_timestamps_and_rounding(store, rows_of):
    other_store = Store(store.spark, f"{store.root}-other")
    store.bars.append(
        rows_of(BARS, bar(at(0)), bar(at(1), 1e9), bar(at(2)), bar(at(3)))
    )
    changed = [bar(at(1), 1e9 + 0.5, ingested_at=1), bar(at(2), trade_count=0)]
    other_store.bars.append(
        rows_of(BARS, *changed, bar(at(3), high=4.0), bar(at(0), asset="ETH"))
    )
    versions_before = list_table_versions(store), list_table_versions(other_store)
    assert values(compare_stores(store, other_store)) == [
        ("ohlcv_raw", "BTC", 1, 0, 1, 2, ["high", "trade_count"]),
        ("ohlcv_raw", "ETH", 0, 1, 0, 0, []),
        ("v_latest_ohlcv", "BTC", 0, 0, 0, 1, ["high"]),
        ("v_latest_ohlcv", "ETH", 0, 1, 0, 0, []),
    ]
    assert (
        list_table_versions(store),
        list_table_versions(other_store),
    ) == versions_before


def test_backtest_charges_transaction_costs_on_open_reversal_and_close(rows_of):
    signals = {
        0: {"A": 3, "B": 2, "C": 1},
        1: {"A": 1, "C": 3},
        5: {"A": 1, "B": 1, "C": 2},
    }
    rows = [
        panel_row(
            at(n),
            asset=a,
            sentiment_mean=float(x),
            ret_1bar=log(2) if a == "A" else None,
        )
        for n, asset_signals in signals.items()
        for a, x in asset_signals.items()
    ]
    result_df = backtest(rows_of(PANEL, *rows), ["sentiment_mean"], cost=0.1).drop(
        "signal"
    )
    assert_same_rows(
        result_df,
        [
            (at(0), 1, 1, 0.5, 1.0, 0.4, 0.4, 0.0),
            (at(1), 1, 1, -0.5, 2.0, -0.7, -0.3, 0.7),
            (at(5), 0, 0, 0.0, 1.0, -0.1, -0.4, 0.8),
        ],
    )


def test_lookup_join_finds_same_mentions_as_tag_assets(rows_of):
    symbols = ["WUX", "WUXC", "1INCH", "SKI", "A"]
    texts = [
        "$wuxcoin",
        "wuxc_ éwux 1inch",
        "#a#Ski",
        "ſKİ",
        "$$wux's",
        "a1 $",
        "",
        "ßki $straße",
    ]
    posts_df = rows_of(
        POSTS, *(post(n, text_body=text) for n, text in enumerate(texts))
    )
    assets_df = rows_of(
        BARS, *(bar(0, asset=name) for name in [*symbols, "wux", "A\n", "WUX"])
    )
    tagged_df = mentions.tag_assets(
        posts_df, "text_body", [Asset(name, ()) for name in symbols]
    )
    expected = values(tagged_df.selectExpr("post_id", "explode(all_assets)"))
    assert len(expected) == 7
    assert (
        values(
            mentions.explode_asset_mentions(posts_df, assets_df), "post_id", "mentioned"
        )
        == expected
    )
