"""Check that views and coverage queries use incremental aggregates and match a full recompute."""

import pytest

from marketpanel.plans import coverage, setup
from marketpanel.queries.catalog import QUERIES
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS, PANEL, POSTS
from tests.helpers import corrupt_files, values, list_table_versions
from tests.rows import START, at, bar, panel_row, post

OLD_TS = START - 500 * DAY
VIEWS = {
    "v_latest_ohlcv": coverage.LATEST_BARS,
    "v_coverage_summary": coverage.PANEL_COVERAGE,
}
REPORTS = {
    "latest_bar": coverage.LATEST_BARS,
    "coverage_bars": coverage.BAR_COVERAGE,
    "coverage_posts": coverage.POST_COVERAGE,
    "coverage_panel": coverage.PANEL_COVERAGE,
}


def recompute_summaries(store, summaries):
    return {
        n: values(s.counted(store.table(s.shape).read())) for n, s in summaries.items()
    }


@pytest.fixture
def viewed(store):
    """Register the store's summary views and yield a function that reads them through SQL."""
    setup.register_views(store, "summed")
    yield lambda: {
        name: values(store.spark.sql(f"SELECT * FROM summed_{name}")) for name in VIEWS
    }
    setup.unregister_views(store, "summed")


def test_summaries_reflect_updates_immediately_without_scanning_history(
    store, rows_of, viewed
):
    history = [
        store.bars.append(rows_of(BARS, bar(OLD_TS), bar(OLD_TS, asset="ETH"))),
        store.panel.append(rows_of(PANEL, panel_row(OLD_TS, post_count=2))),
        store.posts.append(rows_of(POSTS, post("old", OLD_TS))),
    ]
    store.bars.append(rows_of(BARS, bar(at(0)), bar(at(1))))
    store.panel.append(rows_of(PANEL, panel_row(at(0), post_count=3)))
    for table in (store.bars, store.panel, store.posts):
        coverage.totals_of(table)

    store.bars.upsert(
        rows_of(BARS, bar(at(1), 9.0), bar(at(1), asset="SOL", exchange="other"))
    )
    store.panel.append(rows_of(PANEL, panel_row(at(1), has_price=False)))
    store.posts.append(rows_of(POSTS, post("new"), post("untagged", asset=None)))
    reports = recompute_summaries(store, REPORTS)
    versions_before = list_table_versions(store)
    expected_views = dict(
        zip(VIEWS, (reports["latest_bar"], reports["coverage_panel"]))
    )
    for df in history:
        corrupt_files(df)
    assert viewed() == expected_views
    assert {
        name: values(QUERIES[name](store.spark, store.root)) for name in REPORTS
    } == reports
    assert list_table_versions(store) == versions_before

    totals = coverage.totals_of(store.bars)
    assert (
        store.spark.table("summed_v_latest_ohlcv").inputFiles() == totals.inputFiles()
    )
    assert viewed() == expected_views


def test_views_handle_deletes_excessive_lag_and_rebuilds(
    store, rows_of, viewed, monkeypatch
):
    def read_latest_bars():
        return values(store.spark.table("summed_v_latest_ohlcv"), "asset", "ts_open")

    bars_to_delete = [bar(at(1)), bar(at(0), asset="SOL")]
    store.bars.append(
        rows_of(BARS, bar(OLD_TS), bar(at(0), asset="ETH"), *bars_to_delete)
    )
    coverage.totals_of(store.bars)
    store.bars.append(rows_of(BARS), replacing=rows_of(BARS, *bars_to_delete))
    assert read_latest_bars() == [("BTC", OLD_TS), ("ETH", at(0))]

    with monkeypatch.context() as patch:
        patch.setattr(coverage, "MAX_LAG", 1)
        store.bars.append(rows_of(BARS, bar(at(2))))
        assert coverage.plan_incremental_totals(store.bars) is None
    assert read_latest_bars() == [("BTC", at(2)), ("ETH", at(0))]

    store.bars.rebuild(rows_of(BARS, bar(at(7))))
    assert viewed() == recompute_summaries(store, VIEWS)
