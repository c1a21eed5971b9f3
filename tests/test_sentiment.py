from bisect import bisect_left, bisect_right

import pytest

from marketpanel.operators import audience, coverage, panel, scores, sentiment
from marketpanel.plans import panel as panel_jobs
from marketpanel.plans import sentiment as jobs
from marketpanel.queries.catalog import QUERIES
from marketpanel.queries.sentiment import SCORE_TABLES
from marketpanel.queries.snapshot import Snapshot, create_scratch_store
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS, PANEL, POST_SCORES, POSTS, SCORING_RUNS
from tests.helpers import assert_same_rows, connect_duckdb, values
from tests.rows import NOW, START, at, bar, panel_row, post, run, score


@pytest.fixture
def scored(rows_of):
    """Return a factory that builds scored posts from (timestamp, score) pairs."""

    def build(*posts):
        return scores.scored_posts(
            rows_of(POSTS, *(post(n, ts) for n, (ts, _) in enumerate(posts))),
            rows_of(
                POST_SCORES,
                *(score(n, compound) for n, (_, compound) in enumerate(posts)),
            ),
            rows_of(SCORING_RUNS, run()),
        )

    return build


def test_current_scores_keep_latest_success_and_ignore_later_failure(rows_of):
    attempts = [
        score("a", 0.1, run_id="z", scored_at=1),
        score("a", 0.2, run_id="b", scored_at=2),
        score("a", 0.3, run_id="c", scored_at=2),
        score("a", None, run_id="d", scored_at=3),
        score("a", 0.9, run_id="unregistered", scored_at=4),
    ]
    runs = rows_of(SCORING_RUNS, *map(run, "zbcd"))
    current = scores.current_scores(rows_of(POST_SCORES, *attempts), runs)
    assert values(current, "compound") == [(0.3,)]


def test_even_bull_bear_split_maximizes_controversy(scored):
    bars = sentiment.levels(scored((START, 0.05), (at(1) - 1, -0.05)))
    assert values(
        bars, "platform", "bull_ratio", "bear_ratio", "controversy_score"
    ) == [
        ("all", 0.5, 0.5, 1.0),
        ("reddit", 0.5, 0.5, 1.0),
    ]


def test_quality_reflects_post_count_and_unmatched_rows_keep_nulls(scored, rows_of):
    signals = sentiment.build_all_platform_signals(
        scored(*[(at(1), 0.5)] * 4, *[(at(2), 0.75)] * 5)
    )
    panel_df = panel.build_panel(rows_of(BARS, bar(at(0)), bar(at(1))), signals, NOW)
    columns = (
        "ts_open",
        "post_count",
        "sentiment_velocity_1",
        "sentiment_quality",
        "has_price",
    )
    assert values(panel_df, *columns) == [
        (at(0), None, None, "missing", True),
        (at(1), 4, None, "low", True),
        (at(2), 5, 0.25, "high", False),
    ]


def test_only_forward_returns_depend_on_future_data(spark, odd_dir):
    snapshot = Snapshot(spark, odd_dir)
    cutoff = at(20)

    def build_panel_as_of(end_ts):
        posts = snapshot.scored_posts("finbert").filter(f"post_ts < {end_ts}")
        bars = snapshot.study_bars().filter(f"ts_open < {end_ts}")
        panel_df = panel.build_panel(
            bars, sentiment.build_all_platform_signals(posts), NOW
        )
        return panel_df.filter(f"ts_open < {cutoff}").select(
            panel_df.colRegex("`(?!ret_).*`")
        )

    assert_same_rows(build_panel_as_of(cutoff), build_panel_as_of(NOW + 9 * DAY))


def test_decay_handles_multi_year_gaps(scored):
    posts = scored((START - 4000 * DAY, -1.0), (START - DAY, 0.0), (START, 0.75))
    latest = sentiment.compute_decayed_sentiment(posts).filter(f"ts_open = {START}")
    assert_same_rows(latest.select("decayed_count", "decayed_mean"), [(1.5, 0.5)])


def test_refresh_matches_rebuild_and_skips_unaffected_bars(spark, odd_dir):
    store, _ = create_scratch_store(spark, odd_dir, *SCORE_TABLES)
    built_at = NOW - 4 * DAY
    jobs.build_bars(store, built_at, known_at=built_at)
    jobs.refresh_bars(store, built_at, NOW)
    refreshed = store.sentiment_bars.read()
    assert set(values(refreshed, "computed_at")) == {(built_at,), (NOW,)}
    rebuilt = jobs.build_bars(store, NOW)
    assert_same_rows(refreshed.drop("computed_at"), rebuilt.drop("computed_at"))


def test_late_post_recomputes_only_its_bar_and_dependent_velocities(
    store, rows_of, monkeypatch
):
    def spy_latest_per_model(scores_df):
        processed_ids.extend(values(scores_df, "post_id"))
        return scores.latest_per_model(scores_df)

    processed_ids = []
    store.runs.append(rows_of(SCORING_RUNS, run()))
    store.posts.append(rows_of(POSTS, *(post(n, at(n)) for n in range(24))))
    store.scores.append(
        rows_of(POST_SCORES, *(score(n, n * n / 1024) for n in range(24)))
    )
    jobs.catch_up(store, as_of=1)
    store.posts.append(rows_of(POSTS, post("late", at(12))))
    store.scores.append(rows_of(POST_SCORES, score("late", -1.0)))
    monkeypatch.setattr(jobs, "latest_per_model", spy_latest_per_model)
    jobs.catch_up(store, as_of=2)
    assert processed_ids == [("12",), ("late",)]
    updated = store.sentiment_bars.read()
    changed = updated.filter("computed_at = 2 AND platform = 'all'")
    assert values(changed, "ts_open") == [(at(n),) for n in (12, 13, 14, 15, 18)]
    assert_same_rows(
        updated.drop("computed_at"), jobs.build_bars(store, 3).drop("computed_at")
    )


def test_rebuild_preserves_loaded_history_unless_replace_is_set(store, rows_of):
    history = [panel_row(at(n), close=7.0, sentiment_mean=0.5) for n in (-999, 0)]
    store.panel.append(rows_of(PANEL, *history))
    store.bars.append(rows_of(BARS, bar(at(0)), bar(at(1))))
    columns = ("ts_open", "close", "sentiment_mean", "sentiment_quality", "updated_at")
    for as_of in (NOW, NOW + 1):
        assert values(panel_jobs.rebuild(store, as_of), *columns) == [
            (at(-999), 7.0, 0.5, "high", 1),
            (at(0), 2.0, 0.5, "high", NOW),
            (at(1), 2.0, None, "missing", NOW),
        ]
    assert (
        values(panel_jobs.rebuild(store, NOW, replace=True), "sentiment_mean")
        == [(None,)] * 2
    )


def test_merge_since_timestamp_matches_filtered_full_merge(spark, odd_dir):
    panels, since = [], at(20.5)
    for start in (None, since):
        store, _ = create_scratch_store(spark, odd_dir, *SCORE_TABLES)
        panel_jobs.merge_sentiment(store, NOW, since=start)
        panels.append(store.panel.read())
    assert_same_rows(panels[1], panels[0].filter(f"ts_open >= {since}"))


def test_fill_returns_is_idempotent_and_preserves_existing_values(store, rows_of):
    store.bars.append(rows_of(BARS, bar(at(0)), bar(at(1)), bar(at(3))))
    store.panel.append(
        rows_of(PANEL, panel_row(at(0), ret_1bar=0.5, close=7.0), panel_row(at(3)))
    )
    assert values(panel_jobs.fill_returns(store, NOW), "filled") == [(1,)]
    assert panel_jobs.fill_returns(store, NOW + 1).isEmpty()
    assert values(
        store.panel.read(), "ts_open", "close", "ret_1bar", "ret_3bar", "updated_at"
    ) == [
        (at(0), 7.0, 0.5, 0.0, NOW),
        (at(3), None, None, None, 1),
    ]


def test_avg_posts_per_bar_rounds_half_away_from_zero(rows_of):
    rows = [panel_row(at(n), post_count=int(n < 3)) for n in range(20)]
    summary = coverage.panel_coverage(
        rows_of(PANEL, *rows, panel_row(START, asset="ETH"))
    )
    assert values(summary, "asset", "avg_posts_per_bar") == [
        ("BTC", 0.2),
        ("ETH", None),
    ]


def test_count_exactly_at_threshold_is_not_a_spike(rows_of):
    # The three preceding bars have a mean of 2 and a standard deviation of 1.
    history = {"ON": [1, 2, 3, 6], "OVER": [1, 2, 3, 7]}
    posts = [
        post(f"{asset}-{bar_index}-{n}", at(bar_index), asset=asset)
        for asset, counts in history.items()
        for bar_index, count in enumerate(counts)
        for n in range(count)
    ]
    spikes = audience.detect_volume_spikes(rows_of(POSTS, *posts), slots=3)
    assert values(spikes, "asset", "z_score") == [("OVER", 5.0)]


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir", "empty_dir"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    daily_scores = {}
    posts = Snapshot(spark, data_dir).scored_posts("finbert").dropna(subset=["asset"])
    for compound, asset, ts in values(posts, "compound", "asset", "post_ts"):
        daily_scores.setdefault((asset, ts // DAY), []).append(compound)

    approx_df = QUERIES["sentiment_quantiles_approx"](spark, data_dir)
    rows = values(
        approx_df.selectExpr("asset", "unix_date(post_date)", *approx_df.columns[2:])
    )
    assert [row[:3] for row in rows] == sorted(
        (*key, len(group)) for key, group in daily_scores.items()
    )
    for asset, day, n, *estimates in rows:
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            first = bisect_left(daily_scores[asset, day], estimate) + 1
            last = bisect_right(daily_scores[asset, day], estimate)
            assert (
                first <= last
                and first - 0.01 * n - 1 <= quantile * n <= last + 0.01 * n + 1
            )


@pytest.mark.parametrize("folder", ["large_sample_dir", "odd_dir", "empty_dir"])
def test_approx_distinct_author_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = connect_duckdb(data_dir).sql("""
        SELECT asset, period, count(*), count(DISTINCT platform || ':' || author)
        FROM (SELECT *, strftime(make_timestamp(post_ts * 1000000), '%Y-%m-%d') AS day
              FROM social_posts_raw WHERE asset IS NOT NULL),
             unnest([day, day[:7], 'all']) p(period)
        GROUP BY ALL
        """)
    expected = sorted(exact.fetchall())
    estimated = values(QUERIES["distinct_authors_approx"](spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for (*_, estimate), (*_, exact_count) in zip(estimated, expected):
        assert abs(estimate - exact_count) <= 0.03 * exact_count
