"""Test building bars from changed tallies and recomputing later bars with minimal shuffle."""

import statistics
from decimal import Decimal

import pytest

from marketpanel.operators import sentiment, series, tallies
from marketpanel.sources.schemas import SENTIMENT_BARS, SENTIMENT_CHANGES
from marketpanel.streaming.tables import tallies_of
from tests.helpers import assert_same_rows, values, measure_job
from tests.rows import at

SERIES = {"asset": "BTC", "platform": "reddit", "model_name": "finbert"}


def level(index, mean, **fields):
    count = None if mean is None else 1
    return {
        **SERIES,
        "ts_open": at(index),
        "post_count": count,
        "sentiment_mean": mean,
        **fields,
    }


def test_recompute_shuffles_each_bar_about_once(spark, rows_of):
    updates_df = rows_of(
        SENTIMENT_BARS, *(level(0, 0.5, asset=str(n)) for n in range(500))
    )
    stored_df = rows_of(
        SENTIMENT_BARS, *(level(1, 0.25, asset=str(n)) for n in range(500))
    )
    recomputed_df = sentiment.recompute_affected_bars(stored_df, updates_df)
    assert measure_job(spark, recomputed_df.collect).shuffled_rows <= 2000
    assert recomputed_df.count() == 1000


def test_recompute_returns_only_affected_bars_across_time_buckets(rows_of, monkeypatch):
    def make_bars(means):
        return rows_of(SENTIMENT_BARS, *(level(*item) for item in means.items()))

    monkeypatch.setattr(series, "STRETCH_SECONDS", 50_000)
    old = {n: n * n / 4096 for n in range(60) if n % 7}
    updates = {3: -1.0, 14: 0.5, 16: None, 45: old[45]}
    stored_df, rebuilt_df = (
        sentiment.with_velocity_features(make_bars(means))
        for means in (old, old | updates)
    )
    updated_rows = values(
        rebuilt_df.filter(rebuilt_df.ts_open.isin(list(map(at, updates))))
    )
    expected = set(values(rebuilt_df)) - set(values(stored_df)) | set(updated_rows)
    assert_same_rows(
        sentiment.recompute_affected_bars(stored_df, make_bars(updates)), expected
    )


@pytest.mark.parametrize("step", [0.0, 1e-9, 0.1])
def test_tally_stddev_is_numerically_stable_for_close_scores(rows_of, step):
    counts = {0.7 + n * step: posts for n, posts in enumerate((1, 5000, 3))}
    base_row = {**SERIES, "ts_open": at(0), "votes": Decimal(1), "reach": Decimal(1)}
    rows = (
        {**base_row, "compound": score, "posts": posts}
        for score, posts in counts.items()
    )
    tallies_df = rows_of(tallies_of("stream"), *rows)
    expected = statistics.stdev(
        score for score, posts in counts.items() for _ in range(posts)
    )
    actual_df = tallies.compute_changed_levels(tallies_df, tallies_df).select(
        "sentiment_std"
    )
    assert_same_rows(actual_df, [(expected,)] * 2, tolerance=1e-13)
