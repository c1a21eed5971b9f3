"""Check that panel updates avoid redundant work and shuffle only the rows they need."""

import statistics

import pytest
from pyspark.sql import functions as F

from marketpanel import Store
from marketpanel.operators import joins, ranking
from marketpanel.plans import panel, sentiment
from marketpanel.settings import DAY
from marketpanel.sources.schemas import BARS, POST_SCORES, POSTS, SCORING_RUNS
from tests.helpers import assert_same_rows, explain_plan, values, measure_job
from tests.rows import START, at, bar, post, run, score


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_panel_update_writes_prices_returns_and_sentiment_in_one_commit(
    store, rows_of, monkeypatch, few_keys
):
    store.runs.append(rows_of(SCORING_RUNS, run()))
    store.bars.append(rows_of(BARS, *(bar(at(n), 100.0 + n) for n in range(-40, 20))))
    store.posts.append(rows_of(POSTS, post("a", at(-3)), post("b", at(2))))
    store.scores.append(
        rows_of(POST_SCORES, *map(score, "abcd", (0.5, 0.25, -1.0, 1.0)))
    )
    panel.rebuild(store, 1)
    store.bars.upsert(
        rows_of(BARS, bar(at(0), 7.0), bar(at(1), 8.0, ingested_at=1), bar(at(20)))
    )
    store.posts.append(rows_of(POSTS, post("c", at(1)), post("d", at(25))))

    monkeypatch.setattr(joins, "FEW_KEYS", few_keys)
    version_before = store.panel.version().number
    sentiment.catch_up(store, 2)
    panel.update_incrementally(store, 2)
    assert store.panel.version().number == version_before + 1
    updated = store.panel.read().drop("updated_at")
    assert_same_rows(updated, panel.rebuild(store, 3, replace=True).drop("updated_at"))


@pytest.mark.parametrize("words", [1, 1000])
def test_large_key_set_lookup_is_exact_even_with_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "FEW_KEYS", 10)
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(4000).selectExpr("id", "nullif(id div 2, 0) AS key")
    keys_df = spark.range(400).selectExpr("nullif(id div 2 * 20, 0) AS key")
    keys = joins.KeySet(keys_df, ["key"])
    matched_ids = {(n,) for n in range(2, 4000) if n // 2 % 20 == 0}
    assert values(keys.having(df), "id") == sorted(matched_ids)
    assert values(keys.lacking(df), "id") == [
        (n,) for n in range(4000) if (n,) not in matched_ids
    ]
    assert "hashpartitioning" not in explain_plan(keys.near(df))
    assert words == 1 or keys.near(df).count() < 2 * len(matched_ids)


def test_weighted_medians_avoid_per_group_hash_map(spark):
    groups = [[(1.0, 1)], [(3.0, 2), (1.0, 2)], [(1.0, 1), (2.0, 1), (9.0, 3)]]
    groups.append([(5.0, 1), (4.0, 2)])
    rows = [
        (n, *pair) for n, group in enumerate(groups) for pair in (*group, (None, 7))
    ]
    df = spark.createDataFrame([*rows, (9, None, 1)], "n int, value double, times long")
    medians = ranking.aggregate_with_medians(
        df, ["n"], {"median": "value"}, times="times"
    )
    expanded = (
        [value for value, weight in group for _ in range(weight)] for group in groups
    )
    assert values(medians) == [*enumerate(map(statistics.median, expanded)), (9, None)]
    assert "percentile" not in explain_plan(medians)


def test_listing_many_folders_uses_at_most_one_task_per_core(store, rows_of):
    spark = store.spark
    daily_store = Store(store.spark, store.root, folder_rows=1)
    num_days = spark.sparkContext.defaultParallelism + 40
    daily_store.bars.append(
        rows_of(BARS, *(bar(START - n * DAY) for n in range(num_days)))
    )
    conf_before = spark.conf.getAll
    assert (
        measure_job(spark, daily_store.bars.read).tasks
        <= spark.sparkContext.defaultParallelism
    )
    assert spark.conf.getAll == conf_before
    assert values(daily_store.bars.read().agg(F.count("*"))) == [(num_days,)]
