"""Test the physical plan properties that keep jobs fast on large tables."""

import re

import pytest

from marketpanel.operators import panel, posts, prices, quality, scoring, sentiment
from marketpanel.queries.catalog import QUERIES
from marketpanel.queries.snapshot import Snapshot
from marketpanel.sources.schemas import LEXICON
from tests.helpers import explain_plan

PLANS = {
    "panel": lambda snapshot: panel.build_panel(
        snapshot.study_bars(),
        sentiment.build_all_platform_signals(snapshot.scored_posts("finbert")),
        as_of=0,
    ),
    "checks": lambda snapshot: quality.check_bars(snapshot.bars()),
    "posts": lambda snapshot: posts.deduplicate_across_sources(
        {source: snapshot.read(source.shape) for source in posts.POST_SOURCES},
        snapshot.assets(),
    ),
    "scores": lambda snapshot: scoring.lexicon_scores(
        scoring.filter_scorable_posts(snapshot.posts()), snapshot.read(LEXICON)
    ),
}
QUERY_PLANS = [
    "asset_comentions",
    "bars_missing_ranges",
    "feature_correlations",
    "lexicon_induction",
    "model_agreement",
    "post_price_reaction",
    "reddit_feed",
    "sentiment_decay",
    "signal_lead_lag",
    "signal_ols",
    "tweet_search_history",
    "walk_forward_forecast",
]


def assert_distributed(plan):
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    # An unpartitioned window spec starts with its sort order or frame.
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize("name", PLANS)
def test_job_plans_are_distributed_and_avoid_python_udfs(spark, sample_dir, name):
    assert_distributed(explain_plan(PLANS[name](Snapshot(spark, sample_dir))))


@pytest.mark.parametrize("query", QUERY_PLANS)
def test_query_plans_are_distributed_and_avoid_python_udfs(spark, sample_dir, query):
    assert_distributed(explain_plan(QUERIES[query](spark, sample_dir)))


def test_forward_returns_prunes_columns_pushes_down_filters_and_shuffles_once(
    spark, sample_dir
):
    plan = explain_plan(
        prices.forward_returns(Snapshot(spark, sample_dir).study_bars())
    )
    assert "EqualTo(exchange,binance)" in plan and "EqualTo(bar_interval,4h)" in plan
    assert "volume" not in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1


@pytest.mark.parametrize(
    ("operator", "scans"),
    [(prices.price_panel, 1), (prices.all_price_columns, 1), (quality.check_bars, 2)],
)
def test_bar_operators_shuffle_once_per_scan(spark, sample_dir, operator, scans):
    plan = explain_plan(operator(Snapshot(spark, sample_dir).study_bars()))
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == scans


def test_sentiment_aggregation_prunes_text_column(spark, sample_dir):
    assert "text_body" not in explain_plan(
        sentiment.levels(Snapshot(spark, sample_dir).scored_posts())
    )


@pytest.mark.parametrize(
    "query", ["asset_tag", "posts_retag", "reddit_comments_normalize"]
)
def test_regex_extraction_runs_once_per_text(spark, sample_dir, query):
    assert (
        explain_plan(QUERIES[query](spark, sample_dir), "simple").count(
            "regexp_extract_all"
        )
        == 1
    )
