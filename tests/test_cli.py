import re
from pathlib import Path

import pytest

from marketpanel.cli import STREAMS, main
from marketpanel.queries.catalog import QUERIES
from marketpanel.settings import DAY
from marketpanel.sources.schemas import CANDLE_PAGES, POSTS, TWEETS_ARCHIVE
from tests.helpers import values
from tests.rows import NOW, TEXT, candle, page, post, tweet


def undecided():
    return lambda texts: [(0.0, 0.0, 1.0)] * len(texts)


def broken():
    return lambda texts: 1 / 0


@pytest.fixture
def run(spark, store, capsys):
    """Provide a function that runs a CLI command against the test store and returns its stdout."""

    def run_command(*args, status=0):
        common_args = [
            "--store",
            store.root,
            "--as-of",
            str(NOW),
            "--partition-days",
            "30",
        ]
        assert main([*args, *common_args]) == status
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end(spark, store, run, odd_dir, tmp_path):
    assert "v_clean_panel" in run("init")
    assert "GAR" in run("ingest", "--landing", odd_dir, "--skip", "twitter")
    assert "twitter" in run("posts", "all", "--landing", odd_dir)
    assert "added" in run("prices", "--mode", "corrections", "--landing", odd_dir)
    assert "first" in run("score", "--run-id", "first", "--lexicon", odd_dir)
    assert "bars_complete" in run("panel", "all", "--model", "lexicon")
    assert "next" in run(
        "update", "--run-id", "next", "--landing", odd_dir, "--lexicon", odd_dir
    )
    assert "zero_volume" in run("check")
    assert "issues" in run("report")
    assert "too_short" in run("report", "--rejects")
    assert "GAR" in run("sql", "SELECT DISTINCT asset FROM v_clean_panel")
    assert "research_panel/data" in run("compact")

    output = str(tmp_path / "profile")
    assert (
        main(["query", "panel_profile", "--data", store.root, "--output", output]) == 0
    )
    assert ("GAR", "ret_1bar") in values(spark.read.parquet(output), "asset", "feature")


def test_loads_history_and_updates_panel_parts_independently(store, run, odd_dir):
    run("init", "--history", odd_dir)
    for part in ("prices", "sentiment", "returns"):
        run("panel", part)
    assert (
        not store.panel.read()
        .dropna(subset=["close", "post_count", "ret_1bar"])
        .isEmpty()
    )
    assert "finbert" in run("sentiment")
    assert "old_post_count" in run("sentiment", "--built-at", "0")
    assert "bull" in run("train", "text")
    assert "undecided" in run(
        "score", "--run-id", "own", "--loader", f"{__name__}:undecided"
    )


def test_load_lookup_retry_and_compare_commands(store, run, landing):
    landing.deliver(TWEETS_ARCHIVE, [tweet(7)])
    assert "twitter" in run("load", "--landing", landing.root)
    landing.deliver(POSTS, [post(7, platform="twitter")])
    assert TEXT in run("lookup", landing.path(POSTS))
    landing.deliver(CANDLE_PAGES, [page(1, candle(NOW), None)])
    assert "failed" in run("prices", "--mode", "strict", "--landing", landing.root)
    assert "incomplete" in run("report", "--failed")
    assert "loaded" in run("prices", "--mode", "retry", "--landing", landing.root)
    assert "binance" in run("report", "--latest")
    assert "v_latest_ohlcv" in run("compare", f"{store.root}-other")


def test_ingest_exits_nonzero_when_source_fails(run, tmp_path):
    run("ingest", "--landing", str(tmp_path / "absent"), status=1)


def test_score_exits_nonzero_when_model_fails_on_all_posts(store, run, rows_of):
    store.posts.append(rows_of(POSTS, post(1), post(2)))
    run("score", "--run-id", "lost", "--loader", f"{__name__}:broken", status=1)
    assert values(store.runs.read(), "posts_scored", "errors") == [(0, 2)]


def test_archive_load_filters_tweets_by_date_range(store, run, landing):
    landing.deliver(
        TWEETS_ARCHIVE, [tweet(day, NOW - day * DAY) for day in (60, 61, 62)]
    )
    date_args = ("--since-day", "2024-05-01", "--until-day", "2024-05-02")
    run("posts", "archive", "--landing", landing.root, *date_args)
    assert values(store.posts.read(), "post_id") == [("61",)]


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_job_runs_to_completion(run, empty_dir, job):
    run("stream", job, "--landing", empty_dir)


def test_docs_list_every_catalog_query():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(QUERIES)
