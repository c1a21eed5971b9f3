import pytest
from pyspark.sql import functions as F

from marketpanel import Store
from marketpanel.operators.scores import with_attempt_numbers
from marketpanel.plans import scoring
from marketpanel.plans.post_table import insert_posts
from marketpanel.plans.scoring_queue import ScoringQueue
from marketpanel.settings import DAY
from marketpanel.sources.schemas import POST_SCORES, POSTS
from tests.helpers import corrupt_files, values
from tests.rows import NOW, post, score


def model(name, fails_on=""):
    compound = F.when(F.col("post_id") != fails_on, 0.5)
    return scoring.Scorer(
        name, lambda texts_df: texts_df.withColumn("compound", compound)
    )


def pending_post_ids(store, name):
    return values(
        ScoringQueue(Store(store.spark, store.root), name).pending(), "post_id"
    )


def test_subsequent_runs_read_only_their_queue_and_retry_failures(store, rows_of):
    name = "org/model: v1"
    first_batch_df = insert_posts(
        store, rows_of(POSTS, post("a"), post("b"), post("x", text_body="short"))
    )
    assert (
        scoring.process_scoring_queue(
            store, model(name, fails_on="b"), "run-1", NOW
        ).pending
        == 1
    )
    assert (
        scoring.process_scoring_queue(store, model("other"), "other-1", NOW).pending
        == 0
    )
    ScoringQueue(store, name).sync()
    previous_scores_df = store.scores.read()
    store.scores.append(
        rows_of(POST_SCORES, score("scored elsewhere", 1.0, scored_at=1))
    )
    corrupt_files(first_batch_df)
    corrupt_files(previous_scores_df)

    second_batch_df = insert_posts(
        store, rows_of(POSTS, post("a"), post("c"), post("scored elsewhere"))
    )
    assert pending_post_ids(store, name) == [("b",), ("c",)]
    assert pending_post_ids(store, "other") == [("c",), ("scored elsewhere",)]
    corrupt_files(second_batch_df)
    result = scoring.process_scoring_queue(
        store, model(name, fails_on="c"), "run-2", NOW + 40 * DAY
    )
    assert values(result.scores, "post_id", "compound") == [("b", 0.5), ("c", None)]
    assert result.pending == 1 and len(pending_post_ids(store, "other")) == 2
    assert ("run-2", 1, 1) in values(
        store.runs.read(), "run_id", "posts_scored", "errors"
    )


def test_multi_commit_run_scans_texts_once(store, rows_of):
    posts_df = insert_posts(store, rows_of(POSTS, *map(post, range(30))))
    base_scorer = model("m")

    def corrupt_and_score(texts_df):
        corrupt_files(posts_df)
        return base_scorer.score(texts_df)

    scores_df = scoring.score_posts(
        store, scoring.Scorer("m", corrupt_and_score), "run", NOW, commits=3
    )
    assert scores_df.count() == 30 and store.scores.version().number == 2
