import json
from math import sqrt

import numpy as np
import pytest
from pyspark import TaskContext

from marketpanel.models.inference import predict
from marketpanel.models.pretrained import HostedModel
from marketpanel.models.word_list import WordListModel
from marketpanel.plans import scoring
from marketpanel.sources.schemas import LEXICON, POSTS
from tests.helpers import InjectedFailure, assert_same_rows, values
from tests.rows import NOW, TEXT, post
from tests.tiny_model import export_tiny_model


@pytest.fixture
def lexicon(rows_of):
    return rows_of(
        LEXICON, {"token": "good", "valence": 3.0}, {"token": "bad", "valence": -1.0}
    )


def test_lexicon_scores_are_token_proportions_and_normalized_valence_sum(
    store, rows_of, lexicon
):
    texts = ["Good, GOOD and bad.....", "!" * 20, "good but too short"]
    store.posts.append(
        rows_of(POSTS, *(post(n, text_body=t) for n, t in enumerate(texts)))
    )
    scores_df = scoring.score_posts(store, scoring.lexicon_scorer(lexicon), "run", NOW)
    assert_same_rows(
        scores_df.drop("platform", "run_id", "scored_at"),
        [("0", 0.5, 0.25, 0.25, 5 / sqrt(40)), ("1", 0.0, 0.0, 1.0, 0.0)],
    )
    run = store.runs.read().first()
    assert (run.model_name, run.completed_at, run.posts_scored) == ("lexicon", NOW, 2)
    assert json.loads(run.params_json) == {"alpha": 15.0, "min_chars": 20}


def test_scoring_error_is_isolated_to_failing_post(store, rows_of):
    def load_model():
        return lambda texts: [
            [0.5, 0.25 / ("poison" not in text), 0.25] for text in texts
        ]

    posts = [post(n, text_body=TEXT + " poison" * (n == 7)) for n in range(40)]
    store.posts.append(rows_of(POSTS, *posts))
    scores_df = scoring.score_posts(
        store, scoring.model_scorer("fragile", load_model), "run", NOW
    )
    assert values(scores_df.filter("compound IS NULL"), "post_id", "score_neutral") == [
        ("7", None)
    ]
    assert values(store.runs.read(), "posts_scored", "errors") == [(39, 1)]


def test_invalid_probabilities_count_as_failures():
    scores = predict(lambda texts: [[0.2, 0.3, 0.5], [2.0, 0.0, 0.0]], ["a", "b"])
    assert np.isnan(scores).all(axis=1).tolist() == [False, True]


def test_task_retries_after_connection_error_without_data_loss(store, rows_of):
    def flaky_model(texts):
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError
        return [[0.5, 0.25, 0.25]] * len(texts)

    store.posts.append(rows_of(POSTS, *(post(post_id) for post_id in range(40))))
    scores_df = scoring.score_posts(
        store, scoring.model_scorer("flaky", lambda: flaky_model), "run", NOW
    )
    assert_same_rows(
        scores_df.select("post_id", "compound"), [(str(n), 0.25) for n in range(40)]
    )


def test_large_valence_sums_do_not_overflow():
    assert WordListModel({"good": 4.0})(["good " * 512]).tolist() == [[1.0, 0.0, 0.0]]


def test_restarted_run_scores_only_uncommitted_posts(store, rows_of, lexicon):
    store.posts.append(rows_of(POSTS, *(post(post_id) for post_id in range(30))))
    base_scorer = scoring.lexicon_scorer(lexicon)
    batch_sizes = []

    def fail_on_second_batch(texts_df):
        batch_sizes.append(texts_df.count())
        if len(batch_sizes) == 2:
            raise InjectedFailure
        return base_scorer.score(texts_df)

    scorer = scoring.Scorer("lexicon", fail_on_second_batch)
    with pytest.raises(InjectedFailure):
        scoring.score_posts(store, scorer, "run", NOW, commits=2)
    assert values(store.runs.read(), "completed_at") == [(None,)]
    assert scoring.score_posts(store, scorer, "run", NOW + 5).count() == 30
    assert 0 < batch_sizes[2] == 30 - batch_sizes[0] < 30
    assert values(store.runs.read(), "started_at", "completed_at") == [(NOW, NOW + 5)]


def test_backlog_run_skips_posts_already_scored_by_model(store, rows_of, lexicon):
    scorer = scoring.lexicon_scorer(lexicon)
    store.posts.append(rows_of(POSTS, post("old")))
    scoring.score_posts(store, scorer, "first", NOW)
    store.posts.append(rows_of(POSTS, post("new")))
    backlog_scores_df = scoring.score_posts(
        store, scorer, "second", NOW, backlog_only=True
    )
    assert values(backlog_scores_df, "post_id") == [("new",)]
    with pytest.raises(ValueError, match="belongs to"):
        scoring.score_posts(
            store, scoring.lexicon_scorer(lexicon, "other"), "first", NOW
        )


def test_exported_model_scores_long_texts_without_truncation(store, rows_of, tmp_path):
    pytest.importorskip("onnxruntime")
    pytest.importorskip("tokenizers")
    export_tiny_model(tmp_path)
    texts = {
        "up": "good " * 9,
        "down": "bad " * 9,
        "turns": "good " * 510 + "bad " * 1530,
    }
    store.posts.append(
        rows_of(POSTS, *(post(post_id, text_body=t) for post_id, t in texts.items()))
    )
    scores_df = scoring.score_posts(
        store, scoring.pretrained_scorer(str(tmp_path)), "run", NOW
    )
    expected = [("up", 1.0), ("down", -1.0), ("turns", -0.5)]
    assert_same_rows(scores_df.select("post_id", "compound"), expected, tolerance=1e-3)
    assert values(store.runs.read(), "model_name", "errors") == [("finbert", 0)]


def test_hosted_model_is_called_once_per_text():
    # Mock LLM responses.
    responses = [
        'Sure: {"positive": 3, "negative": 1, "neutral": 0}',
        "I cannot say.",
        '{"x": 1}',
    ]
    scores = predict(HostedModel(lambda prompt: responses.pop(0)), ["a", "b", "c"])
    assert scores[0].tolist() == [0.75, 0.25, 0.0]
    assert np.isnan(scores[1:]).all()
