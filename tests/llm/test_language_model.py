import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from marketpanel.llm import hmm, language_model
from marketpanel.llm.hmm import HmmParams, expected_counts, log10_likelihoods
from marketpanel.llm.language_model import CLASSES, END, TrainingConfig
from marketpanel.llm.texts import hashes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)


def test_likelihoods_and_counts_equal_sums_over_all_paths():
    rng = np.random.default_rng(1)
    model = HmmParams(
        rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3)
    )
    sequences = [[2], [0, 3, 3, 1, 2], [1, 0], [3, 2, 0, 0, 1]]
    likelihoods = []
    reference_counts = HmmParams(*map(np.zeros_like, model))
    for symbols in sequences:
        path_probs = {
            path: model.start[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * model.emission[path, symbols].prod()
            for path in product(range(3), repeat=len(symbols))
        }
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            for counts, indices in zip(
                reference_counts, [path[:1], pairwise(path), zip(path, symbols)]
            ):
                for index in indices:
                    counts[index] += prob / likelihoods[-1]
    batch = np.concatenate(sequences), np.array([0, 1, 6, 8, 13])
    assert log10_likelihoods(model, *batch) == pytest.approx(np.log10(likelihoods))
    for segment_length in (1, 2, 3, 5):
        actual_counts, log_likelihood = expected_counts(model, *batch, segment_length)
        assert log_likelihood == pytest.approx(np.log(likelihoods).sum(), rel=1e-5)
        for actual, expected in zip(actual_counts, reference_counts):
            assert actual == pytest.approx(expected, rel=1e-4)


def test_long_sequence_counts_are_independent_of_segment_length(monkeypatch):
    rng = np.random.default_rng(2)
    sticky_transitions = 0.9 * np.eye(4) + 0.1 * rng.dirichlet([1] * 4, 4)
    model = HmmParams(
        rng.dirichlet([1] * 4), sticky_transitions, rng.dirichlet([5] * 9, 4)
    )
    batch = rng.integers(0, 9, 3000), np.array([0, 1, 700, 764, 2999, 3000])
    unsegmented_counts, _ = expected_counts(model, *batch, 3000)
    monkeypatch.setattr(hmm, "_TOKENS_AT_ONCE", 500)
    for segment_length in (7, 64):
        for actual, expected in zip(
            expected_counts(model, *batch, segment_length)[0], unsegmented_counts
        ):
            assert actual == pytest.approx(expected, rel=1e-4)


def test_training_is_partition_invariant_and_scores_match_forward_algorithm(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(rng.choice(["abc", "cde"]), k=40)) for _ in range(40)]
    settings = {"states": 3, "iterations": 2, "min_count": 1, "prior_tokens": 1.0}
    baseline, partitioned = (
        language_model.train(
            documents(spark, enumerate(texts), num_partitions),
            TrainingConfig(segment_tokens=segment_length, **settings),
        )
        for num_partitions, segment_length in ((1, 256), (5, 3))
    )
    assert not partitioned.converged and partitioned.likelihoods == pytest.approx(
        sorted(baseline.likelihoods)
    )
    for actual, expected in zip(partitioned.hmm, baseline.hmm):
        assert actual == pytest.approx(expected, rel=1e-4)

    words = texts[0].split()
    forward_probs = partitioned.hmm.start
    vocab_indices = np.searchsorted(
        partitioned.common, hashes(pa.array(words, pa.binary())).view(np.int64)
    )
    for symbol in [*(END + 1 + vocab_indices), END]:
        forward_probs = (
            forward_probs * partitioned.hmm.emission[:, symbol]
        ) @ partitioned.hmm.transition
    scored_row = language_model.score(
        documents(spark, [(0, texts[0])]), partitioned
    ).first()
    assert scored_row.score == pytest.approx(np.log10(forward_probs.sum()))


@pytest.mark.parametrize("broadcast_words", [0, 60])
def test_counts_are_exact_and_single_state_hmm_matches_unigram_model(
    spark, broadcast_words
):
    rng = random.Random(2)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        *(prose(rng) for _ in range(50)),
    ]
    texts = [*train_texts, "never seen", "ONE É", prose(rng, 2000)]
    config = TrainingConfig(states=1, iterations=1, common_words=5, prior_tokens=1e15)
    model = language_model.train(documents(spark, enumerate(train_texts)), config)
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "row", "own", "score"
    )
    docs_df = docs_df.withColumn("word", docs_df.text)
    scored_df = language_model.score(docs_df, model, "text", broadcast_words)

    counts = Counter(
        token for text in train_texts for token in [*words_of(ascii_lower(text)), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    rows = scored_df.collect()
    assert Counter(row.word for row in rows) == Counter(texts)
    for row in rows:
        token_counts = [
            counts[token] for token in [*words_of(ascii_lower(row.word)), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.train_tokens, row.row, row.own) == (counts.total(), "mine", "mine")
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts)
        )
        # The model reserves one out-of-vocabulary (OOV) token per class; the baseline has just one.
        oov_correction = len(token_counts) * math.log10(
            1 + 0.5 * (CLASSES - 1) / smoothed_total
        )
        assert row.score == pytest.approx(row.base_score - oov_correction)


def test_hidden_states_capture_topics_missed_by_unigram_baseline(spark):
    rng = random.Random(3)

    def make_text(topics):
        return " ".join(f"{rng.choice(topics)}{rng.randrange(30)}" for _ in range(300))

    train_df = documents(spark, [(i, make_text("abcd"[i % 4])) for i in range(600)])
    model = language_model.train(train_df, TrainingConfig(states=8, iterations=4))
    held_out_df = documents(
        spark, [(0, make_text("a")), (1, make_text("c")), (2, make_text("abcd"))]
    )
    *single_topic_rows, mixed_topic_row = sorted(
        language_model.score(held_out_df, model).collect()
    )
    assert all(
        row.score > row.base_score + 0.4 * row.n_tokens for row in single_topic_rows
    )
    assert mixed_topic_row.score < mixed_topic_row.base_score
