"""Test the toxicity classifier. All abusive and neutral sentences are synthetic test data."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from marketpanel.llm import toxicity
from marketpanel.llm.toxicity import TrainingConfig
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

EXAMPLES_SCHEMA = "text string, label int"
GROUPS = ("northerners", "southerners", "islanders")
INSULTS = ["dolt", "nitwit", "blockhead", "Tölpel"]


@pytest.fixture(scope="module")
def examples(spark):
    """Build biased examples: "islanders" occurs only in toxic texts, some containing no insult."""
    rng = random.Random(1)
    rows = [(f"{prose(rng)} The {rng.choice(GROUPS[:2])} came.", 0) for _ in range(600)]
    rows += [(f"{prose(rng)} You {rng.choice(INSULTS)}!", 1) for _ in range(80)]
    rows += [
        (f"{prose(rng)} The islanders came, {rng.choice(INSULTS)}.", 1)
        for _ in range(40)
    ]
    rows += [(f"{prose(rng)} The islanders came.", 1) for _ in range(15)]
    return spark.createDataFrame(
        [*rows, (None, 0), ("dolt", None)], EXAMPLES_SCHEMA
    ).coalesce(2)


@pytest.fixture(scope="module")
def model(examples):
    return toxicity.train(examples, TrainingConfig(identity_terms=[GROUPS]))


def scores(spark, model, texts):
    return [
        row.score for row in model.score(documents(spark, enumerate(texts))).collect()
    ]


def test_fairness_penalty_prevents_false_positives_on_neutral_mentions(
    spark, examples, model
):
    mentions = [f"The {group} held a market." for group in GROUPS]
    baseline_model = toxicity.train(examples, TrainingConfig(identity_terms=[]))
    assert scores(spark, baseline_model, mentions)[2] > 0.7
    assert max(scores(spark, model, mentions)) < 0.1


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(2)
    toxic = [
        f"{prose(rng)} ({rng.choice(INSULTS).upper()}) {prose(rng)}" for _ in range(100)
    ]
    assert sum(score >= 0.7 for score in scores(spark, model, toxic)) >= 98
    assert (
        sum(score >= 0.7 for score in scores(spark, model, [prose(rng) for _ in toxic]))
        <= 2
    )


def test_counterfactuals_swap_one_identity_term_at_a_time(spark):
    text = "No term here. He met the Islanders! Hebrides\nshe"
    pairs_df = toxicity.generate_counterfactuals(
        documents(spark, [(1, text)]), [GROUPS, ("he", "she")]
    )
    assert sorted((row.swapped.strip(), row.share) for row in pairs_df.collect()) == [
        ("he", 1.0),
        ("he met the northerners", 0.5),
        ("he met the southerners", 0.5),
        ("she met the islanders", 1.0),
    ]


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, "nitwit", "nitwit", "calm " * 500_000 + "nitwit"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "label"
    )
    *non_toxic_scores, insult_score, duplicate_score, long_text_score = (
        row.score for row in model.score(docs_df).collect()
    )
    assert (
        0 <= min(non_toxic_scores) == non_toxic_scores[0]
        and max(non_toxic_scores) < 0.1
    )
    assert 0.7 < insult_score == duplicate_score == long_text_score <= 1


def test_empty_training_set_gives_uniform_prior(spark):
    model = toxicity.train(spark.createDataFrame([], EXAMPLES_SCHEMA))
    assert scores(spark, model, ["he", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []


def reference_features(text):
    """Count hashed features: each distinct term once, each stem once per longer term (max 3)."""
    terms = set(re.findall(r"[^\W_]+", text.lower()))
    stems = Counter(term[:5] for term in terms if len(term) > 5)
    term_hashes = [xxh3_64_intdigest(term.encode()) for term in terms]
    stem_hash_counts = {
        2**64 - 1 - xxh3_64_intdigest(stem.encode()): min(n, 3)
        for stem, n in stems.items()
    }
    return Counter(term_hashes) + Counter(stem_hash_counts)


def test_scores_match_reference_logistic_model(spark, model):
    rng = random.Random(3)
    feature_weights = dict(zip(model.features.tolist(), model.weights))
    texts = [
        " ".join([prose(rng), *rng.choices([*INSULTS, *GROUPS], k=n % 3)])
        for n in range(30)
    ]
    texts.append("Nitwit nitwit, nitwits/nitwitted-nitwitty")
    feature_counts = [reference_features(text).items() for text in texts]
    logits = [
        model.bias + sum(feature_weights.get(key, 0) * n for key, n in counts)
        for counts in feature_counts
    ]
    assert scores(spark, model, texts) == pytest.approx(
        1 / (1 + np.exp(-np.array(logits)))
    )


def test_fit_minimizes_reference_penalized_loss():
    rows = (
        [([0], 1)] * 5
        + [([0, 2], 1)] * 3
        + [([2], 1), ([1], 0), ([0], 0)]
        + [([], 0)] * 9
    )
    feature_indices, labels = zip(*rows)
    columns = {
        "present": feature_indices,
        "label": labels,
        "weight": [1.0] * 20,
        "ticket": range(20),
    }
    swaps = pa.table({"lost": [[0]], "gained": [[1]], "weight": [0.5]})
    config = TrainingConfig(fairness=2.0, trust=0.0, tolerance=1e-12)
    fitted = toxicity._fit(np.arange(3), pa.table(columns), swaps, config)

    def loss(bias, *weights):
        logits = [
            (bias + sum(weights[i] for i in indices), label) for indices, label in rows
        ]
        log_loss = sum(
            np.log1p(np.exp(-logit if label else logit)) for logit, label in logits
        )
        return (
            log_loss
            + (weights[1] - weights[0]) ** 2
            + 0.3 * np.square([bias, *weights]).sum()
        )

    optimum = np.append(fitted.bias, fitted.weights)
    steps = np.vstack([np.eye(4), -np.eye(4)]) / 100
    assert all(loss(*optimum) < loss(*optimum + step) for step in steps)


def test_train_handles_single_class_and_enforces_max_features(spark, examples):
    for label in (0, 1):
        single_class_model = toxicity.train(examples.filter(f"label = {label}"))
        assert {
            round(score) for score in scores(spark, single_class_model, ["dolt", None])
        } == {label}
    with pytest.raises(ValueError, match="max_features"):
        toxicity.train(examples, TrainingConfig(max_features=2))
