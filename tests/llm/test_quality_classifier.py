import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketpanel.llm import quality_classifier
from marketpanel.llm.chain_crf import Chains, Marginals
from marketpanel.llm.labels import bounded_sample, deduplicate_examples, join_labels
from marketpanel.llm.line_features import line_features
from marketpanel.llm.optimize import ConvergenceError, minimize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)

EXAMPLES_SCHEMA = "text string, label int"
OFFSETS = np.array([0, 1, 1, 8, 10, 15])


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [(prose(rng, rng.randint(1, 9)), 1) for _ in range(400)]
    rows += [(f"{prose(rng, 1)}\n{junk(rng, 9)}", 0) for _ in range(80)]
    rows += [(text, 0) for text in EDGE_CASE_TEXTS] + [("unlabelled", None)]
    return quality_classifier.train(spark.createDataFrame(rows, EXAMPLES_SCHEMA))


def test_marginals_match_brute_force_enumeration():
    emissions = np.random.default_rng(2).normal(0, 2, 15)
    expected = []
    for chain_emissions in np.split(emissions, OFFSETS[1:-1]):
        labels = np.array(list(product([0, 1], repeat=len(chain_emissions))))
        potentials = np.exp(
            labels @ chain_emissions
            + 0.7 * (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
        )
        expected += list(np.log(potentials @ labels / (potentials @ (1 - labels))))
    assert Marginals(Chains(OFFSETS), emissions, 0.7).log_odds == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    chains = Chains(OFFSETS)
    point = rng.normal(size=16)
    upstream_grad = rng.normal(size=15)

    def loss(params):
        return Marginals(chains, params[:-1], params[-1]).log_odds @ upstream_grad

    expected = [
        (loss(point + step) - loss(point - step)) / 2e-6 for step in np.eye(16) * 1e-6
    ]
    gradient = np.append(
        *Marginals(chains, point[:-1], point[-1]).gradient(upstream_grad)
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


def test_classifies_held_out_texts(spark, model):
    rng = random.Random(4)
    rows = [
        (label, (prose if label else junk)(rng, rng.randint(1, 9)))
        for label in (0, 1) * 100
    ]
    scored = model.score(documents(spark, rows)).collect()
    assert sum((row.score >= 0.3) == row.doc_id for row in scored) >= 198


def test_detects_junk_lines_and_weights_scores_by_length(spark, model):
    rng = random.Random(5)
    text = f"{prose(rng, 4)}\n\n{junk(rng, 5)}\n{prose(rng, 4)}"
    row = model.score(documents(spark, [(1, text)])).first()
    assert (
        max(row.line_scores[5:8])
        < 0.2
        < 0.8
        < min(row.line_scores[:2] + row.line_scores[-2:])
    )
    lengths = [len(line.replace(" ", "")) for line in text.split("\n") if line]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_scores_edge_case_rows(spark, model):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{prose(rng, 5000)}\n{junk(rng, 15_000)}",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "score", "fields"
    )
    *scores, long_text_score = (row.score for row in model.score(docs_df).collect())
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
    assert long_text_score == pytest.approx(0.2, abs=0.05)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], 0.5), ([("a", 1), ("b", 1), ("b", 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, expected):
    model = quality_classifier.train(spark.createDataFrame(rows, EXAMPLES_SCHEMA))
    assert model.score(
        documents(spark, [(1, "x\n###")])
    ).first().score == pytest.approx(expected)
    assert model.score(documents(spark, [])).collect() == []


def test_bounded_sample_respects_budget_and_keeps_minority_class(spark):
    examples_df = spark.range(20_000).selectExpr(
        "string(id) AS text", "int(id < 100) AS label"
    )
    sample = bounded_sample(deduplicate_examples(examples_df), F.lit(1), 2000).collect()
    assert sum(row.label for row in sample) == 100 and len(sample) < 1200
    assert sum(row.weight for row in sample) == pytest.approx(20_000, rel=0.1)


def test_join_labels_downsamples_above_max_labels(spark):
    df = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "1 AS quality"
    )
    counts = [
        join_labels(df, df, "quality", max_labels=n).count() for n in (1000, 5000)
    ]
    assert counts == [pytest.approx(1000, rel=0.1), 5000]


def test_document_score_matches_brute_force_enumeration(spark, model):
    rng = random.Random(7)
    lines = [prose(rng, 1), junk(rng, 1), prose(rng, 1), "ka lo", junk(rng, 1)]
    features, lengths, _ = line_features(pa.array(["\n".join(lines)]))
    context_features = [
        features[[i, max(i - 1, 0), min(i + 1, 4)]].ravel() for i in range(5)
    ]
    labels = np.array(list(product([0, 1], repeat=5)))
    n_self_transitions = (labels[:, 1:] == labels[:, :-1]).sum(axis=1)
    potentials = np.exp(
        labels @ (context_features @ model.weights + model.bias)
        + model.coupling * n_self_transitions
    )
    scored = model.score(documents(spark, [(1, "\n".join(lines))])).first()
    assert scored.score == pytest.approx(
        np.average(labels @ lengths / lengths.sum(), weights=potentials)
    )


def test_minimize_raises_when_max_steps_exceeded():
    def quartic_loss(point):
        return (point**4).sum(), 4 * point**3

    with pytest.raises(ConvergenceError):
        minimize(quartic_loss, np.arange(1.0, 9.0), max_steps=3)
    assert np.abs(minimize(quartic_loss, np.arange(1.0, 9.0))).max() < 0.1
