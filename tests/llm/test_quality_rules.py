import random
from collections import Counter
from fractions import Fraction
from math import comb, log

import pytest
from pyspark.sql import functions as F

from marketpanel.llm.labels import join_labels
from marketpanel.llm.quality_rules import (
    QUANTIZATION_STEPS,
    Guarantee,
    apply_rules,
    binomial_cdf,
    calibrate,
)
from marketpanel.llm.text_signals import _LONGEST_WORD, _USUAL_WORD
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    words_of,
)

EXAMPLES_SCHEMA = "text string, stratum string, label int"
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counts_by_hand(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        base_failed,
    ]


def make_labelled_texts(rng, stratum, n_good, n_bad, unusual=0.0):
    """Generate labelled rows, giving each positive example junk text with probability `unusual`."""
    rows = [
        ((junk if rng.random() < unusual else prose)(rng), stratum, 1)
        for _ in range(n_good)
    ]
    return rows + [(junk(rng), stratum, 0) for _ in range(n_bad)]


@pytest.fixture(scope="module")
def calibration(spark):
    rng = random.Random(3)
    rows = make_labelled_texts(rng, "plain", 900, 600) + make_labelled_texts(
        rng, None, 300, 50
    )
    rows += (
        make_labelled_texts(rng, "markup", 300, 50, unusual=0.15)
        + make_labelled_texts(rng, "rare", 20, 20) * 30
    )
    return calibrate(spark.createDataFrame(rows, EXAMPLES_SCHEMA)).cache()


def test_counts_match_reference_for_edge_case_and_repetitive_texts(spark, calibration):
    rng = random.Random(4)
    texts = [
        " ".join(rng.choices(["a", "b", "c\n"], k=rng.randint(3, 60)))
        for _ in range(200)
    ]
    boundary_text = " ".join(["a b c d e", *map(str, range(39)), "a b c d e"])
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(rng, 4000) + " x y z" * 4,
        boundary_text,
        f"{boundary_text} f",
    ]
    docs_df = documents(spark, [(None, text) for text in texts])
    docs_df = with_conflicting_columns(
        docs_df, "stratum", "cutoffs", "fields", "n_words", "kept"
    )
    rows = apply_rules(docs_df, calibration, "stratum").collect()
    assert [[row[name] for name in COUNT_COLUMNS] for row in rows] == list(
        map(counts_by_hand, texts)
    )
    assert [row.base_failed for row in rows[-2:]] == [True, False]
    assert all(
        row.kept != row.base_failed and row.cutoffs == row.fields == "mine"
        for row in rows
    )


def test_certifies_only_strata_with_enough_examples(calibration):
    certified = {row.stratum: row for row in calibration.collect()}
    assert set(certified) == {"plain", "", "markup"}
    assert certified["plain"].bad_kept == 0
    # When good texts look like junk, only thresholds lenient enough to keep them can be certified.
    assert certified["markup"].good_rejected == 0
    assert certified["markup"].bad_kept > 0.9 * certified["markup"].n_bad
    assert all(row.p_value <= 0.05 / 4 for row in certified.values())


def test_guarantee_holds_on_held_out_texts(spark, calibration):
    rng = random.Random(5)
    rows = make_labelled_texts(rng, "plain", 400, 100) + make_labelled_texts(
        rng, None, 400, 100
    )
    rows += make_labelled_texts(rng, "markup", 400, 0, unusual=0.15)
    result_df = apply_rules(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), calibration, "stratum"
    )
    keep_rates = (
        result_df.groupBy("stratum", "label")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert all(rate >= 0.95 if label else rate <= 0.05 for _, label, rate in keep_rates)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Arrow" not in plan


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 59), (3, 200), (10, 10), (4200, 9000)]
    tails = spark.createDataFrame(cases, "k long, n long")
    tails = tails.select(binomial_cdf(F.col("k"), F.col("n"), 0.5)).collect()
    expected = [
        float(Fraction(sum(comb(n, i) for i in range(k + 1)), 2**n)) for k, n in cases
    ]
    assert [tail for (tail,) in tails] == pytest.approx(expected, rel=1e-8, abs=0)


def test_applies_only_base_rule_without_labels(spark):
    empty_calibration_df = calibrate(
        spark.createDataFrame([], EXAMPLES_SCHEMA), Guarantee(0.01, 0.01)
    )
    docs_df = documents(spark, [(1, junk(random.Random(6))), (2, "short")])
    assert [
        row.kept
        for row in apply_rules(docs_df, empty_calibration_df, "doc_id").collect()
    ] == [True, False]
    assert (
        apply_rules(documents(spark, []), empty_calibration_df, "doc_id").collect()
        == []
    )


def test_join_labels_drops_invalid_conflicting_and_unmatched_labels(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "e"), (6, "f")]
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 0),
        (None, 1),
        (6, 7),
        (9, 1),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    joined_df = join_labels(
        with_conflicting_columns(docs_df, "label", "id"), labels_df, "quality"
    )
    assert sorted(joined_df.select("text", "label").collect()) == [("", 0), ("a", 1)]


def test_verdicts_match_cutoffs_applied_to_counts(spark, calibration):
    rng = random.Random(6)
    cutoffs = {row.stratum: row.cutoffs for row in calibration.collect()}
    rows = [
        row
        for stratum in ("plain", "markup", "rare")
        for row in make_labelled_texts(rng, stratum, 20, 20)
    ]
    results = apply_rules(
        spark.createDataFrame(rows, EXAMPLES_SCHEMA), calibration, "stratum"
    ).collect()
    for row in results:
        mean_word_length = row.word_chars / row.n_words
        signals = [
            row.n_symbols / row.n_words,
            row.n_capitals / row.word_chars,
            row.n_exclamations / row.n_words,
            row.n_repeat_words / row.n_words,
            1 - log(row.n_distinct_words) / log(row.n_words),
            (mean_word_length - _USUAL_WORD) / (_LONGEST_WORD - _USUAL_WORD),
            (_USUAL_WORD - mean_word_length) / (_USUAL_WORD - 1),
        ]
        signal_cutoffs = zip(signals, cutoffs.get(row.stratum, []))
        passes = all(
            min(signal, 1) * QUANTIZATION_STEPS <= cutoff
            for signal, cutoff in signal_cutoffs
        )
        assert (row.certified, row.kept) == (
            row.stratum != "rare",
            passes and not row.base_failed,
        )
    assert {row.kept for row in results} == {True, False}
