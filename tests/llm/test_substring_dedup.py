import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm import recompression, substring_dedup
from marketpanel.llm.arrays import mix64, lengths_to_offsets, concat_ranges
from marketpanel.llm.recompression import find_anchor_runs
from marketpanel.llm.substring_dedup import DOCUMENTS_PER_ANCHOR, remove_repeats
from marketpanel.llm.texts import Fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    words_of,
)


def reference_removals(texts, window):
    seen, removals = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        removals.append(sorted(removed_positions))
    return removals


def make_overlapping_texts(rng, count):
    """Generate texts from random words, repeated runs and copied passages of varying length."""
    texts = [random_words(rng, 80)]
    while len(texts) < count:
        words = []
        for _ in range(rng.randint(1, 5)):
            source = rng.choice([*texts, words])
            start = rng.randint(0, len(source))
            words += source[start : start + rng.choice([5, 19, 20, 21, 60, 200])]
            words += random_words(rng, rng.choice([0, 1, 2, 12])) * rng.choice(
                [1, 1, 1, 25]
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=30), min_size=4, max_size=4),
    st.lists(st.integers(0, 5), max_size=90),
    st.sampled_from([1, 8, 20, 50]),
)
def test_identical_windows_share_anchor_regardless_of_context(
    contexts, shared_words, window
):
    texts = [
        contexts[0] + shared_words + contexts[1],
        shared_words,
        contexts[2] + shared_words + contexts[3],
    ]
    words = np.array([word for text in texts for word in text], np.uint64)
    runs = find_anchor_runs(
        mix64(words), lengths_to_offsets(list(map(len, texts))), window
    )
    starts = concat_ranges(runs.start, runs.count)
    anchors = {}
    assert len(starts) == sum(max(len(text) - window + 1, 0) for text in texts)
    for start, anchor in zip(starts, np.repeat(runs.anchor, runs.count)):
        assert (
            anchors.setdefault(tuple(words[start : start + window]), anchor) == anchor
        )


def test_anchor_runs_reduce_shuffle_row_count():
    words = mix64(np.arange(100_000, dtype=np.uint64))
    assert (
        len(find_anchor_runs(words, np.array([0, len(words)]), 20).start)
        < len(words) / 6
    )


@pytest.mark.parametrize(
    ("window", "partitions", "per_anchor"),
    [
        (20, 1, DOCUMENTS_PER_ANCHOR),
        (20, 8, DOCUMENTS_PER_ANCHOR),
        (50, 3, DOCUMENTS_PER_ANCHOR),
        (20, 8, 1),
        (20, 4, 3),
    ],
)
def test_removes_duplicate_windows_and_keeps_first_occurrence(
    spark, window, partitions, per_anchor
):
    rng = random.Random(partitions)
    long_text = " ".join(random_words(rng, 30_000))
    texts = [
        *make_overlapping_texts(rng, 300),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        long_text.replace(" ka ", "\n"),
    ]
    rng.shuffle(texts)
    rows = rng.sample(list(enumerate(texts, start=-5)), len(texts))
    docs_df = documents(spark, rows, partitions)
    deduped_rows = remove_repeats(
        docs_df, window, documents_per_anchor=per_anchor
    ).collect()
    for row, text, expected_removed in zip(
        sorted(deduped_rows), texts, reference_removals(texts, window), strict=True
    ):
        assert [
            i for start, end in row.removed for i in range(start, end)
        ] == expected_removed
        assert (row.n_words, row.n_removed) == (
            len(words_of(text)),
            len(expected_removed),
        )
        assert (
            words_of(row.text)
            == np.delete(np.array(words_of(text), object), expected_removed).tolist()
        )
        assert expected_removed or row.text == text


def test_passage_in_every_document_is_deduplicated_without_skew(spark, monkeypatch):
    rng = random.Random(0)
    original_judge_stretches = substring_dedup._judge_stretches
    max_group_sizes = []

    def spy_judge_stretches(runs_df):
        max_group_sizes.append(
            runs_df.groupBy("anchor").count().groupBy().max("count").first()[0]
        )
        return original_judge_stretches(runs_df)

    monkeypatch.setattr(substring_dedup, "_judge_stretches", spy_judge_stretches)
    passage = " ".join(random_words(rng, 40))
    docs_df = documents(
        spark, [(i, f"before{i} {passage} after{i}") for i in range(600)]
    )
    # Use one document per Arrow batch to prevent map-side deduplication.
    spark.conf.set(conf_key := "spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    try:
        deduped_rows = sorted(
            remove_repeats(docs_df, documents_per_anchor=100).collect()
        )
    finally:
        spark.conf.unset(conf_key)
    assert [row.n_removed for row in deduped_rows] == [0] + [40] * 599
    assert 50 < max_group_sizes[0] < 200


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c"),
        (None, "x\na b c\ny"),
        (1, "a b c"),
        (2, "p q r s"),
        (2, "o p q r"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "id", "twin", "result", "others", "n_words", "a.b"
    )
    deduped_df = remove_repeats(docs_df, 3)
    assert deduped_df.columns == [*docs_df.columns, "n_removed", "removed"]
    deduped_rows = sorted(
        deduped_df.collect(), key=lambda row: (row.doc_id or 9, row.n_removed)
    )
    assert [(row.doc_id, row.n_removed) for row in deduped_rows][:4] == [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 3),
    ]
    assert deduped_rows[-1][:7] == (None, "x\n\ny", "mine", "mine", "mine", "mine", 5)
    assert remove_repeats(documents(spark, [])).collect() == []


def test_anchor_hash_collisions_are_not_treated_as_duplicates(spark, monkeypatch):
    class CollidingFingerprints(Fingerprints):
        def __init__(self, word_hashes, seed=0):
            super().__init__(word_hashes * np.uint64(seed), seed)

    monkeypatch.setattr(recompression, "Fingerprints", CollidingFingerprints)
    monkeypatch.setattr(substring_dedup, "Fingerprints", CollidingFingerprints)
    texts = [f"{word} " * 20 for word in ("ka", "lo", "mi", "ka")]
    deduped_rows = sorted(
        remove_repeats(documents(spark, enumerate(texts), 2)).collect()
    )
    assert [row.n_removed for row in deduped_rows] == [0, 0, 0, 20]
