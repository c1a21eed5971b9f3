"""Test spelling normalization. All words, including the misspellings, are synthetic test data."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from marketpanel.llm import spelling
from tests.helpers import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
)


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", ascii_lower(text))


def one_edit_apart(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    prefix_len = len(commonprefix([a, b]))
    return a[prefix_len + (len(a) >= len(b)) :] == b[prefix_len + (len(b) >= len(a)) :]


def reference_variants(
    words, min_length=6, min_count=5, ratio=5, find_neighbours=None
) -> list[tuple]:
    """Group spelling variants using `find_neighbours` if given, or else by comparing all pairs."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= min_length and n >= min_count
    }
    neighbours = {
        w: (
            find_neighbours(w, counts)
            if find_neighbours
            else [v for v in counts if one_edit_apart(w, v)]
        )
        for w in counts
    }
    top_neighbour = {
        w: min(candidates, key=lambda v: (-counts[v], v))
        for w, candidates in neighbours.items()
        if candidates
    }
    parents = {w: v for w, v in top_neighbour.items() if counts[v] >= ratio * counts[w]}

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            counts[w],
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w in counts
    )


def run_group_variants(spark, texts, **settings):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "word", "n", "id"
    )
    return values(spelling.group_variants(spelling.explode_words(docs_df), **settings))


@pytest.mark.parametrize("spelled_out", [4, 64])
def test_dense_vocabulary_matches_all_pairs_reference(spark, spelled_out):
    rng = random.Random(spelled_out)
    words = ["".join(rng.choices("aaabÉé", k=rng.randint(1, 7))) for _ in range(4000)]
    texts = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    settings = {"min_length": 1, "min_count": 1, "ratio": 2}
    expected = reference_variants(words, **settings)
    assert any(parent not in (None, root) for _, parent, root, *_ in expected)
    assert (
        run_group_variants(spark, texts, spelled_out=spelled_out, **settings)
        == expected
    )


def test_handles_transitive_variants_ties_and_doubled_letters(spark):
    counts = {"Letter": 625, "better": 625, "setter": 125, "settler": 25, "setler": 5}
    counts |= {"settlerr": 5, "letters": 4, "otter": 9}
    texts = [f"{word}, " * count for word, count in counts.items()]
    assert run_group_variants(spark, texts) == [
        ("better", None, "better", 625, 2, None),
        ("letter", None, "letter", 625, 2, None),
        ("setler", "setter", "better", 5, 2, 125),
        ("setter", "better", "better", 125, 4, 625),
        ("settler", "setter", "better", 25, 3, 125),
        ("settlerr", "settler", "better", 5, 1, 25),
    ]


def test_handles_edge_case_texts_and_very_long_words(spark):
    long_word = "ab" * 50_000
    texts = [
        *EDGE_CASE_TEXTS,
        "z" * 4999,
        long_word[1:],
        long_word[:777] + "x" + long_word[778:],
    ] * 5 + [long_word] * 25
    expected = reference_variants(
        word for text in texts for word in extract_words(text)
    )
    assert sum(parent == long_word for _, parent, *_ in expected) == 2
    assert run_group_variants(spark, texts) == expected


def test_empty_input_returns_no_rows_and_invalid_ratio_raises(spark):
    assert run_group_variants(spark, []) == run_group_variants(spark, [None, ""]) == []
    with pytest.raises(ValueError):
        run_group_variants(spark, [], ratio=1)


def test_normalize_replaces_variants_and_preserves_other_text(spark):
    roots = {"markt": "market", "mrkt": "market", "market": "market", "élte": "élite"}
    expected_by_text = {
        "Markt, MRKT\n😀 mArkt_9 market markts": (
            "Market, MARKET\n😀 market_9 market markts",
            3,
        ),
        " élte Élte\t": (" élite Élte\t", 1),
        "mrkt": ("market", 1),
        "a markt " * 100_000: ("a market " * 100_000, 100_000),
        **{text: (text, 0) for text in EDGE_CASE_TEXTS},
    }
    conflicting_columns = (
        "row",
        "word",
        "root",
        "digest",
        "edits",
        "_salt",
        "n_respelled",
    )
    docs_df = with_conflicting_columns(
        documents(spark, list(enumerate(expected_by_text)) * 2), *conflicting_columns
    )
    groups_df = spark.createDataFrame(list(roots.items()), "word string, root string")
    normalized_df = spelling.normalize(docs_df, groups_df)
    assert normalized_df.columns == docs_df.columns
    rows = sorted(normalized_df.collect())
    assert [(row.text, row.n_respelled) for row in rows[::2]] == list(
        expected_by_text.values()
    )
    assert rows[::2] == rows[1::2] and {row[2:-1] for row in rows} == {("mine",) * 6}
    assert spelling.normalize(docs_df.limit(0), groups_df).collect() == []
    assert (
        spelling.normalize(docs_df, groups_df.limit(0))
        .filter("n_respelled > 0")
        .isEmpty()
    )
