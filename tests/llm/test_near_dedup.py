import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketpanel.llm import near_dedup
from marketpanel.llm.minhash import CHUNK_SYMBOLS, SimilarityConfig, sketch
from marketpanel.llm.near_dedup import (
    drop_near_duplicates,
    build_index_keys,
    find_near_duplicates,
)
from tests.helpers import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    random_words,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)


def reference_shingles(text, size):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def make_near_duplicates(rng):
    """Generate clusters of randomly edited texts, so many pairs lie on each side of the threshold."""
    texts = []
    for size in (2, 2, 3, 5, 40, 120):
        cluster = [random_words(rng, rng.randint(60, 150))]
        while len(cluster) < size:
            words = list(rng.choice(cluster))
            for position in rng.sample(range(len(words)), rng.randint(0, 4)):
                words[position] = f"new{rng.random()}"
            cluster.append(words)
        texts += map(" ".join, cluster)
    return texts


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilarityConfig(3, 85), 15_000), (SimilarityConfig(), 10**6)],
)
def test_components_match_brute_force(spark, similarity, block_shingles):
    rng = random.Random(2)
    long_text = " ".join(random_words(rng, 20_000))
    shingle_size = similarity.shingle_words
    threshold_pair = [
        " ".join(map(str, range(n + shingle_size - 1)))
        for n in (100, similarity.percent)
    ]
    texts = [
        *make_near_duplicates(rng),
        *EDGE_CASE_TEXTS * 2,
        "TWO words",
        "É",
        "é",
        long_text,
        long_text[99:],
        *threshold_pair,
    ]
    rng.shuffle(texts)
    shingle_sets = [reference_shingles(text, shingle_size) for text in texts]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= similarity.percent * (len(a) + len(b) - overlap)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    docs_df = documents(spark, enumerate(texts))
    actual = find_near_duplicates(
        docs_df, similarity, block_shingles=block_shingles
    ).collect()
    assert sorted(actual) == [
        (i, len(shingle_sets[i]), root, i == root) for i, root in roots.items()
    ]


def test_signatures_within_hamming_threshold_share_an_index_key(spark):
    rng, num_chunks = np.random.default_rng(3), 5
    symbols = np.zeros((201, num_chunks, 8), np.uint8)
    symbols[:, :, :CHUNK_SYMBOLS] = rng.integers(0, 256, (num_chunks, CHUNK_SYMBOLS))
    # Worst case: two mismatches in all chunks but one. The last signature has two in every chunk.
    for row in range(1, 201):
        for chunk in range(num_chunks):
            mismatches = 1 if chunk == row % num_chunks and row < 200 else 2
            symbols[
                row, chunk, rng.choice(CHUNK_SYMBOLS, mismatches, replace=False)
            ] ^= 0x81
    rows = list(enumerate(symbols.view("<i8").reshape(201, num_chunks).tolist()))
    keys = build_index_keys(
        spark.createDataFrame(rows, "id long, chunks array<long>")
    ).collect()
    original_keys = {key for row, key in keys if row == 0}
    assert {row for row, key in keys if key in original_keys} == set(range(200))


def test_signature_distances_follow_binomial_distribution():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n))
        for pair in range(2000)
        for n in (100, 80)
    ]
    chunks = np.stack(sketch(pa.array(texts), 1, 20).field("chunks").to_numpy(False))
    distances = (chunks.view(np.uint8)[::2] != chunks.view(np.uint8)[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(120 * 0.2, rel=0.03)
    assert distances.var() == pytest.approx(120 * 0.2 * 0.8, rel=0.15)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (3, "b"),
        (None, "a"),
        (4, None),
        (5, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "id", "key", "fate", "kept", "chunks"
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [
        (*row, *["mine"] * 5) for row in [(None, "a"), (1, "a"), (4, None), (5, None)]
    ]
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id or 0) == expected


@pytest.mark.parametrize("without_id", [1, 2])
def test_scans_texts_twice_only_when_ids_are_duplicated(spark, without_id):
    rows = [(1, "a"), (2, "A"), (3, "b"), *[(None, "a")] * without_id]
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert ("Union" in explain_plan(deduped_df)) == (without_id > 1)
    assert sorted(deduped_df.collect(), key=lambda row: row.doc_id or 0) == [
        rows[3],
        rows[0],
        rows[2],
    ]


def test_avoids_all_pairs_comparison_for_templated_pages(spark, monkeypatch):
    original_narrow = near_dedup._narrow
    pair_counts = []

    def spy_narrow(tiles_df, *args):
        tile_sizes = tiles_df.groupBy("pivot", "low", "high").count().collect()
        pair_counts.append(sum(row["count"] ** 2 / 2 for row in tile_sizes))
        return original_narrow(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_narrow", spy_narrow)
    template = " ".join(f"t{i}" for i in range(84))
    texts = [
        f"{template} {' '.join(f'{page}-{n}' for n in range(18))}"
        for page in range(3000)
    ]
    texts += [f"{text} more" for text in texts[:30]]
    actual = find_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(3, 85)
    ).collect()
    assert [row.component_id for row in sorted(actual)] == [*range(3000), *range(30)]
    assert pair_counts[0] < 0.01 * 3000**2 / 2
