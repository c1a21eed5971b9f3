"""Shingle sets, 8-bit MinHash signatures, and pairwise document comparison within a tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from marketpanel.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    take_segments,
    union_sets,
)
from marketpanel.llm.texts import (
    Fingerprints,
    Words,
    distinct,
    flatten_list_array,
    to_list_array,
    to_struct_array,
)

# Number of 8-bit symbols packed into the low bytes of each integer chunk of a signature.
CHUNK_SYMBOLS = 6
SKETCH_SCHEMA = "n_shingles long, set_key binary, chunks array<long>"
# Rows on the same side of a tile are compared only if their side has this value.
BOTH_SIDES = 0


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose word shingles have at least `percent` Jaccard similarity.

    `miss` bounds the false negative rate: the probability that a pair exactly at the threshold has
    signatures too far apart to be compared. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-4

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 75 <= self.percent <= 100
            and 1e-6 <= self.miss < 1
        ):
            raise ValueError(
                "shingles need a word, 75 to 100 percent and a miss from 1e-6 to 1"
            )

    def chunks(self) -> int:
        """Return the smallest chunk count m with P(at least 2m symbols differ) <= `miss`."""
        mismatch_prob = 1 - self.percent / 100
        return next(
            chunks
            for chunks in count(1)
            if 1 - _binomial_cdf(2 * chunks - 1, chunks * CHUNK_SYMBOLS, mismatch_prob)
            <= self.miss
        )


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each ASCII-lowercased text's sorted, distinct 64-bit shingle hashes, with offsets."""
    words = Words(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    offsets = lengths_to_offsets(counts)
    shingles = Fingerprints(words.hashes()).of(
        starts, starts + np.repeat(widths, counts)
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    unique_idx = np.flatnonzero(is_first[:-1])
    return shingles[unique_idx], np.searchsorted(unique_idx, offsets)


def sketch(texts: pa.Array, shingle_words: int, chunks: int) -> pa.StructArray:
    """Compute each text's distinct shingle count, 128-bit set hash and MinHash signature."""
    shingles, offsets = shingle_sets(texts, shingle_words)
    non_empty = np.flatnonzero(np.diff(offsets))
    hashes32 = shingles.astype(np.uint32)
    seeds = mix64(np.arange(chunks * CHUNK_SYMBOLS, dtype=np.uint64))
    multipliers = seeds.astype(np.uint32) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(hashes32 * mult, offsets[non_empty]) for mult in multipliers
    ]
    symbols = np.zeros((len(texts), chunks, 8), np.uint8)
    lowest_bytes = mix64(np.stack(min_hashes, axis=1) + seeds).astype(np.uint8)
    symbols[non_empty, :, :CHUNK_SYMBOLS] = lowest_bytes.reshape(
        -1, chunks, CHUNK_SYMBOLS
    )
    keys = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
    return to_struct_array(
        n_shingles=np.diff(offsets),
        set_key=pa.array(keys, pa.binary()),
        chunks=to_list_array(
            symbols.view("<i8").ravel(), chunks * np.arange(len(texts) + 1)
        ),
    )


class Tile:
    """A size-bounded batch of rows to compare, with `side`, `component`, `n_shingles`, `chunks`."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig) -> None:
        self.rows, self.similarity = rows, similarity
        self.sides = rows["side"].to_numpy()
        self.sizes = rows["n_shingles"].to_numpy()
        chunks = (
            flatten_list_array(rows["chunks"].combine_chunks())[0]
            .to_numpy()
            .reshape(len(rows), -1)
        )
        self.symbols = chunks.view(np.uint8)
        self.max_distance = 2 * chunks.shape[1] - 1
        self.components, self.node = np.unique(
            rows["component"].to_numpy(), return_inverse=True
        )
        self.roots = np.arange(len(self.components))

    def candidates(self, row: int) -> np.ndarray:
        """Return later rows in other components that pass the size and Hamming distance filters."""
        later_rows = slice(row + 1, None)
        size = self.sizes[row]
        sizes = self.sizes[later_rows]
        side = self.sides[row]
        mask = self.roots[self.node[later_rows]] != self.roots[self.node[row]]
        mask &= (self.sides[later_rows] != side) | (side == BOTH_SIDES)
        mask &= 100 * np.minimum(sizes, size) >= self.similarity.percent * np.maximum(
            sizes, size
        )
        indices = np.flatnonzero(mask) + row + 1
        distances = (self.symbols[indices] != self.symbols[row]).sum(
            axis=1, dtype=np.uint16
        )
        return indices[distances <= self.max_distance]

    def rows_with_candidates(self) -> pa.Table:
        has_candidate = np.zeros(len(self.rows), bool)
        for row in range(len(self.rows) - 1):
            if len(candidates := self.candidates(row)):
                has_candidate[row] = has_candidate[candidates] = True
        return self.rows.filter(has_candidate)

    def link(self) -> None:
        """Merge the components of candidate pairs whose `text` passes an exact Jaccard check."""
        texts = self.rows["text"].combine_chunks()
        shingles, offsets = shingle_sets(texts, self.similarity.shingle_words)
        codes, unique_shingles = distinct(pa.array(shingles))
        in_row = np.zeros(len(unique_shingles), bool)
        for row in range(len(self.rows) - 1):
            if len(candidates := self.candidates(row)):
                row_codes = codes[offsets[row] : offsets[row + 1]]
                candidate_codes, candidate_offsets = take_segments(
                    codes, offsets, candidates
                )
                in_row[row_codes] = True
                overlap = segment_sums(in_row[candidate_codes], candidate_offsets)
                in_row[row_codes] = False
                union = len(row_codes) + np.diff(candidate_offsets) - overlap
                matches = self.node[
                    candidates[100 * overlap >= self.similarity.percent * union]
                ]
                union_sets(self.roots, matches, np.full(len(matches), self.node[row]))


def _binomial_cdf(successes: int, trials: int, prob: float) -> float:
    outcomes = range(successes + 1)
    return sum(
        math.comb(trials, k) * prob**k * (1 - prob) ** (trials - k) for k in outcomes
    )
