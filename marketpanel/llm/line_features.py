"""Per-line text features, computed for every line that contains at least one word."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from marketpanel.llm.arrays import mix64, segment_ids, segment_sums
from marketpanel.llm.texts import Fingerprints, Words, distinct

# ASCII character classes. Each yields two features: its frequency per character and per word.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#*$%&|<>",
    "()[]{}/\\=_+@^~",
)
NUM_FEATURES = 2 * len(_CHAR_CLASSES) + 10

_OTHER = len(_CHAR_CLASSES)
_UNCOUNTED = len(_CHAR_CLASSES) + 1


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix, line lengths excluding whitespace, and each text's line offsets.

    The features cover character classes, word counts and lengths, repeated words (consecutive or
    anywhere in the line), duplicate lines within a text, a leading capital and a trailing period.
    """
    words = Words(texts)
    line_starts = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_offsets = np.union1d(line_starts, words.offsets)
    offsets = np.searchsorted(line_offsets, words.offsets)
    n_words = np.diff(line_offsets)

    byte_classes = _build_byte_class_table()[words.data]
    byte_offsets = np.append(words.starts[line_offsets[:-1]], len(byte_classes))
    bin_ids = np.repeat(
        np.arange(len(n_words)) * (_UNCOUNTED + 1), np.diff(byte_offsets)
    )
    bin_ids += byte_classes[byte_offsets[0] :]
    counts = np.bincount(bin_ids, minlength=len(n_words) * (_UNCOUNTED + 1))
    counts = counts.reshape(-1, _UNCOUNTED + 1)
    lengths = np.maximum(counts[:, :_UNCOUNTED].sum(axis=1), 1)

    def word_fraction(word_mask: np.ndarray) -> np.ndarray:
        return segment_sums(word_mask, line_offsets) / n_words

    codes, _ = words.distinct()
    line_word_keys = segment_ids(line_offsets) << 32 | codes
    word_lengths = words.ends - words.starts
    hashes = Fingerprints(mix64(codes.astype(np.uint64))).of(
        line_offsets[:-1], line_offsets[1:]
    )
    line_codes, _ = distinct(pa.array(hashes + segment_ids(offsets).astype(np.uint64)))
    features = [
        *(counts[:, :_OTHER] / lengths[:, None]).T,
        *np.minimum(counts[:, :_OTHER] / n_words[:, None], 1).T,
        np.minimum(np.log(n_words), 5),
        1 / n_words,
        np.minimum(np.log(lengths / n_words), 3),
        word_fraction(word_lengths <= 3),
        word_fraction(word_lengths >= 15),
        word_fraction(np.diff(line_word_keys, prepend=-1) == 0),
        word_fraction(np.diff(np.sort(line_word_keys), prepend=-1) == 0),
        np.bincount(line_codes)[line_codes] > 1,
        byte_classes[words.starts[line_offsets[:-1]]] == 0,
        words.data[words.ends[line_offsets[1:] - 1] - 1] == ord("."),
    ]
    return np.stack(features, axis=1).astype(np.float32), lengths, offsets


def with_neighbours(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features, reusing a line's own at text boundaries."""
    line = np.arange(len(features))
    text = segment_ids(offsets)
    before = np.maximum(line - 1, offsets[text])
    after = np.minimum(line + 1, offsets[text + 1] - 1)
    return np.hstack([features, features[before], features[after]], dtype=np.float64)


def _build_byte_class_table() -> np.ndarray:
    table = np.full(256, _OTHER, np.uint8)
    # Whitespace and UTF-8 continuation bytes do not count as word characters.
    table[0x80:0xC0] = table[list(string.whitespace.encode())] = _UNCOUNTED
    for class_id, characters in enumerate(_CHAR_CLASSES):
        table[list(characters.encode())] = class_id
    return table
