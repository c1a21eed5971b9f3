"""BPE encoding and decoding of text columns, matching the output of the `tokenizers` library.

Token ids are packed into a binary column as little-endian unsigned 32-bit integers, the format
that training jobs memory-map. None of these transformations requires a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketpanel.llm.arrays import take_segments
from marketpanel.llm.frames import text_or_empty, with_struct_fields
from marketpanel.llm.merges import MergeTable
from marketpanel.llm.texts import (
    SPACE,
    pack_binary_array,
    to_byte_buffer,
    distinct,
    is_space,
    make_sliced_udf,
    to_struct_array,
    unpack_binary_array,
)

ID_BYTES = 4

_ID_DTYPE = "<u4"
# Pre-tokenizer pattern that drops whitespace: contractions, letters, single digits, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Letters that are precomposed and have a single lowercase character in every Unicode version.
_LATIN_LETTER = r"[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]"
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_LOWERCASE = {"type": "Lowercase"}
_NORMALIZERS = [{"type": "NFC"}, _COLLAPSE_WHITESPACE, _LOWERCASE]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to $TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add an `ids` column of packed token ids, using the tokenizer file at path `tokenizer`.

    Each word is tokenized by greedy longest match, then all adjacent token pairs are validated in
    one batch. Only words with an invalid pair fall back to BPE merging. Special tokens are
    recognized but not added.

    Returns one row per input row regardless of the other columns, replacing any existing `ids`
    column. Null or empty text produces no ids. No truncation or padding is applied.
    """
    encode_udf = make_sliced_udf(Codec(tokenizer).encode, "binary")
    return docs.withColumn("ids", encode_udf(text_or_empty(text_col)))


def decode(df: DataFrame, tokenizer: str, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` text column, keeping special tokens. Unknown ids and nulls decode to ''."""
    return df.withColumn(
        "decoded", make_sliced_udf(Codec(tokenizer).decode, "string")(ids_col)
    )


def round_trip(docs: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Encode and decode in a single pass to audit how well a tokenizer preserves the text."""
    codec = Codec(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        return to_struct_array(ids=ids, decoded=codec.decode(ids))

    round_trip_udf = make_sliced_udf(encode_and_decode, "ids binary, decoded string")
    return with_struct_fields(docs, round_trip_udf(text_or_empty(text_col)))


def token_count(ids: Column | str) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")


class Codec:
    """A byte-level BPE tokenizer for Arrow arrays, with an optional end-of-word suffix.

    Raises ValueError if the file uses an unsupported model, normalizer, pre-tokenizer or option.
    """

    def __init__(self, path: str) -> None:
        source = Path(path).read_text(encoding="utf-8")
        config = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        _require_supported(config)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.steps = _get_component_steps(config["normalizer"], "normalizers")
        self.keeps_space = _keeps_leading_space(config)
        self.byte_of = {char: byte for byte, char in enumerate(_byte_alphabet())}

        vocab = config["model"]["vocab"]
        suffix = config["model"].get("end_of_word_suffix") or ""
        added_vocab = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_vocab).items()
        }
        vocab_size = max(id_to_token) + 1
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.table = MergeTable(np.array(merges, np.int64).reshape(-1, 3), vocab_size)
        self.inner_symbol = np.array([vocab[char] for char in self.byte_of])
        self.last_symbol = np.array([vocab[char + suffix] for char in self.byte_of])

        self.added = "|".join(
            map(re.escape, sorted(added_vocab, key=len, reverse=True))
        )
        self.added_words = pa.array(
            [_mark_added_token(t) for t in added_vocab], pa.binary()
        )
        self.added_ids = np.array(list(added_vocab.values()), np.int64)
        self.joins_bytes = config["decoder"] is not None
        texts = [
            self._token_text(id_to_token.get(token_id))
            for token_id in range(vocab_size + 1)
        ]
        self.token_texts = pa.array(texts, pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(texts)
        chunk_offsets = _chunk_offsets(data, offsets)
        chunk_codes, chunks = distinct(pack_binary_array(data, chunk_offsets))
        word_lists, list_indices = self._split(chunks)
        word_codes, words = distinct(word_lists.values)
        ids, bounds = take_segments(*self._encode_words(words), word_codes)
        bounds = bounds[word_lists.offsets.to_numpy()]
        ids, bounds = take_segments(
            ids.astype(_ID_DTYPE), bounds, list_indices[chunk_codes]
        )
        return pack_binary_array(ids, bounds[np.searchsorted(chunk_offsets, offsets)])

    def decode(self, packed: pa.Array) -> pa.Array:
        ids, offsets = unpack_binary_array(packed, _ID_DTYPE)
        data, bounds = to_byte_buffer(
            self.token_texts.take(np.minimum(ids, len(self.token_texts) - 1))
        )
        joined = pack_binary_array(data, bounds[offsets]).to_pylist()
        end = None if self.joins_bytes else -1
        return pa.array(
            [text[:end].decode(errors="replace") for text in joined], pa.string()
        )

    def _token_text(self, token: str | None) -> bytes:
        """Return a token's decoded bytes, or the raw token plus a space if there is no decoder."""
        if token is None:
            return b""
        if not self.joins_bytes:
            return f"{token} ".encode()
        return (
            self._bytes(token) if self.byte_of.keys() >= set(token) else token.encode()
        )

    def _bytes(self, chars: str) -> bytes:
        return bytes(map(self.byte_of.__getitem__, chars))

    def _split(self, chunks: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return lists of normalized words and the index of each chunk's list."""
        try:
            strings = chunks.cast(pa.string())
        except pa.ArrowInvalid:
            strings = pa.array(
                [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
            )
        prefix = " ?" if self.keeps_space else f"[{SPACE}]*"
        is_plain = pc.match_substring_regex(
            strings, f"^{prefix}{_LATIN_LETTER}+[[:punct:]]*$"
        )
        if self.added:
            is_plain = pc.and_not(
                is_plain, pc.match_substring_regex(strings, self.added)
            )
        fallback = map(self._split_any, strings.filter(pc.invert(is_plain)).to_pylist())
        lists = [
            self._split_plain(strings.filter(is_plain)),
            pa.array(fallback, pa.list_(pa.binary())),
        ]
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays(lists), np.argsort(order, kind="stable")

    def _split_plain(self, chunks: pa.Array) -> pa.ListArray:
        """Split chunks that consist of one run of letters and optional trailing punctuation."""
        if _LOWERCASE in self.steps:
            chunks = pc.utf8_lower(chunks)
        if not self.keeps_space:
            chunks = pc.ascii_ltrim_whitespace(chunks)
        data, offsets = to_byte_buffer(chunks)
        word_lengths = pc.binary_length(
            pc.ascii_rtrim(chunks, string.punctuation)
        ).to_numpy()
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[offsets[:-1] + word_lengths] = True
        bounds = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets), pack_binary_array(data, bounds)
        )

    def _split_any(self, chunk: str) -> list[bytes]:
        """Split with the library's normalizer and pre-tokenizer, so its Unicode tables apply."""
        words = []
        parts = re.split(f"({self.added})", chunk) if self.added else [chunk]
        for index, part in enumerate(parts):
            if index % 2:
                words.append(_mark_added_token(part))
                continue
            part = self.normalizer.normalize_str(part) if self.steps else part
            words += [
                self._bytes(word)
                for word, _ in self.pre_tokenizer.pre_tokenize_str(part)
            ]
        return words

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        added_indices = pc.index_in(words, self.added_words)
        # Replace each added token with a one-byte placeholder so it maps to a single symbol.
        data, offsets = to_byte_buffer(
            pc.if_else(added_indices.is_valid(), b"?", words)
        )
        symbols = self.inner_symbol[data]
        last = offsets[1:] - 1
        symbols[last] = self.last_symbol[data[last]]
        is_added = added_indices.is_valid().to_numpy(zero_copy_only=False)
        symbols[last[is_added]] = self.added_ids[added_indices.drop_null().to_numpy()]
        return self.table.encode(symbols, offsets)


def _chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets of independently encodable chunks, splitting where whitespace runs start."""
    space_mask = is_space(data)
    starts = np.flatnonzero(space_mask[1:] & ~space_mask[:-1]) + 1
    # Multi-byte whitespace has UTF-8 lead byte C2 or E1-E3. Never split after a character with one.
    lead2 = data.take(starts - 2, mode="clip")
    lead3 = data.take(starts - 3, mode="clip")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[starts[(lead2 != 0xC2) & ((lead3 < 0xE1) | (lead3 > 0xE3))]] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _mark_added_token(token: str) -> bytes:
    """Prefix an added token with a sentinel byte that never occurs in valid UTF-8."""
    return b"\xff" + token.encode()


def _byte_alphabet() -> list[str]:
    """Map each byte to itself if printable and not a space, else to the next char from U+0100."""
    code_points = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != 0x20 else next(code_points))
        for b in range(256)
    ]


def _get_component_steps(component: dict | None, key: str) -> list[dict]:
    return component.get(key, [component]) if component else []


def _keeps_leading_space(config: dict) -> bool:
    """Return True if words keep their leading space, or False if all whitespace is dropped."""
    match _get_component_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": regex},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            regex == _WORD_PATTERN
        ):
            return False
    raise ValueError("the tokenizer's pre-tokenizer is not supported")


def _require_supported(config: dict) -> None:
    model = config["model"]
    normalizers = _get_component_steps(config["normalizer"], "normalizers")
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": model.get("type") == "BPE" and not any(map(model.get, model_options)),
        "normalizer": all(step in _NORMALIZERS for step in normalizers),
        "decoder": config["decoder"] is None
        or config["decoder"]["type"] == "ByteLevel",
        "added token": not any(
            t[name] for t in config["added_tokens"] for name in token_options
        ),
    }
    for component, is_supported in supported.items():
        if not is_supported:
            raise ValueError(f"the tokenizer's {component} is not supported")
