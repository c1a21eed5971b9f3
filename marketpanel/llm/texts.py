"""Executor-side Arrow text utilities: size-bounded slicing, byte buffers and word tokenization."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm.arrays import mix64, lengths_to_offsets, run_offsets

# Word delimiters: the space, and the control characters from tab to carriage return.
SPACE = r"\x20\x09-\x0D"
SLICE_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Both the JVM and the Python worker buffer several copies of a batch outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, 2 * SLICE_BYTES)


def iter_slices(
    rows: Rows, texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[Rows]:
    """Yield consecutive slices of rows with about `slice_bytes` of text, never splitting a text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    bounds = run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    for start, end in zip(bounds[:-1], bounds[1:]):
        yield rows.slice(start, end - start)


def make_sliced_udf(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `kernel` to one slice of strings or binaries at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_slices(batch, batch, slice_bytes))

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment of `values` into one element of a binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary_array(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary array. Inverse of `pack_binary_array`."""
    data, offsets = to_byte_buffer(packed)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def distinct(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` into indices and distinct values, in order of first appearance."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def hashes(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary value."""
    digests = map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False))
    return np.fromiter(digests, np.uint64, len(values))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets, treating nulls as empty. Inverse of `to_list_array`."""
    return pc.list_flatten(lists), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class Words:
    """The whitespace-delimited words of an array of texts, in order.

    Word i is `data[starts[i]:ends[i]]`. Text t starts at byte `byte_offsets[t]` and at word
    `offsets[t]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = to_byte_buffer(texts)
        self.inside = is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def distinct(self) -> tuple[np.ndarray, pa.Array]:
        return distinct(
            pack_binary_array(
                self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
            )
        )

    def hashes(self) -> np.ndarray:
        codes, vocabulary = self.distinct()
        return hashes(vocabulary)[codes]


class Fingerprints:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any word range in O(1)."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 0) -> None:
        base = xxhash.xxh3_64_intdigest(b"base", seed) | 1
        powers = np.full(len(word_hashes), base, np.uint64).cumprod()
        self.inverses = np.full(
            len(word_hashes), pow(base, -1, 2**64), np.uint64
        ).cumprod()
        self.sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * powers, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self.sums[ends] - self.sums[starts]) * self.inverses[starts])
