import random
from collections import defaultdict
from itertools import accumulate, chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketpanel.llm import packing
from marketpanel.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from tests.llm.corpus import with_conflicting_columns


def brute_force_min_bins(sizes, capacity):
    """Return the minimum number of bins by trying every assignment of items to bins."""
    states = {()}
    for size in sizes:
        states = {
            tuple(
                sorted(filter(None, (*bin_loads[:i], load + size, *bin_loads[i + 1 :])))
            )
            for bin_loads in states
            for i, load in enumerate((*bin_loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


def sequences_of(rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.integers(1, 30), max_size=11)
    | st.lists(st.integers(6, 15), max_size=12)
)
def test_small_instances_are_packed_optimally(sizes):
    size_array = np.array(sizes, np.int64)
    bins = pack_sizes(size_array, 30, None)
    assert sorted(chain(*bins)) == sorted(sizes) and all(
        sum(bin_items) <= 30 for bin_items in bins
    )
    assert (
        lower_bound(np.bincount(size_array, minlength=31), 30)
        <= len(bins)
        == brute_force_min_bins(sizes, 30)
    )


def test_search_outperforms_best_fit_and_falls_back_with_zero_budget():
    sizes = np.repeat([51, 27, 26, 23], [60, 60, 60, 120])
    assert len(best_fit_decreasing(sizes, 100)) == 110
    assert len(pack_sizes(sizes, 100, 10_000)) == 90
    assert pack_sizes(sizes, 100, 0) == best_fit_decreasing(sizes, 100)


def test_split_pack_and_assemble_preserve_document_tokens(spark):
    lengths = [0, 1, 14, 15, 16, 31, 32, 5000, 7, 7]
    token_buffers = [
        np.arange(1, length + 1, dtype="<u4").tobytes() for length in lengths
    ] + [None]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_buffers)), "doc_id long, ids binary"
    )
    conflicting_df = with_conflicting_columns(
        encoded_df, "piece", "start", "length", "offset", "number", "share"
    )
    packed_df = packing.pack(
        packing.split_into_pieces(conflicting_df, 16, end_id=0), 16
    )
    rows = packed_df.orderBy("doc_id", "piece").collect()
    sequence_by_id = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences_of(rows, 16)) == len(sequence_by_id) == 321
    reconstructed = defaultdict(bytes)
    for row in rows:
        assert (row.start, row.number, row.share) == (16 * row.piece, "mine", "mine")
        assert row.offset in sequence_by_id[row.sequence_id].offsets
        reconstructed[row.doc_id] += sequence_by_id[row.sequence_id].ids[
            4 * row.offset :
        ][: 4 * row.length]
    assert list(reconstructed.values()) == [
        (buffer or b"") + bytes(4) for buffer in token_buffers
    ]
    assert packing.split_into_pieces(encoded_df.filter("doc_id = 0"), 16).count() == 0


def test_sharded_packing_is_near_optimal_with_duplicate_rows(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.lognormvariate(3.5, 1)) + 1, 256) for _ in range(4000)] + [
        9
    ] * 2000
    pieces_df = spark.createDataFrame(
        [(None, n) for n in lengths], "doc_id long, length long"
    )
    rows = packing.pack(pieces_df, 256, pieces_per_search=1000).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(sequences_of(rows, 256)) - rows[0].gap == -(-sum(lengths) // 256)
    assert rows[0].gap <= 1


def test_bounded_search_reports_optimality_gap_and_unbounded_search_closes_it(spark):
    lengths = np.repeat([51, 27, 26, 23], [60, 60, 60, 120]).tolist()
    pieces_df = spark.createDataFrame(zip(lengths), "length long")
    for max_steps, gap in ((0, 20), (None, 0)):
        rows = packing.pack(pieces_df, 100, steps_per_search=max_steps).collect()
        assert len(sequences_of(rows, 100)) == 90 + gap and {
            row.gap for row in rows
        } == {gap}


def test_handles_invalid_lengths_and_empty_input(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (9,), (8,)], "length int")
    offset_by_length = {
        row.length: row.offset for row in packing.pack(pieces_df, 8).collect()
    }
    assert offset_by_length == {None: None, 0: None, 9: None, 8: 0}
    assert packing.pack(pieces_df.limit(0), 8).collect() == []
