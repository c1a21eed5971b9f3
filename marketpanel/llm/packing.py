"""Pack tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import logging
import math
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import lengths_to_offsets, segment_ids
from marketpanel.llm.bin_completion import lower_bound, pack_sizes
from marketpanel.llm.bpe import ID_BYTES, token_count
from marketpanel.llm.frames import hash_bucket, unique_column_name
from marketpanel.session import checkpoint_as_table

log = logging.getLogger(__name__)

PIECES_PER_SEARCH = 40_000
STEPS_PER_SEARCH = 200_000


def split_into_pieces(
    encoded_df: DataFrame, capacity: int, end_id: int | None = None
) -> DataFrame:
    """Append `end_id` to each row's packed `ids` and split the rows that exceed `capacity`.

    Returns one row per piece with its `ids`, its index `piece`, and its `start` and `length` in
    tokens. Null ids are treated as empty; a row with neither ids nor `end_id` produces no pieces.
    Other columns are copied to each piece, and existing output columns are overwritten.
    """
    end_bytes = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    terminated_df = encoded_df.withColumn(
        "ids", F.concat(F.coalesce("ids", F.lit(b"")), F.lit(end_bytes))
    )
    num_pieces = F.ceil(token_count("ids") / capacity).cast("int")
    piece_indices = F.slice(F.sequence(F.lit(0), num_pieces), 1, num_pieces)
    start = F.col("piece").cast("long") * capacity
    ids = F.substring(
        "ids", (start * ID_BYTES + 1).cast("int"), F.lit(capacity * ID_BYTES)
    )
    exploded_df = terminated_df.withColumn("piece", F.explode(piece_indices))
    length = F.least(token_count("ids") - start, F.lit(capacity))
    return exploded_df.withColumns({"start": start, "length": length, "ids": ids})


def pack(
    pieces_df: DataFrame,
    capacity: int,
    length_col: str = "length",
    pieces_per_search: int = PIECES_PER_SEARCH,
    steps_per_search: int | None = STEPS_PER_SEARCH,
) -> DataFrame:
    """Assign each row a `sequence_id` and a contiguous `offset` in a sequence of `capacity` tokens.

    Rows are hashed into buckets of about `pieces_per_search`, so each bucket follows the overall
    length distribution. Each bucket is packed by bin completion, which is never worse than
    best-fit decreasing. Partially filled sequences are then repacked across buckets until the
    sequence count stops decreasing. A bucket is held in memory with all its columns, so reduce
    `pieces_per_search` for wide rows.

    `gap` is the same in every row: the number of sequences above a global lower bound, so 0 proves
    the packing optimal. `steps_per_search` limits the search effort, not the row count. With None,
    each search runs until its bucket is proven optimal, which can take exponential time.

    Duplicate rows are placed separately, and rows of equal length are interchangeable. A row whose
    length is null or outside 1 to `capacity` gets a null `sequence_id` and `offset`. Other columns
    pass through, and existing output columns are overwritten. Empty input returns no rows.
    """
    pieces_df = pieces_df.drop("sequence_id", "offset", "gap")
    row_id_col, bucket_col, full_col = (
        unique_column_name(pieces_df, name) for name in ("number", "share", "full")
    )
    indexed_df = checkpoint_as_table(
        pieces_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    length = F.col(length_col).cast("long")
    size_counts = dict(
        indexed_df.groupBy(F.when(length.between(1, capacity), length))
        .count()
        .collect()
    )
    min_sequences = lower_bound(
        np.array([size_counts.get(size, 0) for size in range(capacity + 1)]), capacity
    )

    def pack_bucket(table: pa.Table) -> pa.Table:
        lengths = table[length_col].cast(pa.int64()).fill_null(0).to_numpy()
        placement = _place(
            lengths, table[row_id_col].to_numpy(), capacity, steps_per_search
        )
        table = table.drop_columns(bucket_col)
        if (
            0
            < len(table["sequence_id"].drop_null().unique())
            <= len(placement[0].unique())
        ):
            return table
        return pa.table(
            [*table.columns[: -len(placement)], *placement], table.column_names
        )

    def pack_in_buckets(df: DataFrame, num_rows: int, key_col: str) -> DataFrame:
        num_buckets = max(math.ceil(num_rows / pieces_per_search), 1)
        bucketed_df = df.withColumn(
            bucket_col, hash_bucket(num_buckets, key_col, F.lit(num_rows))
        )
        # The rows are small but CPU-intensive, so partitions must not be coalesced by size.
        groups = bucketed_df.repartition(num_buckets, bucket_col).groupBy(bucket_col)
        return checkpoint_as_table(groups.applyInArrow(pack_bucket, df.schema))

    null_long = F.lit(None).cast("long")
    unplaced_df = indexed_df.withColumns(
        {"sequence_id": null_long, "offset": null_long, full_col: F.lit(False)}
    )
    placed_df = pack_in_buckets(unplaced_df, sum(size_counts.values()), row_id_col)
    finalized_dfs = []
    is_first_piece = F.col("offset") == 0
    num_sequences = math.inf
    num_finalized = 0
    while True:
        count_exprs = map(
            F.count_if,
            (is_first_piece, is_first_piece & F.col(full_col), ~F.col(full_col)),
        )
        num_used, num_full, num_remaining_rows = placed_df.agg(*count_exprs).first()
        prev_num_sequences = num_sequences
        num_sequences = num_finalized + num_used
        if num_sequences in (min_sequences, prev_num_sequences):
            break
        finalized_dfs.append(placed_df.filter(F.col(full_col)))
        num_finalized += num_full
        placed_df = pack_in_buckets(
            placed_df.filter(~F.col(full_col)), num_remaining_rows, "sequence_id"
        )
    if num_sequences > min_sequences:
        log.warning(
            "packed into %d sequences, against a lower bound of %d",
            num_sequences,
            min_sequences,
        )
    result_df = reduce(DataFrame.union, finalized_dfs, placed_df).drop(
        row_id_col, full_col
    )
    return result_df.withColumn(
        "gap", F.lit(num_sequences - min_sequences).cast("long")
    )


def assemble_sequences(placed_df: DataFrame) -> DataFrame:
    """Return one row per training sequence: `sequence_id`, packed `ids` and piece `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    grouped_df = (
        placed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id").agg(parts)
    )
    return grouped_df.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _place(
    lengths: np.ndarray, row_ids: np.ndarray, capacity: int, max_steps: int | None
) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Return each row's sequence id (the sequence's first row id), offset and sequence-full flag."""
    is_invalid = (lengths < 1) | (lengths > capacity)
    bins = pack_sizes(lengths[~is_invalid], capacity, max_steps)
    slot_sizes = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_offsets = lengths_to_offsets(np.fromiter(map(len, bins), np.int64))
    first_slot = bin_offsets[segment_ids(bin_offsets)]
    length_order = np.lexsort((row_ids, lengths))
    row_idx = np.empty_like(slot_sizes)
    row_idx[np.argsort(slot_sizes, kind="stable")] = length_order[
        ~is_invalid[length_order]
    ]
    sequence_ids = np.zeros_like(lengths)
    offsets = np.zeros_like(lengths)
    starts = lengths_to_offsets(slot_sizes)
    sequence_ids[row_idx], offsets[row_idx] = (
        row_ids[row_idx[first_slot]],
        starts[:-1] - starts[first_slot],
    )
    is_full = is_invalid.copy()
    is_full[row_idx] = (np.diff(starts[bin_offsets]) == capacity)[
        segment_ids(bin_offsets)
    ]
    return (
        pa.array(sequence_ids, mask=is_invalid),
        pa.array(offsets, mask=is_invalid),
        pa.array(is_full),
    )
