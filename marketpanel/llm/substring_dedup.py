"""Removing passages that repeat an earlier one, anywhere in a corpus.

1. Recompression gives each window an anchor symbol. Neighbouring windows mostly share theirs, and
   form a stretch, so about one row for seven words is shuffled.
2. Among the stretches with one anchor, the earliest is new, and those named like it are repeats.
   That settles unique text and the inside of long repeats.
3. Where stretches share an anchor but differ, as at the ends of repeats, their windows are
   compared one by one.

An anchor that very many documents share is split into parts. Step 2 settles each part, and step 3
decides between the parts' earliest stretches, so splitting never changes the result.

Text counts as equal when two 64-bit hashes of it agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketpanel.llm.arrays import (
    range_mask,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from marketpanel.llm.frames import hash_bucket, unique_column_name
from marketpanel.llm.recompression import find_anchor_runs
from marketpanel.llm.texts import (
    Fingerprints,
    Words,
    pack_binary_array,
    limit_arrow_batch_size,
    distinct,
    flatten_list_array,
    to_list_array,
    iter_slices,
    to_struct_array,
)
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table

WINDOW = 20
DOCUMENTS_PER_ANCHOR = 250_000

# A document is its id and, where ids repeat, a hash of its text. Documents are ordered by both.
_DOCUMENT_KEYS = ["id", "twin"]
_POSITION_SCHEMA = "id long, twin long, start int"
_ANCHOR_RUN_SCHEMA = (
    f"{_POSITION_SCHEMA}, count int, anchor long, name long, state byte"
)
_WINDOW_SCHEMA = f"{_POSITION_SCHEMA}, high long, low long"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
# What a slice of the corpus alone can tell about a stretch.
_FIRST, _DISPUTED, _REPEAT = range(3)
# How often the probe expects to meet an anchor that just fills a part. It overlooks one that would
# fill four parts less than once in 10^18 times.
_SAMPLES_PER_SKEWED_ANCHOR = 25


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    documents_per_anchor: int = DOCUMENTS_PER_ANCHOR,
) -> DataFrame:
    """Cut from each text the words of every `window` that also starts earlier in the corpus.

    Earlier means in a document with a smaller integer id, or further left in the same one.
    Windows are judged on the input. Adds `n_words` (before cutting), `n_removed`, and `removed`,
    the ranges of word numbers that went. White space around a cut stays. A passage in more than
    about `documents_per_anchor` documents is spread over several tasks.

    A null or empty text has no words and is returned as it is, like any text shorter than the
    window; long texts are read whole. Null ids come last. Different texts with one id are ordered
    by their hashes; rows with equal id and text are one document and each gets its result. Other
    columns pass through, and those named like a result are replaced. No rows give no rows.
    """
    if window < 2:
        raise ValueError("a window has at least two words")
    limit_arrow_batch_size(docs.sparkSession)
    texts = _add_document_key(docs, id_col, text_col)
    bare = texts.drop("others")
    found = bare.mapInArrow(
        _make_slice_mapper(_extract_anchor_runs, window), _ANCHOR_RUN_SCHEMA
    )
    crowded = _find_skewed_anchors(bare, window, documents_per_anchor)
    marks = checkpoint_as_table(_judge_stretches(_salt_skewed_anchors(found, crowded)))

    # Both joins take the same columns of the texts, so that they share one shuffle of them.
    disputed = texts.join(marks.filter("size(disputed) > 0"), _DOCUMENT_KEYS)
    windows = disputed.mapInArrow(
        _make_slice_mapper(_fingerprint_unresolved_windows, window), _WINDOW_SCHEMA
    )
    firsts = windows.groupBy("high", "low").agg(
        F.min(F.struct(*_DOCUMENT_KEYS, "start")).alias("first")
    )
    fresh = (
        firsts.select("first.*")
        .groupBy(_DOCUMENT_KEYS)
        .agg(F.collect_list("start").alias("fresh"))
    )
    judged = texts.join(
        marks.join(fresh, _DOCUMENT_KEYS, "left"), _DOCUMENT_KEYS, "left"
    )

    result = unique_column_name(docs, "result")
    fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([texts.schema["others"]]).add(result, fields)
    cut = judged.mapInArrow(
        _make_slice_mapper(partial(_remove_marked_windows, name=result), window), schema
    )
    columns = {
        text_col if name == "text" else name: F.col(result)[name]
        for name in fields.names
    }
    return cut.select("others.*", result).withColumns(columns).drop(result)


def _add_document_key(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The key of each row's document, its `text`, and its `others` columns with the text blank."""
    order = F.coalesce(F.col(id_col).cast("long"), F.lit(2**63 - 1)).alias("id")
    ids_repeat = (
        not docs.select(order).groupBy("id").count().filter("count > 1").isEmpty()
    )
    twin = F.xxhash64(text_col) if ids_repeat else F.lit(0).cast("long")
    others = F.struct("*").withField(text_col, F.lit(""))
    columns = [order, twin, F.col(text_col).cast("string"), others]
    return docs.select(columns).toDF(*_DOCUMENT_KEYS, "text", "others")


def _find_skewed_anchors(
    texts: DataFrame, window: int, documents_per_anchor: int
) -> DataFrame:
    """Each `anchor` that needs several `parts`, as a probe of the documents estimates them."""
    one_in = max(documents_per_anchor // _SAMPLES_PER_SKEWED_ANCHOR, 1)
    probe = texts.filter(hash_bucket(one_in, *_DOCUMENT_KEYS) == 0)
    seen = probe.mapInArrow(
        _make_slice_mapper(_extract_anchors, window), f"{_POSITION_SCHEMA}, anchor long"
    )
    parts = F.ceil(
        F.count_distinct(*_DOCUMENT_KEYS) * one_in / documents_per_anchor
    ).alias("parts")
    return seen.groupBy("anchor").agg(parts).filter("parts > 1")


def _salt_skewed_anchors(found: DataFrame, crowded: DataFrame) -> DataFrame:
    """Give each part of a crowded anchor its own, whose earliest stretch is then in dispute."""
    split = F.col("parts").isNotNull()
    part = hash_bucket(F.col("parts"), "anchor", *_DOCUMENT_KEYS)
    changes = {
        "anchor": F.when(split, F.xxhash64("anchor", part)).otherwise(F.col("anchor")),
        "state": F.greatest("state", F.when(split, _DISPUTED).cast("byte")),
    }
    return (
        join_lookup(found, crowded, ["anchor"], "left")
        .withColumns(changes)
        .drop("parts")
    )


def _judge_stretches(found: DataFrame) -> DataFrame:
    """Each document's `repeated` and `disputed` stretches."""
    in_order = Window.partitionBy("anchor").orderBy(*_DOCUMENT_KEYS, "start")
    group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    copies_first = (F.rank().over(in_order) > 1) & (
        F.col("name") == F.first("name").over(group)
    )
    names_differ = F.min("name").over(group) != F.max("name").over(group)
    judged = found.select(
        *_DOCUMENT_KEYS,
        F.struct("start", "count").alias("stretch"),
        (copies_first | (F.col("state") == _REPEAT)).alias("repeats"),
        (names_differ | (F.max("state").over(group) == _DISPUTED)).alias("differs"),
    )
    stretch = F.col("stretch")
    repeats = F.col("repeats")
    marked = judged.filter("repeats OR differs")
    return marked.groupBy(_DOCUMENT_KEYS).agg(
        F.collect_list(F.when(repeats, stretch)).alias("repeated"),
        F.collect_list(F.when(~repeats, stretch)).alias("disputed"),
    )


def _make_slice_mapper(kernel: Callable[..., pa.RecordBatch], window: int) -> Callable:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs in iter_slices(batch, batch["text"]):
                yield kernel(docs, window)

    return apply


def _word_positions(
    docs: pa.RecordBatch, words: Words, starts: np.ndarray
) -> dict[str, pa.Array]:
    """The document and word number of words that are numbered through a whole slice."""
    doc = np.searchsorted(words.offsets, starts, "right") - 1
    keys = {name: docs[name].take(doc) for name in _DOCUMENT_KEYS}
    return keys | {"start": pa.array(starts - words.offsets[doc], pa.int32())}


def _extract_anchors(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(docs["text"])
    found = find_anchor_runs(words.hashes(), words.offsets, window)
    anchors = {"anchor": found.anchor.view(np.int64)}
    return pa.record_batch(_word_positions(docs, words, found.start) | anchors)


def _extract_anchor_runs(docs: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """The stretches of a slice, each compared with the slice's earliest of the same anchor."""
    ids, twins = (docs[name].to_numpy() for name in _DOCUMENT_KEYS)
    order = np.lexsort((twins, ids))
    docs = docs.take(
        order[np.union1d(run_offsets(ids[order]), run_offsets(twins[order]))[:-1]]
    )
    words = Words(docs["text"])
    start, count, anchor, name = find_anchor_runs(words.hashes(), words.offsets, window)

    codes, _ = distinct(pa.array(anchor))
    earliest = run_offsets(np.maximum.accumulate(codes))[codes]
    later = earliest != np.arange(len(codes))
    differs = name != name[earliest]
    state = np.where(later, _REPEAT, _FIRST).astype(np.int8)
    state[differs] = state[earliest[differs]] = _DISPUTED

    # The later ones are settled. Neighbours travel as one row, under an anchor that nothing shares.
    continues = np.zeros(len(start) + 1, bool)
    adjacent = (start[1:] == start[:-1] + count[:-1]) & (state[1:] == state[:-1])
    continues[1:-1] = later[1:] & later[:-1] & adjacent
    bounds = np.flatnonzero(~continues)
    rows = bounds[:-1]
    places = _word_positions(docs, words, start[rows])
    apart = anchor[rows]
    for part in places.values():
        apart = mix64(apart + part.to_numpy().astype(np.uint64))
    facts = {
        "count": segment_sums(count, bounds, np.int32),
        "anchor": np.where(later[rows], apart, anchor[rows]).view(np.int64),
        "name": np.where(later[rows], 0, name[rows].view(np.int64)),
        "state": state[rows],
    }
    return pa.record_batch(places | facts)


def _window_starts(marked: pa.Array, words: Words) -> np.ndarray:
    """The windows in each document's list of stretches, numbered through the slice."""
    found, offsets = flatten_list_array(marked)
    starts = words.offsets[segment_ids(offsets)] + found.field("start").to_numpy()
    return concat_ranges(starts, found.field("count").to_numpy())


def _fingerprint_unresolved_windows(
    docs: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    words = Words(docs["text"])
    starts = _window_starts(docs["disputed"], words)
    hashed = words.hashes()
    prints = {
        half: Fingerprints(hashed, seed).of(starts, starts + window).view(np.int64)
        for seed, half in enumerate(["high", "low"])
    }
    return pa.record_batch(_word_positions(docs, words, starts) | prints)


def _remove_marked_windows(
    docs: pa.RecordBatch, window: int, name: str
) -> pa.RecordBatch:
    words = Words(docs["text"])
    repeats = np.zeros(len(words), bool)
    for column in ("repeated", "disputed"):
        repeats[_window_starts(docs[column], words)] = True
    fresh, offsets = flatten_list_array(docs["fresh"])
    repeats[words.offsets[segment_ids(offsets)] + fresh.to_numpy()] = False
    starts = np.flatnonzero(repeats)
    gone = range_mask(len(words), starts, starts + window)

    bounds = np.union1d(run_offsets(gone), words.offsets)
    first = bounds[:-1][gone[bounds[:-1]]]
    last = bounds[1:][gone[bounds[:-1]]]
    cuts = np.searchsorted(first, words.offsets)
    kept_from = np.append(0, words.ends[last - 1])
    kept = concat_ranges(
        kept_from, np.append(words.starts[first], len(words.data)) - kept_from
    )
    text = pack_binary_array(
        words.data[kept], np.searchsorted(kept, words.byte_offsets)
    ).view(pa.string())
    before = words.offsets[segment_ids(cuts)]
    result = to_struct_array(
        text=pc.if_else(docs["text"].is_valid(), text, None),
        n_words=np.diff(words.offsets),
        n_removed=segment_sums(last - first, cuts),
        removed=to_list_array(
            to_struct_array(start=first - before, end=last - before), cuts
        ),
    )
    return pa.record_batch({"others": docs["others"], name: result})
