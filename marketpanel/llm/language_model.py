"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Tokens are ASCII-lowercased words, plus one end-of-text token per text. States emit symbols: one for
end-of-text, one per common word, and one per suffix class for all other words. A word's probability
within its class depends on its count and not on the state. This keeps the matrices small while
still counting every word in the corpus, in a vocabulary table that is joined rather than collected.

Words are identified by 64-bit hashes.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import mix64, segment_ids, run_offsets, segment_sums
from marketpanel.llm.frames import unique_column_name, text_or_empty
from marketpanel.llm.hmm import HmmParams, expected_counts, log10_likelihoods
from marketpanel.llm.texts import (
    Words,
    pack_binary_array,
    limit_arrow_batch_size,
    to_byte_buffer,
    hashes,
    to_list_array,
    make_sliced_udf,
    iter_slices,
    to_struct_array,
    unpack_binary_array,
)
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table, run_concurrently

log = logging.getLogger(__name__)

# Additive smoothing applied to every count. Each class reserves mass for one unknown word.
SMOOTHING = 0.5
# Symbol id layout: suffix classes, then end-of-text, then common words.
CLASSES = END = 4096
BROADCAST_WORDS = 1_000_000

_SYMBOL, _ENDING_BYTES = "<u2", 3
_TEXT_SLICE_BYTES = 4 * 1024 * 1024
_SYMBOL_SLICE_BYTES = 6 * 1024 * 1024
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens long, n_known long, log_counts double, score double, "
    "rare array<struct<word: long, times: long>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters. Training always reads every token.

    Up to `common_words` words seen at least `min_count` times get their own symbols. Baum-Welch
    runs over whole texts; `segment_tokens` only sets the checkpoint interval for its forward and
    backward vectors. Training stops once an iteration improves the log10 likelihood per token by
    less than `tolerance`, or logs a warning after `iterations` passes. Each state's emissions have
    a unigram prior worth `prior_tokens` tokens, which reduces overfitting.
    """

    states: int = 16
    iterations: int = 6
    tolerance: float = 1e-3
    common_words: int = 16_384
    min_count: int = 10
    segment_tokens: int = 32_768
    prior_tokens: float = 1000.0
    seed: int = 0

    def __post_init__(self) -> None:
        if END + self.common_words > np.iinfo(_SYMBOL).max:
            raise ValueError("too many common words for 16-bit symbols")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds the `count` of every `word`, and `mass` is each symbol's
    smoothed count. `texts`, `tokens` and `distinct_tokens` are training corpus statistics.
    `likelihoods` holds the log10 likelihood per symbol at the start of each iteration.
    """

    hmm: HmmParams
    common: np.ndarray
    mass: np.ndarray
    vocabulary: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int
    likelihoods: list[float]
    converged: bool


def train(
    docs: DataFrame, config: TrainingConfig = TrainingConfig(), text_col: str = "text"
) -> LanguageModel:
    """Train on all rows, including duplicates. Null text counts as empty; empty input gives a uniform model."""
    spark = docs.sparkSession
    texts = docs.select(text_or_empty(text_col).alias("text"))
    limit_arrow_batch_size(spark)
    partial_counts = texts.mapInArrow(
        _count_words, "word long, class short, count long"
    )
    word_counts = partial_counts.groupBy("word", "class").agg(
        F.sum("count").alias("count")
    )
    vocabulary = checkpoint_as_table(word_counts)
    frequent = vocabulary.filter(F.col("count") >= config.min_count)
    top_words = frequent.orderBy(F.desc("count"), "word").limit(config.common_words)
    by_class = vocabulary.groupBy("class").agg(F.sum("count"), F.count("*"))
    top_words, by_class, n_texts = run_concurrently(
        spark, top_words.toArrow, by_class.toArrow, docs.count
    )

    common_words, common_class, common_count = (
        column.to_numpy() for column in top_words.sort_by("word")
    )
    classes, class_tokens, class_words = (column.to_numpy() for column in by_class)
    mass = np.concatenate([np.zeros(CLASSES), [n_texts], common_count]) + SMOOTHING
    mass[classes] += class_tokens + SMOOTHING * class_words
    np.subtract.at(mass, common_class, common_count + SMOOTHING)

    def to_symbols(chunk: pa.Array) -> pa.Array:
        tokens = _Tokens(chunk)
        return pack_binary_array(*tokens.sequences(tokens.symbols(common_words)))

    symbols = make_sliced_udf(to_symbols, "binary", _TEXT_SLICE_BYTES)("text").alias(
        "symbols"
    )
    sequences = checkpoint_as_table(texts.select(symbols))
    hmm, *diagnostics = _baum_welch(sequences, mass / mass.sum(), config)
    corpus_stats = (
        n_texts,
        int(class_tokens.sum()) + n_texts,
        int(class_words.sum()) + (n_texts > 0),
    )
    return LanguageModel(
        hmm,
        common_words,
        mass,
        vocabulary.select("word", "count"),
        *corpus_stats,
        *diagnostics,
    )


def score(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Replace the text column with `score`, the exact log10 probability of the full text.

    Also adds `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and `base_score`
    (a smoothed unigram baseline). Counts for at most `broadcast_words` frequent words are
    broadcast. All other words are looked up with a join, which salts keys that are skewed in `docs`.

    Returns one row per input row, regardless of the other columns, and identical texts get the same
    score up to rounding. Null or empty text is scored as a single end-of-text token. Existing
    columns with the same name as an output column are replaced. Empty input produces empty output.
    """
    min_count = _min_broadcast_count(model.vocabulary, broadcast_words)
    frequent = (
        model.vocabulary.filter(F.col("count") >= min_count).toArrow().sort_by("word")
    )
    tables = (
        [column.to_numpy() for column in frequent],
        model.common,
        model.mass,
        tuple(model.hmm),
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)
    n_texts = model.texts
    partial_score_udf = make_sliced_udf(
        lambda chunk: _compute_partial_scores(chunk, n_texts, *broadcast_tables.value),
        _PARTIAL_SCORE_SCHEMA,
        _TEXT_SLICE_BYTES,
    )
    row_id_col, partial_col, correction_col = (
        unique_column_name(docs, name) for name in ("row", "own", "rest")
    )
    scored = docs.withColumn(
        partial_col, partial_score_udf(text_or_empty(text_col))
    ).drop(text_col)
    scored = checkpoint_as_table(
        scored.withColumn(row_id_col, F.monotonically_increasing_id())
    )

    # Rare words were scored as unknown above. Correct the scores for those in the vocabulary.
    rare_words = scored.select(row_id_col, F.inline(F.col(partial_col)["rare"]))
    matched = join_lookup(
        rare_words, model.vocabulary.filter(F.col("count") < min_count), ["word"]
    )
    gain = F.sum(F.col("times") * F.log10(1 + F.col("count") / SMOOTHING)).alias("gain")
    corrections = matched.groupBy(row_id_col).agg(
        F.struct(F.sum("times").alias("known"), gain).alias(correction_col)
    )
    n_matched, gain = (
        F.coalesce(F.col(correction_col)[name], F.lit(0)) for name in ("known", "gain")
    )
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    results = {
        "n_tokens": F.col(partial_col)["n_tokens"],
        "n_known": F.col(partial_col)["n_known"] + n_matched,
        "train_tokens": F.lit(model.tokens).cast("long"),
        "base_score": F.col(partial_col)["log_counts"]
        + gain
        - F.col(partial_col)["n_tokens"] * log_total,
        "score": F.col(partial_col)["score"] + gain,
    }
    return (
        scored.join(corrections, row_id_col, "left")
        .withColumns(results)
        .drop(row_id_col, partial_col, correction_col)
    )


class _Tokens:
    """Dictionary-encoded words, where `codes` index the `hashes` and `classes` of the distinct words."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words(pc.ascii_lower(texts))
        self.codes, distinct_words = words.distinct()
        self.offsets = words.offsets
        self.hashes = hashes(distinct_words).view(np.int64)
        data, byte_offsets = to_byte_buffer(distinct_words)
        suffix = np.zeros(len(distinct_words), np.uint64)
        for i in range(1, _ENDING_BYTES + 1):
            suffix = (
                suffix << np.uint64(8)
                | data[np.maximum(byte_offsets[1:] - i, byte_offsets[:-1])]
            )
        self.classes = (mix64(suffix) % np.uint64(CLASSES)).astype(np.int16)

    def symbols(self, common_words: np.ndarray) -> np.ndarray:
        """Return the symbol id of each distinct word."""
        indices = _find(common_words, self.hashes)
        return np.where(indices < 0, self.classes, END + 1 + indices).astype(_SYMBOL)

    def sequences(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        terminated = np.insert(symbols[self.codes], self.offsets[1:], END)
        return terminated, self.offsets + np.arange(len(self.offsets))

    def totals(self, word_values: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over the words of each text."""
        return segment_sums(word_values[self.codes], self.offsets, dtype)


def _find(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tokens in map(
            _Tokens, iter_slices(batch["text"], batch["text"], _TEXT_SLICE_BYTES)
        ):
            columns = [tokens.hashes, tokens.classes, np.bincount(tokens.codes)]
            yield pa.record_batch(columns, ["word", "class", "count"])


def _baum_welch(
    sequences: DataFrame, unigram: np.ndarray, config: TrainingConfig
) -> tuple[HmmParams, list[float], bool]:
    """Fit the HMM, initialized randomly with strong self-transitions so states learn topics quickly."""
    n_states = config.states
    rng = np.random.default_rng(config.seed)
    transitions = rng.lognormal(size=(n_states, n_states)) / n_states + 10 * np.eye(
        n_states
    )
    counts = HmmParams(
        np.ones(n_states),
        transitions,
        unigram * rng.lognormal(size=(n_states, len(unigram))),
    )
    likelihoods, converged = [], False
    while not converged and len(likelihoods) < config.iterations:
        expected, log_likelihood = _expectation_step(
            sequences, _normalize_counts(counts), config.segment_tokens
        )
        start, transitions, emissions = expected
        counts = HmmParams(
            start + 0.1, transitions + 0.1, emissions + config.prior_tokens * unigram
        )
        likelihoods.append(
            float(log_likelihood / math.log(10) / max(emissions.sum(), 1))
        )
        # Gains grow at first while the states differentiate, so wait until they stop increasing.
        gains = np.diff(likelihoods[1:]).tolist()
        converged = len(gains) > 1 and gains[-1] <= min(gains[-2], config.tolerance)
    if not converged:
        log.warning(
            "the language model has not converged; log10 per symbol: %s", likelihoods
        )
    return _normalize_counts(counts), likelihoods, converged


def _normalize_counts(counts: HmmParams) -> HmmParams:
    return HmmParams(*(param / param.sum(axis=-1, keepdims=True) for param in counts))


def _expectation_step(
    sequences: DataFrame, hmm: HmmParams, segment_tokens: int
) -> tuple[HmmParams, float]:
    """Sum expected counts and log likelihood per partition, then across partitions by matrix column."""
    n_states = len(hmm.start)
    shape = (n_states, 2 + n_states + hmm.emission.shape[1])
    state_cols = [f"s{i}" for i in range(n_states)]
    broadcast_hmm = sequences.sparkSession.sparkContext.broadcast(tuple(hmm))

    def accumulate_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        model = HmmParams(*broadcast_hmm.value)
        for batch in batches:
            for chunk in iter_slices(
                batch["symbols"], batch["symbols"], _SYMBOL_SLICE_BYTES
            ):
                counts, log_likelihood = expected_counts(
                    model, *unpack_binary_array(chunk, _SYMBOL), segment_tokens
                )
                total += np.column_stack([*counts, np.full(n_states, log_likelihood)])
        nonzero_idx = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch(
            [nonzero_idx, *total.astype(np.float32)[:, nonzero_idx]],
            ["column", *state_cols],
        )

    schema = ", ".join(["column long", *(f"{name} float" for name in state_cols)])
    column_idx, *sums = (
        sequences.mapInArrow(accumulate_counts, schema)
        .groupBy("column")
        .sum(*state_cols)
        .toArrow()
    )
    broadcast_hmm.destroy()
    total = np.zeros(shape)
    total[:, column_idx.to_numpy()] = [state_sums.to_numpy() for state_sums in sums]
    return (
        HmmParams(total[:, 0], total[:, 1 : 1 + n_states], total[:, 1 + n_states : -1]),
        total[0, -1],
    )


def _min_broadcast_count(vocabulary: DataFrame, max_words: int) -> int:
    """Return the smallest power of two such that at most `max_words` words have at least that count."""
    histogram = vocabulary.groupBy(F.length(F.bin("count"))).count().collect()
    n_words = 0
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        if (n_words := n_words + bucket_size) > max_words:
            return 2**bit_length
    return 1


def _compute_partial_scores(
    texts: pa.Array,
    n_texts: int,
    frequent: list,
    common_words: np.ndarray,
    mass: np.ndarray,
    hmm: tuple,
) -> pa.StructArray:
    """Score texts, treating words missing from the broadcast tables as unknown and listing them in `rare`."""
    tokens, (words, counts) = _Tokens(texts), frequent
    symbols = tokens.symbols(common_words)
    indices = _find(words, tokens.hashes)
    in_class = symbols < CLASSES
    count = np.where(in_class, 0, mass[symbols] - SMOOTHING)
    count[indices >= 0] = counts[indices[indices >= 0]]
    log_count = np.log10(count + SMOOTHING)
    within_class_score = tokens.totals(
        np.where(in_class, log_count - np.log10(mass)[symbols], 0)
    )

    rare_keys = np.sort(
        (segment_ids(tokens.offsets) << 32 | tokens.codes)[(count == 0)[tokens.codes]]
    )
    runs = run_offsets(rare_keys)
    rare_keys = rare_keys[runs[:-1]]
    occurrences = np.diff(runs)
    rare_words = to_struct_array(
        word=tokens.hashes[rare_keys & 0xFFFFFFFF], times=occurrences
    )
    return to_struct_array(
        n_tokens=np.diff(tokens.offsets) + 1,
        n_known=tokens.totals(count > 0, np.int64) + (n_texts > 0),
        log_counts=tokens.totals(log_count) + math.log10(n_texts + SMOOTHING),
        score=log10_likelihoods(HmmParams(*hmm), *tokens.sequences(symbols))
        + within_class_score,
        rare=to_list_array(
            rare_words, np.searchsorted(rare_keys >> 32, np.arange(len(texts) + 1))
        ),
    )
