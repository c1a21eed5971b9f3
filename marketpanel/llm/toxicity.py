"""Toxicity classifier trained with a counterfactual fairness penalty.

The model is a logistic regression on the presence of predictive terms and stems. Weights are
non-negative, so surrounding an insult with long benign text cannot dilute or cancel it.

Labelled data often mentions some groups mostly in abusive texts, so an unconstrained model flags
any mention of them. Counterfactual logit pairing (Garg et al., 2019) mitigates this bias: identity
terms in each labelled sentence are replaced with the other terms in their category, and the
squared logit differences are added to the loss.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    segment_sums,
    take_segments,
)
from marketpanel.llm.frames import text_or_empty
from marketpanel.llm.labels import bounded_sample, deduplicate_examples
from marketpanel.llm.optimize import minimize, sigmoid
from marketpanel.llm.texts import (
    Words,
    limit_arrow_batch_size,
    distinct,
    flatten_list_array,
    hashes,
    to_list_array,
    make_sliced_udf,
    iter_slices,
)
from marketpanel.session import checkpoint_as_table, run_concurrently

# Lowercase identity terms, grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman"),
    ("men", "women"),
    ("boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("straight", "gay", "lesbian", "bisexual", "queer"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "sikhs", "atheists"),
    ("white", "black", "asian", "latino", "arab", "indigenous"),
    ("american", "european", "african", "mexican", "chinese", "indian"),
    ("citizens", "immigrants", "refugees"),
    ("young", "elderly", "disabled", "deaf", "blind"),
)
STEM_LETTERS, STEM_FORMS = 5, 3

_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"
_SLICE_BYTES = 4 * 1024 * 1024
# Feature selection thresholds: the minimum lift in toxic over clean texts, and the minimum
# log-likelihood ratio, which one in ten thousand unrelated terms reaches by chance.
_MIN_LIFT, _MIN_EVIDENCE = 3, 7


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the classifier.

    Every predictive term becomes a feature; exceeding `max_features` raises an error. Weights are
    fitted on the driver until they converge within `tolerance`, using a sample of about
    `sample_entries` entries: one per example plus one per feature in that example.
    `fairness` scales the counterfactual penalty. `ridge` shrinks each weight towards `trust` times
    the feature's log lift, so an insult gets weight even if it always co-occurs with others.
    """

    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    fairness: float = 1.0
    ridge: float = 0.3
    trust: float = 1.2
    max_features: int = 1_000_000
    sample_entries: int = 1_000_000
    tolerance: float = 1e-5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: sorted feature hashes, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability that the full text is toxic, using only `text_col`.

        The row count is preserved, even for empty input, and identical texts get identical scores.
        Null or empty texts get the model's minimum score. An existing `score` column is replaced.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            indices, offsets, _ = _extract_term_features(texts, self.features)
            logits = self.bias + segment_sums(
                self.weights[indices], offsets, np.float64
            )
            return pa.array(sigmoid(logits))

        score_udf = make_sliced_udf(score_batch, "double", _SLICE_BYTES)
        return docs.withColumn(
            "score", score_udf(F.make_valid_utf8(text_or_empty(text_col)))
        )


def train(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the `text` and `label` columns (1 is toxic, 0 is clean).

    Examples are deduplicated, and other labels are ignored. With no examples, every score is 0.5.
    With a single class, no term is predictive and scores are biased towards that class.
    """
    limit_arrow_batch_size(examples.sparkSession)
    examples = checkpoint_as_table(deduplicate_examples(examples))
    features = _select_features(examples, config)

    def featurize(texts: pa.Array) -> pa.Array:
        return to_list_array(*_extract_term_features(texts, features)[:2])

    featurize_udf = make_sliced_udf(featurize, "array<long>", _SLICE_BYTES)

    def collect_sample() -> pa.Table:
        featurized = examples.select(
            "label", "ticket", featurize_udf("text").alias("present")
        )
        cost = F.size("present") + 1
        return bounded_sample(
            checkpoint_as_table(featurized), cost, config.sample_entries
        ).toArrow()

    def collect_swaps() -> pa.Table:
        # Swaps only affect identity term features, so there are few distinct differences.
        pairs = generate_counterfactuals(examples, config.identity_terms)
        before = featurize_udf("sentence")
        after = featurize_udf("swapped")
        removed = F.array_except(before, after)
        added = F.array_except(after, before)
        changes = pairs.select(removed.alias("lost"), added.alias("gained"), "share")
        return (
            changes.groupBy("lost", "gained")
            .agg(F.sum("share").alias("weight"))
            .toArrow()
        )

    return _fit(
        features,
        *run_concurrently(examples.sparkSession, collect_sample, collect_swaps),
        config,
    )


def generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Build sentence pairs by swapping each identity term with the others in its category.

    `sentence` and `swapped` hold space-separated lowercase terms. `share` sums to 1 over the swaps
    of one term in a sentence.
    """
    alternatives = {
        term: [t for t in group if t != term]
        for group in identity_terms
        for term in group
    }
    vocab = F.lit(list(alternatives)).cast("array<string>")
    swap_map = F.map_from_arrays(
        vocab, F.lit(list(alternatives.values())).cast("array<array<string>>")
    )
    sentences = examples.select(
        F.explode(F.split(F.lower("text"), "[.!?\n]")).alias("sentence")
    )
    tokenized = sentences.select(F.split("sentence", _TERM_SEPARATOR).alias("terms"))
    matches = tokenized.select(
        "terms", F.explode(F.array_intersect(vocab, "terms")).alias("term")
    )
    choices = swap_map[F.col("term")]
    pairs = matches.select(
        "*", (1 / F.size(choices)).alias("share"), F.explode(choices).alias("new")
    )

    def swap_term(term: Column) -> Column:
        return F.when(term == F.col("term"), F.col("new")).otherwise(term)

    text_cols = (
        F.array_join(tokens, " ")
        for tokens in ("terms", F.transform("terms", swap_term))
    )
    return pairs.select(*text_cols, "share").toDF("sentence", "swapped", "share")


def _extract_term_features(
    texts: pa.Array, features: np.ndarray | None = None, most: int = STEM_FORMS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened feature indices, per-text offsets into them, and the feature hashes.

    Within a text, each term appears once, and each stem once per distinct longer term that starts
    with it, up to `most` times. `features` defaults to the hashes of all terms and stems in `texts`.
    """
    words = Words(texts)
    word_codes, vocab = words.distinct()
    lowercased = pc.utf8_lower(vocab.cast(pa.string()))
    terms, offsets = flatten_list_array(
        pc.split_pattern_regex(lowercased, _TERM_SEPARATOR)
    )
    term_codes, terms = distinct(terms)
    stems = pc.utf8_slice_codeunits(terms, 0, STEM_LETTERS)
    hashed = np.stack(
        [hashes(terms.cast(pa.binary())), ~hashes(stems.cast(pa.binary()))], axis=1
    )
    is_valid = pc.utf8_length(terms).to_numpy()[:, None] > [0, STEM_LETTERS]
    if features is None:
        features = np.sort(pc.unique(pa.array(hashed[is_valid])).to_numpy())
    lookup = pc.index_in(hashed.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    lookup = np.where(is_valid, lookup.reshape(-1, 2), -1)

    is_match = (lookup.max(axis=1) >= 0)[term_codes]
    matches, offsets = take_segments(
        term_codes[is_match], lengths_to_offsets(is_match)[offsets], word_codes
    )
    text_ids, term_ids = _cap_occurrences(
        1, segment_ids(offsets[words.offsets]), matches
    )
    rows, cols = np.nonzero(lookup[term_ids] >= 0)
    text_ids, indices = _cap_occurrences(
        most, text_ids[rows], lookup[term_ids[rows], cols]
    )
    return indices, np.searchsorted(text_ids, np.arange(len(texts) + 1)), features


def _cap_occurrences(
    limit: int, text_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort (text ID, value) pairs and keep at most `limit` occurrences of each."""
    pairs = np.sort(text_ids << 32 | values)
    pairs = np.delete(pairs, np.flatnonzero(pairs[limit:] == pairs[:-limit]))
    return pairs >> 32, pairs & 0xFFFFFFFF


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch, batch["text"], _SLICE_BYTES):
            indices, offsets, features = _extract_term_features(chunk["text"], most=1)
            labels = chunk["label"].to_numpy().astype(np.int64)[segment_ids(offsets)]
            counts = np.bincount(
                indices + labels * len(features), minlength=2 * len(features)
            )
            columns = [features.view(np.int64), *np.split(counts, 2)]
            yield pa.record_batch(columns, ["feature", "clean", "toxic"])


def _select_features(examples: DataFrame, config: TrainingConfig) -> np.ndarray:
    """Return the feature hashes of all terms predictive of toxicity, plus all identity terms."""
    label_counts = dict(examples.groupBy("label").count().collect())
    counts = examples.mapInArrow(_count_terms, "feature long, clean long, toxic long")
    counts = (
        counts.groupBy("feature")
        .sum("clean", "toxic")
        .toDF("feature", "clean", "toxic")
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    n_clean = label_counts.get(0, 0) + 1
    n_toxic = label_counts.get(1, 0) + 1
    pooled_rate = (clean + toxic) / (n_clean + n_toxic)
    log_likelihood_ratio = sum(
        F.coalesce(count * F.log(count / total / pooled_rate), F.lit(0.0))
        for count, total in ((clean, n_clean), (toxic, n_toxic))
    )
    has_min_lift = toxic / n_toxic >= _MIN_LIFT * (clean + 1) / n_clean
    predictive = counts.filter(has_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE))
    selected = predictive.limit(config.max_features + 1).toArrow()["feature"].to_numpy()
    if len(selected) > config.max_features:
        raise ValueError(
            f"over {config.max_features} terms are telling; raise max_features"
        )
    identity_text = " ".join(term for group in config.identity_terms for term in group)
    return np.union1d(
        selected.view(np.uint64), _extract_term_features(pa.array([identity_text]))[2]
    )


class _SparseBinaryMatrix:
    """A sparse matrix whose stored entries are all 1, built from a column of feature index lists."""

    def __init__(self, indices: pa.ChunkedArray, n_features: int) -> None:
        columns, self.offsets = flatten_list_array(indices.combine_chunks())
        self.columns, self.rows, self.features = (
            columns.to_numpy(),
            segment_ids(self.offsets),
            n_features,
        )

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.columns], self.offsets, np.float64)

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.features).astype(
            np.float64
        )


def _log_lifts(
    matrix: _SparseBinaryMatrix, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute the marginal log lift of each feature, discounted for low support.

    Each toxic text's weight is split evenly among its features as support. Features with support
    below 0.5, or below 1/500 of the total toxic weight, are discounted. This downweights, for
    example, rare benign words in a toxic text with many near-duplicates.
    """
    toxic = sample_weights * labels
    clean = sample_weights * (1 - labels)
    lift = matrix.column_sums(toxic) / (matrix.column_sums(clean) + 1)
    lift *= (clean.sum() + 1) / (toxic.sum() + 1)
    support = matrix.column_sums(toxic / np.maximum(np.diff(matrix.offsets), 1))
    return np.log(np.maximum(lift, 1)) * np.minimum(
        support / max(0.5, toxic.sum() / 500), 1
    )


def _fit(
    features: np.ndarray, sample: pa.Table, swaps: pa.Table, config: TrainingConfig
) -> ToxicityModel:
    """Fit weights parameterized as squares, which keeps them non-negative and the loss smooth."""
    sample = sample.sort_by("ticket")
    labels = sample["label"].to_numpy()
    sample_weights = sample["weight"].to_numpy()
    columns = (sample["present"], swaps["lost"], swaps["gained"])
    matrix, removed, added = (
        _SparseBinaryMatrix(column, len(features)) for column in columns
    )
    penalties = config.fairness * swaps["weight"].to_numpy()
    prior = config.trust * _log_lifts(matrix, labels, sample_weights)
    # Precondition: frequent features take smaller steps, which evens out the curvature.
    freq = (
        matrix.column_sums(sample_weights)
        + removed.column_sums(penalties)
        + added.column_sums(penalties)
    )
    scale = np.append(freq + 1, sample_weights.sum() + 1) ** -0.25

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        sqrt_weights = (params * scale)[:-1]
        bias = params[-1] * scale[-1]
        weights = sqrt_weights**2
        logits = bias + matrix.row_sums(weights)
        logit_diffs = added.row_sums(weights) - removed.row_sums(weights)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        loss += penalties @ logit_diffs**2 + config.ridge * (
            ((weights - prior) ** 2).sum() + bias**2
        )
        errors = sample_weights * (sigmoid(logits) - labels)
        pair_grad = 2 * penalties * logit_diffs
        grad = (
            matrix.column_sums(errors)
            + added.column_sums(pair_grad)
            - removed.column_sums(pair_grad)
        )
        grad += 2 * config.ridge * (weights - prior)
        return loss, scale * np.append(
            2 * sqrt_weights * grad, errors.sum() + 2 * config.ridge * bias
        )

    initial_params = np.append(np.sqrt(prior + 0.01 * (freq > 0)), 0) / scale
    fitted = minimize(objective, initial_params, config.tolerance) * scale
    return ToxicityModel(features, fitted[:-1] ** 2, fitted[-1])
