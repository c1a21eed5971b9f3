"""Score document quality with a conditional random field (CRF) that labels each line good or bad.

A line's unary score comes from its own and its neighbours' features, and adjacent labels are
coupled. Forward-backward computes each line's probability of being good, and the document score is
their mean weighted by line length. Only documents are labelled, so line labels are latent: training
backpropagates the document-level log loss through the marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import segment_ids, segment_sums
from marketpanel.llm.chain_crf import Chains, Marginals
from marketpanel.llm.frames import text_or_empty, with_struct_fields
from marketpanel.llm.labels import bounded_sample, deduplicate_examples
from marketpanel.llm.line_features import NUM_FEATURES, line_features, with_neighbours
from marketpanel.llm.optimize import minimize, sigmoid
from marketpanel.llm.texts import (
    pack_binary_array,
    to_list_array,
    make_sliced_udf,
    to_struct_array,
    unpack_binary_array,
)
from marketpanel.session import checkpoint_as_table

_LINE_BYTES = 4 * (NUM_FEATURES + 1)
_MAX_COUPLING = 5.0
# Assumed fraction of incorrect labels, which bounds the loss from any single document.
_LABEL_NOISE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the CRF, which is fitted on the driver using a sample of whole documents
    totalling about `sample_lines` lines. `ridge` is the L2 penalty. Training runs until the loss
    converges within `tolerance`, and raises if it does not converge."""

    sample_lines: int = 60_000
    ridge: float = 0.5
    tolerance: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """CRF weights for line and neighbour features, and the coupling that rewards equal adjacent labels."""

    weights: np.ndarray
    bias: float
    coupling: float

    def score(self, docs_df: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a `score` from 0 to 1, and `line_scores` for the lines that contain a word.

        Reads only the text column, without truncation. Returns one row per input row, and identical
        texts get identical scores. A null or empty text has no lines and scores 0. Existing output
        columns are overwritten. Empty input returns no rows.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            features, lengths, offsets = line_features(texts)
            unary_scores = (with_neighbours(features, offsets) * self.weights).sum(
                axis=1
            ) + self.bias
            p_good = sigmoid(
                Marginals(Chains(offsets), unary_scores, self.coupling).log_odds
            )
            score = segment_sums(
                p_good * _line_weights(lengths, offsets), offsets, np.float64
            )
            return to_struct_array(
                score=np.minimum(score, 1), line_scores=to_list_array(p_good, offsets)
            )

        score_udf = make_sliced_udf(
            score_batch, "score double, line_scores array<double>"
        )
        return with_struct_fields(docs_df, score_udf(text_or_empty(text_col)))


def train(
    examples_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model on rows of `text` and `label` (1 is good, 0 is bad).

    Examples are deduplicated; other labels and texts without words are ignored. If either class is
    missing, all feature weights are zero and every line gets the smoothed fraction of good
    examples, which is 0.5 when there are no examples.
    """
    packed_features = make_sliced_udf(_pack_line_features, "binary")("text").alias(
        "lines"
    )
    features_df = checkpoint_as_table(
        deduplicate_examples(examples_df).select("label", "ticket", packed_features)
    )
    num_lines = F.octet_length("lines") / _LINE_BYTES
    sample = bounded_sample(
        features_df.filter(num_lines > 0), num_lines, config.sample_lines
    ).toArrow()
    num_good = int(sample["label"].to_numpy().sum())
    if num_good in (0, len(sample)):
        prior = np.log((num_good + 1) / (len(sample) - num_good + 1))
        return QualityModel(np.zeros(3 * NUM_FEATURES), prior, 0.0)
    return _fit(sample.sort_by("ticket"), config)


def _pack_line_features(texts: pa.Array) -> pa.Array:
    features, lengths, offsets = line_features(texts)
    matrix = np.column_stack([features, lengths.astype(np.float32)])
    return pack_binary_array(matrix.ravel(), offsets * (NUM_FEATURES + 1))


def _line_weights(lengths: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each line's length as a fraction of its document's total."""
    return lengths / segment_sums(lengths, offsets, np.float64)[segment_ids(offsets)]


def _fit(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    values, offsets = unpack_binary_array(sample["lines"].combine_chunks(), "float32")
    matrix, offsets = values.reshape(-1, NUM_FEATURES + 1), offsets // (
        NUM_FEATURES + 1
    )
    label, sample_weight = sample["label"].to_numpy(), sample["weight"].to_numpy()
    sample_weight = sample_weight / sample_weight.mean()
    features = with_neighbours(matrix[:, :-1], offsets)
    # Clamp the standard deviation so that a near-constant feature does not get a huge weight.
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.1)
    inputs = np.column_stack([(features - mean) / std, np.ones(len(features))])
    chains = Chains(offsets)
    line_weights = _line_weights(matrix[:, -1], offsets)
    doc_idx = segment_ids(offsets)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        tanh_coupling = np.tanh(params[-1] / _MAX_COUPLING)
        marginals = Marginals(
            chains, inputs @ params[:-1], _MAX_COUPLING * tanh_coupling
        )
        p_good = sigmoid(marginals.log_odds)
        score = segment_sums(p_good * line_weights, offsets, np.float64)
        likelihood = _LABEL_NOISE + np.where(label == 1, score, 1 - score)
        grad_score = sample_weight * (1 - 2 * label) / likelihood
        grad_unary, grad_coupling = marginals.gradient(
            grad_score[doc_idx] * line_weights * p_good * (1 - p_good)
        )
        gradient = np.append(
            grad_unary @ inputs, grad_coupling * (1 - tanh_coupling**2)
        )
        loss = config.ridge * params @ params - sample_weight @ np.log(likelihood)
        return loss, gradient + 2 * config.ridge * params

    *weights, bias, coupling = minimize(
        objective, np.zeros(3 * NUM_FEATURES + 2), config.tolerance
    )
    weights = weights / std
    coupling = _MAX_COUPLING * np.tanh(coupling / _MAX_COUPLING)
    return QualityModel(weights, bias - weights @ mean, coupling)
