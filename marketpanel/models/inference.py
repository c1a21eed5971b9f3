"""Batch inference for text models, with failures isolated to individual posts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd

# A model returns the positive, negative and neutral probabilities for each text.
TextModel = Callable[[Sequence[str]], Sequence[Sequence[float]]]
ModelLoader = Callable[[], TextModel]

log = logging.getLogger(__name__)


def predict(model: TextModel, texts: Sequence[str]) -> np.ndarray:
    """Return class probabilities for each text, or NaN where inference fails.

    A failing batch is recursively bisected to isolate the offending texts. Memory and I/O errors
    indicate infrastructure problems rather than bad input, so they fail the task for Spark to retry.
    """
    try:
        scores = np.array(model(texts), dtype=float).reshape(len(texts), 3)
    except (MemoryError, OSError):
        raise
    except Exception as exc:
        if len(texts) == 1:
            log.debug("the model failed on a post: %r", exc)
            return np.full((1, 3), np.nan)
        mid = len(texts) // 2
        return np.vstack([predict(model, texts[:mid]), predict(model, texts[mid:])])
    scores[~((scores >= 0) & (scores <= 1)).all(axis=1)] = np.nan
    return scores


def make_batch_scorer(
    load_model: ModelLoader, output_cols: Sequence[str], batch_size: int
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build a `mapInPandas` function that replaces `text_body` with three probability columns."""

    def score_partition(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = None
        for pdf in pdfs:
            if model is None:
                model = load_model()
            texts = pdf.pop("text_body").to_numpy()
            # Batch texts of similar length together to reduce padding in neural models.
            length_order = np.argsort([len(text) for text in texts], kind="stable")
            scores = np.empty((len(texts), 3))
            for start in range(0, len(texts), batch_size):
                batch_indices = length_order[start : start + batch_size]
                scores[batch_indices] = predict(model, texts[batch_indices].tolist())
            yield pdf.assign(**dict(zip(output_cols, scores.T)))

    return score_partition


def softmax(logits: np.ndarray) -> np.ndarray:
    """Compute the row-wise softmax, subtracting each row's maximum to avoid overflow."""
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)
