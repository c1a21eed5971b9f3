"""A lexicon-based baseline sentiment model."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

import numpy as np

from marketpanel.models.inference import softmax

_TOKEN = re.compile(r"[^\W_]+")


class WordListModel:
    """Score texts with a softmax over positive valence, negative valence and a neutral constant.

    Like a neural model with a fixed context window, it rejects texts with no tokens or too many.
    """

    def __init__(self, valences: Mapping[str, float], max_tokens: int = 512) -> None:
        self.valences = valences
        self.max_tokens = max_tokens

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        return softmax(np.array([self._logits(text) for text in texts]))

    def _logits(self, text: str) -> tuple[float, float, float]:
        tokens = _TOKEN.findall(text.lower())
        if not 0 < len(tokens) <= self.max_tokens:
            raise ValueError(f"cannot score a text of {len(tokens)} tokens")
        scores = [self.valences[token] for token in tokens if token in self.valences]
        return sum(v for v in scores if v > 0), -sum(v for v in scores if v < 0), 1.0
