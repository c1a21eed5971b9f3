"""Adapters for local ONNX classifiers and hosted language models."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np

from marketpanel.models.inference import softmax

LABELS = ("positive", "negative", "neutral")

PROMPT = (
    "Rate the market sentiment of the post below, which is given as a JSON string. Answer with one "
    'JSON object that maps "positive", "negative" and "neutral" to probabilities.\n\n'
)


class OnnxClassifier:
    """A transformer sentiment classifier, such as FinBERT, exported to ONNX.

    `model_dir` must be readable on every executor and contain model.onnx, tokenizer.json and a
    config.json with `id2label`. Texts exceeding `max_length` tokens are split into consecutive
    windows, and the window probabilities are averaged, weighted by token count.
    """

    def __init__(self, model_dir: str, max_length: int = 512, threads: int = 1) -> None:
        try:
            import onnxruntime
            from tokenizers import Tokenizer
        except ImportError as exc:
            raise ImportError(
                "install marketpanel[onnx] to run exported models"
            ) from exc

        model_path = Path(model_dir)
        id2label = json.loads((model_path / "config.json").read_text())["id2label"]
        label2id = {
            label.lower(): int(label_id) for label_id, label in id2label.items()
        }
        self._outputs = [label2id[label] for label in LABELS]

        self._tokenizer = Tokenizer.from_file(str(model_path / "tokenizer.json"))
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._window = max_length - self._tokenizer.num_special_tokens_to_add(False)

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = threads
        self._session = onnxruntime.InferenceSession(
            str(model_path / "model.onnx"), options
        )

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        text_ids, token_counts, windows = [], [], []
        for text_id, text in enumerate(texts):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            encoding.truncate(self._window)
            for chunk in (encoding, *encoding.overflowing):
                text_ids.append(text_id)
                token_counts.append(max(len(chunk.ids), 1))
                windows.append(self._tokenizer.post_process(chunk))

        inputs = {
            "input_ids": _pad_sequences([window.ids for window in windows]),
            "attention_mask": _pad_sequences(
                [window.attention_mask for window in windows]
            ),
            "token_type_ids": _pad_sequences([window.type_ids for window in windows]),
        }
        input_feed = {
            spec.name: inputs[spec.name] for spec in self._session.get_inputs()
        }
        logits = self._session.run(None, input_feed)[0][:, self._outputs].astype(float)

        totals = np.zeros((len(texts), len(LABELS)))
        np.add.at(totals, text_ids, softmax(logits) * np.array(token_counts)[:, None])
        return totals / totals.sum(axis=1, keepdims=True)


class HostedModel:
    """A sentiment classifier that prompts a hosted language model once per text.

    The caller-supplied `complete` sends a prompt and returns the response. It manages the client,
    credentials and rate limiting, and should raise `OSError` when the service is unreachable.
    """

    def __init__(self, complete: Callable[[str], str]) -> None:
        self._complete = complete

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        responses = (
            self._complete(PROMPT + json.dumps(text, ensure_ascii=False))
            for text in texts
        )
        return np.array([_parse_probabilities(response) for response in responses])


def _parse_probabilities(response: str) -> list[float]:
    """Parse and normalize probabilities, returning NaN if malformed to avoid retrying the batch."""
    try:
        scores = json.loads(response[response.index("{") : response.rindex("}") + 1])
        weights = [float(scores[label]) for label in LABELS]
        return [weight / sum(map(abs, weights)) for weight in weights]
    except (KeyError, TypeError, ValueError, ZeroDivisionError):
        return [np.nan] * len(LABELS)


def _pad_sequences(sequences: Sequence[Sequence[int]]) -> np.ndarray:
    padded = np.zeros((len(sequences), max(map(len, sequences))), dtype=np.int64)
    for row, sequence in zip(padded, sequences):
        row[: len(sequence)] = sequence
    return padded
