"""A minimal ONNX test classifier whose logits are the token counts of 'bad' and 'good'.

The graph is encoded directly as protobuf fields, so the tests do not need an ONNX exporter.
"""

import json
from pathlib import Path

import numpy as np

VOCABULARY = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "[SEP]": 3, "good": 4, "bad": 5}
FLOAT, INT64 = 1, 7


def export_tiny_model(model_dir: Path) -> None:
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    tokenizer = Tokenizer(models.WordLevel(VOCABULARY, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 3), ("[CLS]", 2))
    tokenizer.enable_truncation(16)
    tokenizer.save(str(model_dir / "tokenizer.json"))

    labels = {"0": "Neutral", "1": "Negative", "2": "Positive"}
    (model_dir / "config.json").write_text(json.dumps({"id2label": labels}))

    weights = np.zeros((len(VOCABULARY), 3), np.float32)
    weights[VOCABULARY["bad"], 1] = weights[VOCABULARY["good"], 2] = 1
    keepdims_attr = encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = encode_message(
        (1, encode_message((1, "votes"), (1, "input_ids"), (2, "cast"), (4, "Gather"))),
        (
            1,
            encode_message(
                (1, "cast"),
                (1, "axes"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "tiny"),
        (5, encode_tensor("votes", FLOAT, weights)),
        (5, encode_tensor("axes", INT64, np.array([1], np.int64))),
        (11, encode_value_info("input_ids", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))
    )


def encode_tensor(name: str, data_type: int, data: np.ndarray) -> bytes:
    dims = [(1, size) for size in data.shape]
    return encode_message(*dims, (2, data_type), (8, name), (9, data.tobytes()))


def encode_value_info(name: str, data_type: int) -> bytes:
    return encode_message(
        (1, name), (2, encode_message((1, encode_message((1, data_type)))))
    )


def encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += encode_varint(field_number << 3) + encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                encode_varint(field_number << 3 | 2)
                + encode_varint(len(payload))
                + payload
            )
    return encoded


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )
