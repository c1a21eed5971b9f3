import json
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketpanel.llm import bpe
from marketpanel.llm.arrays import lengths_to_offsets
from marketpanel.llm.merges import MergeTable
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [
    *"ab'stlLİıſŸµé9.!, \t\n\r\x0b\x1c\x85\xa0\u2003\u3000\u0301Σ語",
    "<|endoftext|>",
    "'re",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request):
    return bpe.tokenizer_file(request.param)


@pytest.fixture(scope="module")
def agree(path):
    codec = bpe.Codec(path)
    reference_tokenizer = Tokenizer.from_file(path)

    def assert_matches_reference(texts):
        packed = codec.encode(pa.array(texts, pa.string()))
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [
            np.frombuffer(ids, "<u4").tolist() for ids in packed.to_pylist()
        ] == expected
        assert codec.decode(packed).to_pylist() == reference_tokenizer.decode_batch(
            expected, False
        )

    return assert_matches_reference


def reference_bpe_merge(word, merges):
    merge_by_pair = {
        (left, right): (rank, merged_id)
        for rank, (left, right, merged_id) in enumerate(merges)
    }
    word = list(word)
    while candidates := [
        (merge_by_pair[pair], i)
        for i, pair in enumerate(pairwise(word))
        if pair in merge_by_pair
    ]:
        (_, merged_id), i = min(candidates)
        word[i : i + 2] = [merged_id]
    return word


@pytest.mark.parametrize("seed", range(25))
def test_random_merge_table_matches_reference_bpe(seed):
    rng, pair_to_id = random.Random(seed), {}
    while len(pair_to_id) < 25:
        next_id = 3 + len(pair_to_id)
        pair_to_id.setdefault(
            (rng.randrange(next_id), rng.randrange(min(next_id, 8))), next_id
        )
    merges = [(*pair, merged_id) for pair, merged_id in pair_to_id.items()]
    lengths = [rng.randint(1, 14) for _ in range(300)] + [129, 400]
    words = [rng.choices(range(3), (5, 3, 1), k=length) for length in lengths]
    table = MergeTable(np.array(merges), 28)
    tokens, offsets = table.encode(np.concatenate(words), lengths_to_offsets(lengths))
    encoded = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert encoded == [reference_bpe_merge(word, merges) for word in words]


def test_falls_back_to_exact_merge_only_when_fast_path_fails(monkeypatch):
    table = MergeTable(np.array([(1, 2, 3), (0, 1, 4)]), 5)
    merge_calls = []
    original_merge = table.merge
    monkeypatch.setattr(
        table,
        "merge",
        lambda *args: merge_calls.append(args[0]) or original_merge(*args),
    )
    tokens, _ = table.encode(np.array([0, 1, 0, 0, 1, 2]), np.array([0, 3, 6]))
    assert tokens.tolist() == [4, 0, 0, 3]
    assert merge_calls[0].tolist() == [0, 1, 2]


@settings(max_examples=120, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        max_size=12,
    )
)
def test_codec_matches_reference_on_arbitrary_text(agree, texts):
    agree(texts)


def test_codec_matches_reference_on_common_unicode_scripts(agree):
    agree(
        [
            f"a{chr(code)} {chr(code)}  {chr(code)}b. {chr(code)}'"
            for code in range(0x3100)
        ]
    )


def test_round_trip_handles_edge_case_rows(spark, path):
    texts = [*EDGE_CASE_TEXTS, prose(random.Random(1), 3000), "same", "same"]
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts]), "ids", "fields"
    )
    reference_tokenizer = Tokenizer.from_file(path)
    for result_df in (
        bpe.round_trip(docs_df, path),
        bpe.decode(bpe.encode(docs_df, path), path),
    ):
        rows = result_df.collect()
        assert [(row.text, row.fields) for row in rows] == [
            (text, "mine") for text in texts
        ]
        for row in rows:
            ids = reference_tokenizer.encode(
                row.text or "", add_special_tokens=False
            ).ids
            assert np.frombuffer(row.ids, "<u4").tolist() == ids
            assert row.decoded == reference_tokenizer.decode(
                ids, skip_special_tokens=False
            )
    assert bpe.round_trip(documents(spark, []), path).collect() == []


def test_decode_matches_reference_on_unknown_ids_and_partial_utf8(path):
    ids = [64, 999_999, 127, 65]
    packed = pa.array([np.array(ids, "<u4").tobytes(), None])
    expected = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
    assert bpe.Codec(path).decode(packed).to_pylist() == [expected, ""]


def test_rejects_unsupported_tokenizer_config(path, tmp_path):
    config = json.loads(Path(path).read_text())
    config["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="model is not supported"):
        bpe.Codec(str(tmp_path / "other.json"))
