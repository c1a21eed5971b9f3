"""Test queries on the sample tables against reference implementations or held-out labels."""

import hashlib
import zlib
from functools import partial

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from marketpanel.llm import bpe, definitions, queries
from marketpanel.operators import joins
from marketpanel.session import run_concurrently
from tests.helpers import connect_duckdb, values
from tests.llm.test_packing import sequences_of
from tests.llm.test_pii import BASE_PII_RULES, base_by_hand
from tests.llm.test_quality_rules import counts_by_hand

QUERIES = [
    queries.embedding_groups,
    queries.token_round_trip,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.archive_round_trip,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.text_likelihoods,
    queries.rule_verdicts,
]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def with_labels(result_df, data_dir):
    return result_df.toPandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_groups, definitions.EMBEDDING_GROUPS_SQL),
        (queries.repeated_passages, definitions.REPEATED_PASSAGES_SQL),
        (queries.archive_round_trip, definitions.ARCHIVE_INDEX_SQL),
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["embeddings", "passages", "archives", "documents"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    expected = connect_duckdb(sample_dir).sql(statement).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert values(actual) == values(expected)


def test_tokenization_and_packing_match_reference(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(queries.TOKENIZER))
    expected_encodings, expected_chunks = [], []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        ids_with_eos = np.array([*ids, 0], "<u4")
        decoded = tokenizer.decode(ids, False)
        expected_encodings.append(
            (doc_id, len(ids), sha256(ids_with_eos[:-1].tobytes()), sha256(decoded))
        )
        for i, chunk in enumerate(
            np.split(ids_with_eos, range(2048, len(ids_with_eos), 2048))
        ):
            expected_chunks.append((doc_id, i, i * 2048, len(chunk), zlib.crc32(chunk)))
    assert (
        sorted(queries.token_round_trip(spark, sample_dir).collect())
        == expected_encodings
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert sorted(row[:5] for row in packed_rows) == expected_chunks
    assert (
        len(sequences_of(packed_rows, 2048))
        < sum(row.length for row in packed_rows) / 2048 + 2
    )


def test_rule_counts_match_reference(spark, sample_dir, texts):
    rows = sorted(queries.rule_verdicts(spark, sample_dir).collect())
    assert [list(row[1:7]) for row in rows] == list(map(counts_by_hand, texts))


def test_pii_detection_matches_reference(spark, sample_dir, texts):
    rows = sorted(queries.detect_pii(spark, sample_dir).collect())
    for row, text in zip(rows, texts, strict=True):
        base_spans = base_by_hand(text)
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        counts = [
            sum(span[0] == pii_type for span in base_spans)
            for pii_type in BASE_PII_RULES
        ]
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert ("secret" in row.spans) >= ('token = "' in text)
        assert bool(row.spans) <= any(map(str.isdigit, text))


def test_prediction_threshold_is_inclusive(spark):
    scored_df = spark.createDataFrame(
        [(1, 0.7), (2, 0.6999999)], "doc_id long, score double"
    )
    predictions_df = queries._predictions(
        scored_df, scored_df.doc_id > 0, queries.MIN_TOXICITY
    )
    assert values(predictions_df, "doc_id", "predicted") == [(1, 1), (2, 0)]


def test_rules_keep_good_documents_and_reject_junk(spark, large_sample_dir):
    results = with_labels(
        queries.rule_verdicts(spark, large_sample_dir), large_sample_dir
    )
    keep_rates = results[~results.base_failed].groupby("quality").kept.mean()
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
    assert not results[results.base_failed].kept.any()


def held_out_rows(result_df, data_dir, n_folds, held_out_fold):
    scored = with_labels(result_df, data_dir)
    in_fold = [
        zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold
        for doc_id in scored.doc_id
    ]
    assert list(scored.held_out) == in_fold
    return scored[scored.held_out]


def test_quality_on_held_out_documents(spark, large_sample_dir):
    scored = held_out_rows(
        queries.quality_scores(spark, large_sample_dir), large_sample_dir, 5, 0
    )
    positive_rates = scored.groupby("quality").predicted.mean()
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.05


def test_toxicity_on_held_out_documents(spark, large_sample_dir):
    scored = held_out_rows(
        queries.toxicity_scores(spark, large_sample_dir), large_sample_dir, 3, 1
    )
    toxic, non_toxic = (scored[scored.toxic == label] for label in (1, 0))
    assert (
        toxic[toxic.quality == 1].predicted.mean() > 0.97
        and non_toxic.predicted.mean() < 0.01
    )
    # Overall recall is lower: 6% of toxic documents are garbled junk with no toxic words left.
    assert toxic.predicted.mean() > 0.9


def test_language_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scored = queries.text_likelihoods(spark, sample_dir).toPandas()
    assert (scored.train_tokens == scored[~scored.held_out].n_tokens.sum()).all()
    held_out_totals = scored[scored.held_out].sum()
    assert (
        held_out_totals.score
        > held_out_totals.base_score + 0.2 * held_out_totals.n_tokens
    )


def test_salted_joins_match_broadcast_joins(spark, samples, monkeypatch):
    data_dir = str(samples / "sf0.001")

    def run_query(query):
        df = query(spark, data_dir).drop("sequence_id", "offset")
        return df.orderBy(df.columns[:2]).toPandas()

    jobs = [partial(run_query, query) for query in QUERIES]
    broadcast_results = run_concurrently(spark, *jobs)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 2)
    for expected, salted in zip(broadcast_results, run_concurrently(spark, *jobs)):
        assert len(expected)
        pd.testing.assert_frame_equal(salted, expected, atol=1e-6)


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "embeddings", "pages"):
        empty_df = queries.read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{name}.parquet")
    jobs = [
        lambda query=query: query(spark, str(tmp_path)).collect() for query in QUERIES
    ]
    assert run_concurrently(spark, *jobs) == [[]] * len(QUERIES)
