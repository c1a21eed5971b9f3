import random

from tokenizers import Tokenizer

import corpus_pipeline
from marketpanel.llm import bpe
from marketpanel.llm.queries import TOKENIZER
from marketpanel.session import checkpoint_as_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    junk,
    prose,
    with_conflicting_columns,
    words_of,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, texts, labels):
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in texts]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "kept", "score", "row", "n_words"
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
    labels_df.coalesce(1).write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {doc_id: (prose if doc_id < 300 else junk)(rng, 8) for doc_id in range(500)}
    labels = [(doc_id, int(doc_id < 300)) for doc_id in texts]
    unique_text = prose(rng, 12)
    texts |= {
        500: texts[0],
        501: f"{texts[1]} More.",
        502: f"{unique_text}\n{texts[2]}",
        503: None,
    }
    texts[504] = "\n".join(texts[3].split("\n")[:4])
    docs_df = source_df = write_tables(spark, tmp_path, texts.items(), labels)

    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == source_df.dtypes
        docs_df = checkpoint_as_table(stage(spark, docs_df, str(tmp_path)))
        stage_outputs[name] = {row.doc_id: row for row in docs_df.collect()}
    clean_ids = set(range(300))
    assert set(stage_outputs["quality_rules"]) == clean_ids | {500, 501, 502, 504}
    assert set(stage_outputs["quality_classifier"]) == set(
        stage_outputs["quality_rules"]
    )
    assert set(stage_outputs["near_dedup"]) == clean_ids | {502, 504}
    assert (
        set(stage_outputs["substring_dedup"])
        == set(stage_outputs["packing"])
        == clean_ids | {502}
    )
    expected_trimmed_row = (
        502,
        f"{unique_text}\n",
        None,
        "web",
        len(unique_text) + 1,
        *["mine"] * 4,
    )
    assert stage_outputs["substring_dedup"][502] == expected_trimmed_row
    assert all(
        stage_outputs["substring_dedup"][doc_id].text == texts[doc_id]
        for doc_id in clean_ids
    )
    classifier_filtered = corpus_pipeline.filter_by_classifier(
        spark, source_df, str(tmp_path)
    ).collect()
    assert {row.doc_id for row in classifier_filtered} == set(
        stage_outputs["quality_rules"]
    )


def test_each_stage_handles_edge_case_rows_without_labels(spark, tmp_path):
    texts = list(enumerate([*EDGE_CASE_TEXTS, " ".join(map(str, range(4500)))]))
    docs_df = write_tables(
        spark, tmp_path, texts * 2 + [(None, text) for _, text in texts], []
    )
    rule_filtered, classifier_filtered, near_deduped, substring_deduped, packed = (
        stage(spark, docs_df, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert [row.text for row in rule_filtered] == [texts[-1][1]] * 3
    assert len(classifier_filtered) == 3 * sum(
        bool(words_of(text)) for _, text in texts
    )
    assert len(near_deduped) == 2 * len(texts)
    # The null-ID duplicate is dropped for each of the three texts with at least 20 words.
    assert len(substring_deduped) == 3 * len(texts) - 3
    assert sum(row.piece == 0 for row in packed) == 3 * len(texts)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pipeline_does_not_truncate_long_texts(spark, tmp_path):
    rng = random.Random(2)
    long_text = prose(rng, 15_000)
    short_text = prose(rng)
    write_tables(
        spark,
        tmp_path,
        enumerate([long_text, f"{long_text} More.", short_text, None]),
        [],
    )
    token_counts_df = (
        corpus_pipeline.run(spark, str(tmp_path)).groupBy("doc_id").sum("length")
    )
    tokenizer = Tokenizer.from_file(bpe.tokenizer_file(TOKENIZER))
    expected_counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for text in (long_text, short_text)
    ]
    assert sorted(token_counts_df.collect()) == [
        (0, expected_counts[0]),
        (2, expected_counts[1]),
    ]
