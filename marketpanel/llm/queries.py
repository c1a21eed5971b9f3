"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

Large outputs, such as token ids and texts, are summarized by their sizes and digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import (
    bpe,
    language_model,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    toxicity,
    warc_reader,
    warc_writer,
)
from marketpanel.llm.embedding_dedup import find_embedding_duplicates
from marketpanel.llm.labels import CLASSIFIER_LABELS, assign_fold, join_labels
from marketpanel.llm.minhash import SimilarityConfig
from marketpanel.llm.near_dedup import find_near_duplicates
from marketpanel.llm.substring_dedup import remove_repeats
from marketpanel.llm.texts import SPACE
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.session import scratch_folder

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
MIN_COSINE = 0.93
MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component within its label."""
    return find_embedding_duplicates(
        read_table(spark, folder, "embeddings"), MIN_COSINE, "label"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    round_trip_df = bpe.round_trip(
        _read_texts(spark, folder), bpe.tokenizer_file(TOKENIZER)
    )
    return round_trip_df.select(
        "doc_id",
        bpe.token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    words = F.array_remove(F.split(F.coalesce("text", F.lit("")), f"[{SPACE}]"), "")
    digest = F.sha2(F.concat_ws(" ", words), 256).alias("kept_sha256")
    return remove_repeats(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", digest
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, folder)
    held_out = _is_held_out(folds=3, remainder=1)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = toxicity.train(training_examples(docs, labels, "toxic"))
    return _predictions(model.score(docs), held_out, MIN_TOXICITY)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for quality, holding out a fifth of the labels from training."""
    docs = _read_texts(spark, folder)
    held_out = _is_held_out(folds=5, remainder=0)
    labels = read_table(spark, folder, "labels").filter(~held_out)
    model = quality_classifier.train(training_examples(docs, labels, "quality"))
    return _predictions(model.score(docs), held_out, MIN_QUALITY)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write `pages` to WARC archives, read them back and return the page index."""
    pages = repartition_small_input(read_table(spark, folder, "pages"))
    archives = warc_writer.write_archives(pages, scratch_folder(spark, "warc"))
    return warc_reader.build_page_index(warc_reader.read_records(archives)).drop(
        "url", "path", "offset"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return build_packing_plan(_read_texts(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% similarity of three-word shingles."""
    return find_near_duplicates(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=3, percent=85)
    )


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score the likelihood of all documents with a language model trained on four fifths of them."""
    docs = _read_texts(spark, folder).withColumn(
        "held_out", _is_held_out(folds=5, remainder=1)
    )
    model = language_model.train(docs.filter("NOT held_out"))
    return language_model.score(docs, model).withColumn(
        "converged", F.lit(model.converged)
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts and its result under quality rules calibrated per language."""
    docs = repartition_small_input(read_table(spark, folder, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_calibrated_rules(docs, read_table(spark, folder, "labels"))
    return evaluated.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "certified"
    )


def detect_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""
    docs = _read_texts(spark, folder)
    base_spans = F.filter("spans", lambda span: span.base)

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span.kind == kind)).cast("long")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    annotated = pii.train(docs).annotate(docs)
    return annotated.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def training_examples(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    return join_labels(docs, labels, label_col, max_labels=CLASSIFIER_LABELS)


def apply_calibrated_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Calibrate quality rules per language on the labelled documents and apply them to all."""
    examples = join_labels(docs, labels, "quality", stratum_col="lang")
    return quality_rules.apply_rules(docs, quality_rules.calibrate(examples), "lang")


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize, split and pack documents, replacing each piece's token ids with a checksum."""
    encoded = bpe.encode(docs.select("doc_id", "text"), bpe.tokenizer_file(TOKENIZER))
    pieces = packing.split_into_pieces(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    checksummed = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def _is_held_out(folds: int, remainder: int) -> Column:
    """Return whether a document is in the held-out fold. Null ids are never held out."""
    return assign_fold("doc_id", folds).eqNullSafe(remainder)


def _predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    """Convert scores to binary predictions. A score equal to the threshold is predicted as 1."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
