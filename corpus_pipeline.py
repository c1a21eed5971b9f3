"""Turn raw documents into packed training sequences: filter, deduplicate, tokenize and pack.

Each stage consumes the output of the previous one. All stages but the last preserve the input
schema, including extra columns. Every stage returns an empty result for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.llm import quality_classifier
from marketpanel.llm.near_dedup import drop_near_duplicates
from marketpanel.llm.queries import (
    MIN_QUALITY,
    apply_calibrated_rules,
    build_packing_plan,
    read_table,
    training_examples,
)
from marketpanel.llm.substring_dedup import remove_repeats
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.session import run_stages


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text.

    The rules are calibrated per language on `labels`. Duplicate rows and null ids are evaluated
    like any other row, and long texts are not truncated.
    """
    evaluated = apply_calibrated_rules(
        _pack_row(docs, "lang"), read_table(spark, sf_dir, "labels")
    )
    return _unpack_row(evaluated.filter("kept"))


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a classifier score below MIN_QUALITY, including null and empty texts.

    The classifier is trained on the labelled documents of the source table, since few negative
    examples pass the rules. Without labels, every text with at least one word is kept. Duplicate
    rows are scored individually, and long texts are not truncated.
    """
    source = repartition_small_input(read_table(spark, sf_dir, "documents"))
    examples = training_examples(source, read_table(spark, sf_dir, "labels"), "quality")
    scored = quality_classifier.train(examples).score(_pack_row(docs))
    return _unpack_row(scored.filter(F.col("score") >= MIN_QUALITY))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle overlap and keep the smallest id of each.

    Rows with the same id and text are deduplicated. Null ids and texts without words never match
    other documents. All shingles are compared, regardless of text length.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 20-word window that duplicates an earlier one, and update `n_chars`.

    Documents with all their words removed are dropped. Those with none removed, including null and
    empty texts, are unchanged. Null ids sort last, and duplicate rows get the same removals. Long
    texts are searched in full.
    """
    deduped = remove_repeats(_pack_row(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return _unpack_row(
        deduped.withColumn("row", F.col("row").withField("n_chars", n_chars))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into sequences. A null or empty text yields only its end token.

    A text longer than one sequence is split into chunks, all of which are packed.
    """
    return build_packing_plan(repartition_small_input(docs))


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet in the shared folder.

    Once a stage's output is written, its intermediate tables and the previous output are deleted.
    """
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_stages(read_table(spark, sf_dir, "documents"), stages)


def _pack_row(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's input columns and preserve the rest of the row in a `row` struct."""
    row = F.struct("*").withField("text", F.lit("")).alias("row")
    return repartition_small_input(docs.select("doc_id", "text", *extra_cols, row))


def _unpack_row(df: DataFrame) -> DataFrame:
    return df.select(F.col("row").withField("text", F.col("text")).alias("row")).select(
        "row.*"
    )
