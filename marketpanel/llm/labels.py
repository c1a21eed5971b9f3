"""Fold assignment, label joins and bounded sampling for labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.frames import hash_bucket, text_or_empty
from marketpanel.operators.joins import join_lookup

# Maximum number of labels per classifier. Small enough to broadcast, regardless of corpus size.
CLASSIFIER_LABELS = 400_000

_HASH_BUCKETS = 2**40


def assign_fold(id_col: str, n_folds: int) -> Column:
    """Return the CRC-32 of the id cast to string, modulo `n_folds`, or null for a null id."""
    return F.crc32(F.col(id_col).cast("string")) % n_folds


def join_labels(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    stratum_col: str | None = None,
    max_labels: int | None = None,
) -> DataFrame:
    """Return the `text`, `label` and `stratum` of documents labelled 0 or 1.

    Duplicate labels count once. Ids that are null, or have conflicting or no valid labels, are
    dropped. If there are more than `max_labels` ids, they are downsampled to roughly that many.
    """
    label = F.col(label_col).try_cast("int")
    valid = labels.select(F.col(id_col).alias("id"), label.alias("label")).filter(
        "label IN (0, 1)"
    )
    label_ranges = valid.groupBy("id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    stratum = F.col(stratum_col) if stratum_col else F.lit(None)
    texts = docs.select(id_col, text_or_empty(text_col), stratum.cast("string"))
    consistent = label_ranges.filter("label = highest").drop("highest")
    if max_labels is not None:
        fraction = max_labels / max(valid.count(), 1)
        consistent = consistent.filter(
            hash_bucket(_HASH_BUCKETS, "id") < fraction * _HASH_BUCKETS
        )
    return join_lookup(texts.toDF("id", "text", "stratum"), consistent, ["id"]).drop(
        "id"
    )


def deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return distinct (`text`, `label`) pairs labelled 0 or 1, so duplicates cannot bias a model.

    Adds `ticket`, a hash of the text scaled to [0, 1), to make sampling deterministic.
    """
    text = F.make_valid_utf8(text_or_empty("text")).alias("text")
    deduplicated = examples.select(text, "label").filter("label IN (0, 1)").distinct()
    return deduplicated.withColumn(
        "ticket", hash_bucket(_HASH_BUCKETS, "text") / _HASH_BUCKETS
    )


def bounded_sample(examples: DataFrame, cost: Column, budget: int) -> DataFrame:
    """Sample examples by `ticket` so that their expected total `cost` is within `budget`.

    Each label gets half of the budget to preserve the minority class. The added `weight` is the
    inverse sampling probability. Any example costing more than half of the budget is excluded.
    """
    eligible = examples.filter(cost <= budget / 2)
    cost_by_label = dict(eligible.groupBy("label").agg(F.sum(cost)).collect())
    neg_weight, pos_weight = (
        max(2 * cost_by_label.get(label, 0) / budget, 1.0) for label in (0, 1)
    )
    weight = F.when(F.col("label") == 1, pos_weight).otherwise(neg_weight)
    return eligible.withColumn("weight", weight).filter("ticket * weight < 1")
