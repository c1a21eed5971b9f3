"""Distill an expensive model's scores into a lightweight classifier and an expanded lexicon."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.numeric import polarity
from marketpanel.functions.text import tokens
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint

# Class labels, ordered by `polarity`: -1, 0 and 1.
LABELS = ("bear", "neutral", "bull")

# Sentinel token that cannot occur in text. It is added to every post to get corpus-wide totals.
_CLASS_PRIOR_TOKEN = ""


def score_to_label(score: Column) -> Column:
    """Map a score to its class label, or to null if the score is null."""
    return F.when(score.isNotNull(), F.get(F.lit(list(LABELS)), polarity(score) + 1))


def induce_lexicon(
    scored: DataFrame, lexicon: DataFrame, min_posts: int = 20, shrinkage: int = 20
) -> DataFrame:
    """Estimate each token's valence and join its existing lexicon valence, if any.

    The estimate is the mean score of posts containing the token minus the global mean.
    `shrinkage` is a pseudo-count that shrinks the valence of rare tokens towards 0.
    """
    token_totals = checkpoint(
        scored.select("compound", _explode_tokens())
        .groupBy("token")
        .agg(F.count("*").alias("posts"), F.sum("compound").alias("score"))
    )
    corpus_totals = token_totals.filter(F.col("token") == _CLASS_PRIOR_TOKEN)
    global_mean = corpus_totals.select(F.col("score") / F.col("posts")).scalar()
    learned_valence = (F.col("score") - F.col("posts") * global_mean) / (
        F.col("posts") + shrinkage
    )
    return (
        token_totals.filter(
            (F.col("token") != _CLASS_PRIOR_TOKEN) & (F.col("posts") >= min_posts)
        )
        .select("token", "posts", learned_valence.alias("learned_valence"))
        .join(lexicon.withColumnRenamed("valence", "listed_valence"), "token", "left")
    )


def fit_classifier(labelled: DataFrame, smoothing: float = 0.5) -> DataFrame:
    """Fit naive Bayes on distinct `text_body` tokens and return a log weight per token and label.

    The model is a DataFrame built in one counting pass, so vocabulary size is unbounded. A label
    absent from the training data gets null weights and is never predicted.
    """
    counts = checkpoint(
        labelled.select("label", _explode_tokens())
        .groupBy("token")
        .agg(*(F.count_if(F.col("label") == label).alias(label) for label in LABELS))
    )
    is_word = F.col("token") != _CLASS_PRIOR_TOKEN
    vocab_size, *totals = (
        counts.filter(is_word).agg(F.count("*"), *map(F.sum, LABELS)).first()
    )

    def compute_log_weight(label: str, total: int | None) -> Column:
        prob = (
            (F.col(label) + smoothing) / (total + smoothing * vocab_size)
            if total
            else None
        )
        return F.log(F.when(is_word, prob).otherwise(F.col(label))).alias(label)

    return counts.select("token", *map(compute_log_weight, LABELS, totals))


def classify(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Replace `text_body` with `predicted` and `confidence`. The other columns form the row key."""
    key_cols = [name for name in texts.columns if name != "text_body"]
    # Decimal sums are order-independent, so identical texts always get identical predictions.
    log_scores = {name: F.sum(F.col(name).cast("decimal(8,6)")) for name in LABELS}
    scored = (
        join_lookup(
            texts.select(*key_cols, _explode_tokens()), weights, ["token"], "left"
        )
        .groupBy(*key_cols)
        .agg(*(score.cast("double").alias(name) for name, score in log_scores.items()))
    )
    max_score = F.greatest(*LABELS)
    top_labels = (F.when(F.col(name) == max_score, name) for name in LABELS)
    predicted = F.coalesce(*top_labels, F.lit("neutral"))
    normalizer = sum(
        F.coalesce(F.exp(F.col(name) - max_score), F.lit(0.0)) for name in LABELS
    )
    confidence = F.coalesce(
        F.try_divide(F.lit(1.0), normalizer), F.lit(1 / len(LABELS))
    )
    return scored.select(
        *key_cols, predicted.alias("predicted"), confidence.alias("confidence")
    )


def _explode_tokens() -> Column:
    distinct_tokens = F.array_distinct(tokens("text_body"))
    return F.explode(F.array_append(distinct_tokens, _CLASS_PRIOR_TOKEN)).alias("token")
