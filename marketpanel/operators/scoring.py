"""Sentiment scoring of post text using a lexicon or an arbitrary text model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import long_enough, tokens
from marketpanel.models.inference import ModelLoader, make_batch_scorer
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    POST_KEY,
    SCORES,
    to_ddl,
    typed_columns,
)

# Normalization constant from Hutto and Gilbert (2014); maps a sum of valences into (-1, 1).
VALENCE_ALPHA = 15.0


def filter_scorable_posts(posts: DataFrame) -> DataFrame:
    """Return the key and text of each post that is long enough to score."""
    texts = posts.filter(long_enough("text_body")).select(*POST_KEY, "text_body")
    return repartition_small_input(texts, *POST_LOOKUP_KEY)


def lexicon_scores(
    texts: DataFrame, lexicon: DataFrame, alpha: float = VALENCE_ALPHA
) -> DataFrame:
    """Replace `text_body` with four score columns. The other columns must form a unique key.

    The positive, negative and neutral scores are the fractions of tokens with positive, negative
    and no valence. Tokens are aggregated map-side, so only one small row per text is shuffled.
    """
    key_cols = [name for name in texts.columns if name != "text_body"]
    tokenized = texts.select(*key_cols, tokens("text_body").alias("tokens"))
    with_size = tokenized.withColumn("size", F.greatest(F.size("tokens"), F.lit(1)))
    exploded = with_size.select(
        *key_cols, "size", F.posexplode_outer("tokens").alias("place", "token")
    )
    valence = F.coalesce("valence", F.lit(0.0))
    token_count = F.max("size")
    valence_sum = F.sum(valence)
    return (
        join_lookup(exploded, lexicon, ["token"], "left")
        # Drop neutral tokens, but always keep a text's first token so every text gets a score.
        .filter((valence != 0) | (F.coalesce("place", F.lit(0)) == 0))
        .groupBy(*key_cols)
        .agg(
            (F.count_if(valence > 0) / token_count).alias("score_positive"),
            (F.count_if(valence < 0) / token_count).alias("score_negative"),
            ((token_count - F.count_if(valence != 0)) / token_count).alias(
                "score_neutral"
            ),
            (valence_sum / F.sqrt(valence_sum * valence_sum + alpha)).alias("compound"),
        )
    )


def model_scores(
    texts: DataFrame, load_model: ModelLoader, batch_size: int = 64
) -> DataFrame:
    """Score posts with a model loaded once per task. Posts that fail inference get null scores."""
    schema = to_ddl(
        {**typed_columns("string", *POST_KEY), **typed_columns("double", *SCORES[:3])}
    )
    scores = texts.select(*POST_KEY, "text_body").mapInPandas(
        make_batch_scorer(load_model, SCORES[:3], batch_size), schema
    )
    return scores.withColumn(
        "compound", F.col("score_positive") - F.col("score_negative")
    )
