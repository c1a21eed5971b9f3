"""Queries over stored scores: latest scores, unscored posts, run audits and model agreement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.moments import correlation, pair_moments
from marketpanel.functions.numeric import polarity
from marketpanel.functions.text import long_enough
from marketpanel.operators.keyed import last_per_key
from marketpanel.settings import SCORING_MODEL
from marketpanel.sources.schemas import POST_LOOKUP_KEY, POST_KEY

RUN_METADATA_COLUMNS = ("model_name", "model_version", "started_at", "completed_at")


def with_model_names(
    scores: DataFrame, runs: DataFrame, model: str | None = None
) -> DataFrame:
    """Inner join scores to registered runs to add `model_name`, optionally filtering by model."""
    models = runs.select("run_id", "model_name")
    if model is not None:
        models = models.filter(F.col("model_name") == model)
    return scores.join(models, "run_id")


def attempts(scores: DataFrame, runs: DataFrame, model: str | None = None) -> DataFrame:
    """Return successful and failed attempts from registered runs, optionally for one model."""
    return with_model_names(
        scores.select(*POST_KEY, "run_id", "compound", "scored_at"), runs, model
    )


def with_attempt_numbers(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Return scores from registered runs with an `attempt` number per post and model."""
    window = Window.partitionBy(*POST_LOOKUP_KEY, "model_name").orderBy(
        "scored_at", "run_id"
    )
    attempt_number = F.row_number().over(window).cast("bigint")
    return with_model_names(scores, runs).withColumn("attempt", attempt_number)


def latest_per_model(successful_scores: DataFrame) -> DataFrame:
    """Return the latest score per post and model, breaking ties by the highest run_id."""
    # A post has at most one row per run, and downstream joins to posts reuse this partitioning.
    partitioned = successful_scores.repartition(*POST_LOOKUP_KEY)
    return last_per_key(
        partitioned, [*POST_LOOKUP_KEY, "model_name"], ["scored_at", "run_id"]
    )


def current_scores(
    scores: DataFrame, runs: DataFrame, model: str | None = None
) -> DataFrame:
    """Return the latest successful score per post and model."""
    return latest_per_model(
        attempts(scores, runs, model).filter(F.col("compound").isNotNull())
    )


def scored_posts(
    posts: DataFrame, scores: DataFrame, runs: DataFrame, model: str | None = None
) -> DataFrame:
    """Inner join posts to their current scores, returning one row per post and model."""
    return posts.join(current_scores(scores, runs, model), list(POST_LOOKUP_KEY))


def get_unscored_posts(
    posts: DataFrame, scores: DataFrame, runs: DataFrame, model: str = SCORING_MODEL
) -> DataFrame:
    """Return scorable posts that the model has not yet scored, with failed attempt counts."""
    attempt_stats = (
        attempts(scores, runs, model)
        .groupBy(*POST_LOOKUP_KEY)
        .agg(
            F.count("compound").alias("successes"),
            F.count("*").alias("failed_attempts"),
            F.max("scored_at").alias("last_attempt_at"),
        )
    )
    return (
        posts.filter(long_enough("text_body"))
        .join(attempt_stats, list(POST_LOOKUP_KEY), "left")
        .fillna(0, ["successes", "failed_attempts"])
        .filter(F.col("successes") == 0)
        .select(*POST_KEY, "asset", "post_ts", "failed_attempts", "last_attempt_at")
    )


def outcome_counts() -> list[Column]:
    """Return aggregate expressions that count score rows as `posts_scored` or `errors`."""
    is_failed = F.col("compound").isNull()
    return [
        F.count("compound").alias("posts_scored"),
        F.count_if(is_failed).alias("errors"),
    ]


def build_run_audit(runs: DataFrame, scores: DataFrame, posts: DataFrame) -> DataFrame:
    """Count successes, errors and unknown posts for every run that is registered or has scores."""
    stored_keys = posts.select(*POST_KEY, F.lit(True).alias("stored"))
    counts = (
        scores.join(stored_keys, list(POST_LOOKUP_KEY), "left")
        .groupBy("run_id")
        .agg(
            *outcome_counts(),
            F.count_if(F.col("stored").isNull()).alias("unknown_posts"),
        )
    )
    count_cols = counts.columns[1:]
    is_registered = F.col("model_name").isNotNull().alias("registered")
    return (
        runs.select("run_id", *RUN_METADATA_COLUMNS, "params_json")
        .join(counts, "run_id", "full")
        .fillna(0, count_cols)
        .select(
            "run_id", is_registered, *RUN_METADATA_COLUMNS, *count_cols, "params_json"
        )
    )


def model_agreement(scored: DataFrame) -> DataFrame:
    """Compute agreement metrics for each pair of models over the posts that both scored.

    Each post's scores are collected into a single array with one element per model.
    """
    scores_by_post = scored.groupBy(*POST_LOOKUP_KEY).agg(
        F.sort_array(F.collect_list(F.struct("model_name", "compound"))).alias(
            "verdicts"
        )
    )
    remaining_scores = F.slice("verdicts", F.col("place") + 2, F.size("verdicts"))
    score_pairs = (
        scores_by_post.select(
            "verdicts", F.posexplode("verdicts").alias("place", "first")
        )
        .select("first.*", F.inline(remaining_scores))
        .toDF("model_a", "x", "model_b", "y")
    )
    x, y = F.col("x"), F.col("y")
    return (
        score_pairs.groupBy("model_a", "model_b")
        .agg(
            *pair_moments("x", "y"),
            F.avg(F.abs(x - y)).alias("mean_abs_diff"),
            F.avg((polarity(x) == polarity(y)).cast("double")).alias("same_polarity"),
        )
        .withColumns({"posts": F.col("n"), "correlation": correlation()})
        .select(
            "model_a",
            "model_b",
            "posts",
            "correlation",
            "mean_abs_diff",
            "same_polarity",
        )
    )
