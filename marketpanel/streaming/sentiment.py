"""Streaming job that maintains the current score of each post."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators.scores import attempts
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import POST_LOOKUP_KEY, POST_SCORES, Schema
from marketpanel.sources.store import Store
from marketpanel.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, start_stream
from marketpanel.streaming.state import aggregate_with_state
from marketpanel.streaming.tables import CURRENT_SCORES

# Score columns kept in state. A post has at most one score row per run.
_ATTEMPT_COLUMNS = ("run_id", "compound", "scored_at")


def follow_scores(
    store: Store, landing: DataFolder, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the current score per post and model. A failed attempt never overwrites a score.

    Rows are partitioned by the time of their last attempt. First scores are therefore plain
    appends, and a new attempt rewrites only the partition that held the post's previous row.
    """
    table = store.table(CURRENT_SCORES)

    def build_state(inputs: Mapping[Schema, DataFrame]) -> DataFrame:
        score_history = F.collect_list(F.struct(*_ATTEMPT_COLUMNS)).alias("scores")
        return aggregate_with_state(inputs[POST_SCORES], POST_LOOKUP_KEY, score_history)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_in(table):
            scores = batch.recalled.select(
                *POST_LOOKUP_KEY, "known", F.inline("scores")
            )
            runs = store.runs.read()
            known_post_attempts = attempts(scores.filter("known"), runs)
            to_replace = known_post_attempts.withColumnRenamed(
                "scored_at", "last_attempt_at"
            )
            table.append(
                _aggregate_score_attempts(attempts(scores, runs)),
                to_replace,
                batch.progress,
            )

    return start_stream(
        store,
        landing,
        "scores",
        [POST_SCORES],
        process_batch,
        pace,
        build_state,
        with_payloads=False,
    )


def _aggregate_score_attempts(scores: DataFrame) -> DataFrame:
    successful_score = F.when(
        F.col("compound").isNotNull(), F.struct("scored_at", "run_id", "compound")
    )
    return (
        scores.groupBy(*CURRENT_SCORES.key)
        .agg(
            F.max(successful_score).alias("best"),
            F.count("*").alias("attempts"),
            F.count_if(F.col("compound").isNull()).alias("failures"),
            F.max("scored_at").alias("last_attempt_at"),
        )
        .select("*", "best.*")
    )
