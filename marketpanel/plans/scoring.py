"""Jobs that score stored posts, persist the scores and record each run."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.models.inference import ModelLoader
from marketpanel.models.pretrained import OnnxClassifier
from marketpanel.models.word_list import WordListModel
from marketpanel.operators import scores
from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.scoring import (
    VALENCE_ALPHA,
    lexicon_scores,
    model_scores,
    filter_scorable_posts,
)
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.plans.scoring_queue import ScoringQueue
from marketpanel.session import checkpoint, scratch_folder, run_concurrently
from marketpanel.settings import MIN_TEXT_CHARS, SCORING_MODEL
from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.schemas import POST_LOOKUP_KEY
from marketpanel.sources.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Scorer:
    """A text scoring function and the model metadata recorded in the run log."""

    model_name: str
    score: Callable[[DataFrame], DataFrame]
    model_version: str | None = None
    params: Mapping[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class QueueRunResult:
    """The scores written by a run and the number of posts still pending for its model."""

    scores: DataFrame
    pending: int


def lexicon_scorer(lexicon: DataFrame, model_name: str = "lexicon") -> Scorer:
    """Create a scorer from a table of tokens and valences."""
    score_fn = partial(lexicon_scores, lexicon=lexicon)
    return Scorer(model_name, score_fn, params={"alpha": VALENCE_ALPHA})


def model_scorer(
    model_name: str,
    load_model: ModelLoader,
    model_version: str | None = None,
    batch_size: int = 64,
) -> Scorer:
    """Create a scorer from any model that maps texts to three class probabilities."""
    score_fn = partial(model_scores, load_model=load_model, batch_size=batch_size)
    return Scorer(model_name, score_fn, model_version, {"batch_size": batch_size})


def word_list_scorer(lexicon: DataFrame, max_words: int = 1_000_000) -> Scorer:
    """Create a softmax scorer from a word list that is small enough to broadcast.

    `lexicon_scorer` uses a join instead, so it supports word lists of any size.
    """
    words = lexicon.select("token", "valence").limit(max_words + 1).collect()
    if len(words) > max_words:
        raise ValueError(f"the word list has more than {max_words} entries")
    valences = lexicon.sparkSession.sparkContext.broadcast(dict(words))
    return model_scorer(
        "word-list", lambda: WordListModel(valences.value), batch_size=512
    )


def pretrained_scorer(
    model_dir: str, model_name: str = SCORING_MODEL, batch_size: int = 32
) -> Scorer:
    """Create a scorer from an ONNX language model. `model_dir` must be readable by executors."""
    return model_scorer(
        model_name, partial(OnnxClassifier, model_dir), model_dir, batch_size
    )


def score_posts(
    store: Store,
    scorer: Scorer,
    run_id: str,
    as_of: int,
    backlog_only: bool = False,
    commits: int = 1,
) -> DataFrame:
    """Score every post that this run has not yet processed, and return all of the run's scores.

    With `backlog_only`, only the model's queue is scored; see `process_scoring_queue`. Use several
    `commits` for a slow model: the posts are split into that many batches in a single scan, and
    each batch is committed as it finishes, so a restart reprocesses at most one batch.
    """
    if backlog_only:
        return process_scoring_queue(store, scorer, run_id, as_of, commits).scores
    _open_run(store, scorer, run_id, as_of, commits)
    texts = filter_scorable_posts(store.posts.read())
    if not store.scores.is_blank():
        # Find the unscored keys first, so that already scored texts are never shuffled.
        unscored = store.posts.read().join(
            _read_run_scores(store, run_id), list(POST_LOOKUP_KEY), "left_anti"
        )
        texts = filter_by_keys(texts, unscored, POST_LOOKUP_KEY)
    _score_and_append(store, scorer, texts, run_id, as_of, commits)
    _close_run(store, _read_run_scores(store, run_id), run_id, as_of)
    return _read_run_scores(store, run_id)


def process_scoring_queue(
    store: Store, scorer: Scorer, run_id: str, as_of: int, commits: int = 1
) -> QueueRunResult:
    """Attempt to score each of the model's pending posts once. Posts that fail remain pending.

    A model's first queue run backfills all stored posts. Later runs read only its queue.
    """
    started_at = _open_run(store, scorer, run_id, as_of, commits)
    queue = ScoringQueue(store, scorer.model_name)
    queue.sync()
    _score_and_append(
        store,
        scorer,
        filter_scorable_posts(queue.pending(run_id)),
        run_id,
        as_of,
        commits,
    )
    run_scores = _read_run_scores(store, run_id, since=min(started_at, as_of))
    run_concurrently(
        store.spark, queue.sync, lambda: _close_run(store, run_scores, run_id, as_of)
    )
    pending_count = queue.pending().count()
    log.info(
        "after run %s, %d posts are pending for %s",
        run_id,
        pending_count,
        scorer.model_name,
    )
    return QueueRunResult(run_scores, pending_count)


def audit_runs(store: Store) -> DataFrame:
    """Write each registered run's counts to the run log, and return the audit of all runs."""
    audit = checkpoint(
        scores.build_run_audit(
            store.runs.read(), store.scores.read(), store.posts.read()
        )
    )
    store.runs.upsert(
        audit.filter("registered").select("run_id", "posts_scored", "errors")
    )
    return audit


def _read_run_scores(store: Store, run_id: str, since: int | None = None) -> DataFrame:
    return store.scores.read(since=since).filter(F.col("run_id") == run_id)


def _score_and_append(
    store: Store,
    scorer: Scorer,
    texts: DataFrame,
    run_id: str,
    as_of: int,
    commits: int,
) -> None:
    metadata_columns = {"run_id": F.lit(run_id), "scored_at": epoch(as_of)}
    for batch in [texts] if commits == 1 else _split_into_batches(texts, commits):
        store.scores.append(scorer.score(batch).withColumns(metadata_columns))


def _split_into_batches(texts: DataFrame, num_batches: int) -> list[DataFrame]:
    spark = texts.sparkSession
    staging_dir = scratch_folder(texts.sparkSession, "shares")
    batched = texts.withColumn(
        "share", F.pmod(F.xxhash64(*POST_LOOKUP_KEY), F.lit(num_batches))
    )
    batched.write.partitionBy("share").parquet(staging_dir)
    partition_dirs = [
        name
        for name in HadoopFileSystem(spark, staging_dir).names(staging_dir)
        if name.startswith("share=")
    ]
    batches = (
        spark.read.schema(texts.schema).parquet(f"{staging_dir}/{name}")
        for name in partition_dirs
    )
    return [repartition_small_input(batch, *POST_LOOKUP_KEY) for batch in batches]


def _close_run(store: Store, run_scores: DataFrame, run_id: str, as_of: int) -> None:
    metadata_columns = [
        F.lit(run_id).alias("run_id"),
        epoch(as_of).alias("completed_at"),
    ]
    store.runs.upsert(
        run_scores.agg(*metadata_columns, *scores.outcome_counts()),
        stamp="completed_at",
    )


def _open_run(
    store: Store, scorer: Scorer, run_id: str, as_of: int, commits: int
) -> int:
    """Register the run as in progress, unless it is being resumed, and return its start time."""
    if commits < 1:
        raise ValueError("commits must be at least 1")
    existing_run = store.runs.read().filter(F.col("run_id") == run_id).first()
    if existing_run is None:
        params = json.dumps(
            {"min_chars": MIN_TEXT_CHARS, **scorer.params}, sort_keys=True
        )
        new_run = store.spark.range(1, numPartitions=1).select(
            F.lit(run_id).alias("run_id"),
            F.lit(scorer.model_name).alias("model_name"),
            F.lit(scorer.model_version).alias("model_version"),
            epoch(as_of).alias("started_at"),
            F.lit(params).alias("params_json"),
        )
        store.runs.append(new_run)
        return as_of
    if existing_run.model_name != scorer.model_name:
        raise ValueError(
            f"run {run_id!r} belongs to the model {existing_run.model_name!r}"
        )
    return existing_run.started_at
