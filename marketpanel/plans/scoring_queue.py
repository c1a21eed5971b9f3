"""Per-model queue tables holding unscored posts and their text.

A post that meets the minimum length is pending for a model until that model scores it. Ingestion
enqueues new posts, and a scoring run reads only the queue. Its cost therefore scales with the
number of pending posts, even when a few repeatedly failing posts span years of the post table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.text import long_enough
from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.keyed import first_per_key, stack
from marketpanel.operators.scores import attempts
from marketpanel.plans.following import (
    IncrementalBatch,
    get_consumer_lock,
    read_incremental,
)
from marketpanel.plans.key_index import KeyIndex
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.sources.schemas import POST_LOOKUP_KEY, TableSchema, typed_columns
from marketpanel.sources.store import Store

_QUEUE_FOLDER = "pending_posts"
_COLUMNS = {
    **typed_columns("string", *POST_LOOKUP_KEY, "text_body"),
    "failed_runs": "array<string>",
}
_KEY = list(POST_LOOKUP_KEY)


class ScoringQueue:
    """The scoring queue for one model. Created on first `sync`, independent of other models."""

    def __init__(self, store: Store, model_name: str) -> None:
        self.store, self.model_name = store, model_name
        # Hex-encode the model name so that it is always a valid directory name.
        table_name = f"{_QUEUE_FOLDER}/model-{model_name.encode().hex()}"
        self.table = store.table(
            TableSchema(table_name, _COLUMNS, POST_LOOKUP_KEY, POST_LOOKUP_KEY)
        )

    def pending(self, run_id: str | None = None) -> DataFrame:
        """Return queued posts with their `failed_runs`, excluding any that failed in `run_id`."""
        queued = self.table.read()
        return (
            queued
            if run_id is None
            else queued.filter(~F.array_contains("failed_runs", run_id))
        )

    def sync(self) -> None:
        """Enqueue new posts and apply the scoring results written since the last sync."""
        with get_consumer_lock(self.table):
            sources = (self.store.posts, self.store.scores)
            for source in sources:
                source.create()
            posts, scores = (read_incremental(source, self.table) for source in sources)
            if posts.whole or scores.whole or not self.table.exists():
                update = self._catch_up
            elif posts.rows is not None or scores.rows is not None:
                update = self._advance
            else:
                return
            index = KeyIndex(self.store.scores)
            run_concurrently(
                self.store.spark, lambda: update(posts, scores), index.refresh
            )

    def _catch_up(self, posts: IncrementalBatch, scores: IncrementalBatch) -> None:
        """Rebuild the queue, filtering by key first to avoid shuffling the text of scored posts."""
        all_posts = self.store.posts.read()
        history = self._attempts(self.store.scores.read())
        candidates = all_posts.filter(long_enough("text_body"))
        if not self.store.scores.is_blank():
            unscored = all_posts.join(
                history.filter("compound IS NOT NULL"), _KEY, "left_anti"
            )
            candidates = filter_by_keys(candidates, unscored, _KEY)
        failures = history.filter("compound IS NULL")
        self.table.rebuild(
            _filter_unscored(candidates, failures),
            {**posts.progress, **scores.progress},
        )

    def _advance(self, posts: IncrementalBatch, scores: IncrementalBatch) -> None:
        progress = {**posts.progress, **scores.progress}
        queued = self.table.read()
        new_posts = (
            queued.limit(0) if posts.rows is None else self._arrivals(posts.rows)
        )
        if (
            scores.rows is None
            or (new_attempts := self._attempts(scores.rows)).isEmpty()
        ):
            self.table.insert_new(new_posts, progress)
        else:
            history = stack(
                [
                    new_attempts,
                    queued.select(*_KEY, F.explode("failed_runs").alias("run_id")),
                ]
            )
            parts = [
                _filter_unscored(queued, history),
                new_posts.join(queued, _KEY, "left_anti"),
            ]
            self.table.rebuild(stack(parts), progress)

    def _arrivals(self, new_posts: DataFrame) -> DataFrame:
        """Convert new posts to queue rows, allowing for external scores that arrived first."""
        candidates = new_posts.filter(long_enough("text_body")).select(
            *_KEY, "text_body", "ingested_at"
        )
        candidates = checkpoint(first_per_key(candidates, _KEY, ["ingested_at"]))
        return _filter_unscored(
            candidates, self._attempts(KeyIndex(self.store.scores).fetch(candidates))
        )

    def _attempts(self, scores: DataFrame) -> DataFrame:
        return attempts(scores, self.store.runs.read(), self.model_name)


def list_queues(store: Store) -> list[ScoringQueue]:
    """Return all existing scoring queues in the store."""
    folders = store.files.names(f"{store.root}/{_QUEUE_FOLDER}")
    model_names = (
        bytes.fromhex(folder.removeprefix("model-")).decode() for folder in folders
    )
    return [
        queue
        for name in model_names
        if (queue := ScoringQueue(store, name)).table.exists()
    ]


def _filter_unscored(posts: DataFrame, history: DataFrame) -> DataFrame:
    outcomes = history.groupBy(_KEY).agg(
        (F.count("compound") > 0).alias("scored"),
        F.sort_array(F.collect_set("run_id")).alias("runs"),
    )
    unscored = posts.join(outcomes, _KEY, "left").filter(
        ~F.col("scored").eqNullSafe(True)
    )
    return unscored.select(
        *_KEY, "text_body", F.coalesce("runs", F.array()).alias("failed_runs")
    )
