"""Build sentiment bars from posts and scores that arrive as separate streams, in any order.

The two streams are joined in the state store, which retains the records for each post key
indefinitely. Each batch compares the previous and current state of its keys. If a post's current
score changed, the old score is retracted from the bar's tallies and the new one is added. Only
the bars whose tallies changed are then recomputed, from their daily partitions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators import tallies
from marketpanel.operators.keyed import last_per_key, stack
from marketpanel.operators.sentiment import ENGAGEMENT, assign_to_bars
from marketpanel.plans.following import read_incremental
from marketpanel.plans.sentiment import repair
from marketpanel.session import checkpoint
from marketpanel.settings import BAR_SECONDS, SCORING_MODEL
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    POST_SCORES,
    POSTS,
    Schema,
    TableSchema,
)
from marketpanel.sources.store import Store
from marketpanel.streaming.feeds import ChangeFeed, PendingRowBuffer, poll_feeds
from marketpanel.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, start_stream
from marketpanel.streaming.state import merge_totals
from marketpanel.streaming.tables import (
    LIVE_SENTIMENT,
    runs_of,
    tallies_of,
    waiting_scores_of,
)

# Post and score columns kept in state. If a post has several versions, the one that sorts first
# by these columns is used.
_STATE_COLUMNS = {
    POSTS: ("ingested_at", "asset", "post_ts", *ENGAGEMENT),
    POST_SCORES: ("scored_at", "run_id", "compound"),
}


def follow_scored_bars(
    store: Store,
    landing: DataFolder | None = None,
    pace: Pace = AVAILABLE_NOW,
    clock: Callable[[], float] = time.time,
    bar_seconds: int = BAR_SECONDS,
) -> StreamingQuery:
    """Incrementally maintain the sentiment bar table for all models, including exact medians.

    Reads posts and scores from the store and, optionally, from a `landing` folder. Once used,
    `landing` must be passed on every restart. A late post or score also corrects the velocities
    of later bars, and a score from an unregistered run is counted once the run is registered.
    Arrival order, batch boundaries, duplicates and restarts do not affect the result.
    """

    def publish(levels: DataFrame) -> None:
        repair(store, levels, int(clock()), bar_seconds)

    landing_schemas = tuple(_STATE_COLUMNS) if landing else ()
    job = _ScoredBarAggregator(store, "scored_bars", None, bar_seconds, publish)
    return job.start(landing, landing_schemas, tuple(_STATE_COLUMNS), pace)


def follow_sentiment(
    store: Store,
    landing: DataFolder,
    pace: Pace = AVAILABLE_NOW,
    model: str = SCORING_MODEL,
) -> StreamingQuery:
    """Update one model's live sentiment bars for incoming posts as their scores are stored."""

    def publish(levels: DataFrame) -> None:
        store.table(LIVE_SENTIMENT).append(
            levels.dropna(subset="post_count"), replacing=levels
        )

    job = _ScoredBarAggregator(store, "live_sentiment", model, BAR_SECONDS, publish)
    return job.start(landing, (POSTS,), (POST_SCORES,), pace)


def joined_state(posts: DataFrame, scores: DataFrame) -> DataFrame:
    """Collect all `posts` and successful `scores`, with arrival times, for each key in a batch."""
    arrival_ts = F.unix_micros(F.current_timestamp()).alias("arrived")
    post, score = (
        F.struct(*columns, arrival_ts) for columns in _STATE_COLUMNS.values()
    )
    inputs = [
        posts.select(*POST_LOOKUP_KEY, post.alias("posts")),
        scores.filter(F.col("compound").isNotNull()).select(
            *POST_LOOKUP_KEY, score.alias("scores")
        ),
    ]
    agg_exprs = (F.collect_set(side).alias(side) for side in ("posts", "scores"))
    return stack(inputs).groupBy(*POST_LOOKUP_KEY).agg(*agg_exprs)


def score_deltas(state: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the current (`sign` 1) and previously counted (`sign` -1) score per post and model.

    The `known` column of `runs` records when each run was first seen, so that retractions exactly
    match what was added.
    """
    arrival_times = F.array_union("posts.arrived", "scores.arrived")
    last_two_arrivals = F.slice(F.sort_array(arrival_times, asc=False), 1, 2)
    snapshots = state.select(
        "*", F.posexplode(last_two_arrivals).alias("age", "moment")
    )
    post = F.array_min(
        F.filter("posts", lambda version: version.arrived <= F.col("moment"))
    )
    has_multiple_scores = (F.size("scores") > 1).alias("has_rivals")
    scores = snapshots.select(
        *POST_LOOKUP_KEY,
        "age",
        "moment",
        has_multiple_scores,
        post.alias("post"),
        F.inline("scores"),
    )
    eligible = scores.join(runs, "run_id").filter(
        "post.asset IS NOT NULL AND arrived <= moment AND known <= moment"
    )
    # Posts with a single score skip deduplication to avoid a shuffle.
    multi_score = eligible.filter("has_rivals")
    single_score = eligible.filter("NOT has_rivals")
    latest = last_per_key(
        multi_score, [*POST_LOOKUP_KEY, "age", "model_name"], ["scored_at", "run_id"]
    )
    current = single_score.unionByName(latest)
    return current.selectExpr(
        "platform", "model_name", "compound", "post.*", "1 - 2 * age AS sign"
    )


class _ScoredBarAggregator:
    """Maintains a stream's tallies and passes the bars changed by each batch to `publish`."""

    def __init__(
        self,
        store: Store,
        name: str,
        model: str | None,
        bar_seconds: int,
        publish: Callable[[DataFrame], None],
    ) -> None:
        self._store = store
        self._name = name
        self._model = model
        self._bar_seconds = bar_seconds
        self._publish = publish
        self._tallies = store.table(tallies_of(name))
        self._runs = store.table(runs_of(name))
        self._waiting = store.table(waiting_scores_of(name))

    def start(
        self,
        landing: DataFolder | None,
        landing_schemas: Sequence[TableSchema],
        store_schemas: Sequence[TableSchema],
        pace: Pace,
    ) -> StreamingQuery:
        store = self._store
        num_sources = len(landing_schemas) + len(store_schemas)
        projected = {
            schema: schema.only(*POST_LOOKUP_KEY, *columns)
            for schema, columns in _STATE_COLUMNS.items()
        }
        feed_config = pace.share(1, num_sources)
        feeds = {
            s: ChangeFeed(
                store.table(s),
                projected[s].columns,
                f"{self._name}_{s.name}",
                feed_config,
            )
            for s in store_schemas
        }
        sources = [
            *feeds.values(),
            PendingRowBuffer(self._waiting, store.runs, feeds[POST_SCORES]),
        ]
        for source in sources:
            source.copy_news()

        def build_state(inputs: Mapping[Schema, DataFrame]) -> DataFrame:
            sides = {
                schema: [inputs[projected[schema]]] if schema in landing_schemas else []
                for schema in _STATE_COLUMNS
            }
            for schema, feed in feeds.items():
                sides[schema].append(feed.stream())
            return joined_state(*map(stack, sides.values()))

        schemas = [projected[schema] for schema in landing_schemas]
        landing_config = pace.share(len(landing_schemas), num_sources)
        query = start_stream(
            store,
            landing,
            self._name,
            schemas,
            self._apply,
            landing_config,
            build_state,
            False,
        )
        if pace.interval:
            poll_feeds(query, sources)
        return query

    def _apply(self, batch: MicroBatch) -> None:
        """Process a batch. A replay computes the same deltas, skips the merge and republishes."""
        matched = batch.recalled.filter("size(posts) > 0 AND size(scores) > 0")
        latest_arrival = F.array_max(F.concat("posts.arrived", "scores.arrived"))
        if (batch_ts := matched.agg(F.max(latest_arrival)).first()[0]) is None:
            return
        if not batch.is_in(self._tallies):
            self._admit_runs(batch_ts)
            self._hold_back(matched)
        runs = self._runs.read()
        runs = (
            runs
            if self._model is None
            else runs.filter(F.col("model_name") == self._model)
        )
        deltas = assign_to_bars(score_deltas(matched, runs), self._bar_seconds)
        changes = checkpoint(tallies.aggregate_tallies(deltas, F.col("sign")))
        merge_totals(self._tallies, batch, changes, tallies.merged())
        if not changes.isEmpty():
            levels = tallies.compute_changed_levels(
                self._tallies.read_beside(changes), changes
            )
            self._publish(checkpoint(levels))

    def _admit_runs(self, batch_ts: int) -> None:
        increment = read_incremental(self._store.runs, self._runs)
        if (runs := increment.rows) is not None:
            run_models = runs.select(
                "run_id", "model_name", F.lit(batch_ts).alias("known")
            ).distinct()
            self._runs.insert_new(run_models, increment.progress)

    def _hold_back(self, matched: DataFrame) -> None:
        """Buffer scores from unregistered runs, since state only emits keys that get new input."""
        scores = matched.select(*POST_LOOKUP_KEY, F.inline("scores")).drop("arrived")
        pending = scores.join(self._runs.read(), "run_id", "left_anti")
        if not pending.isEmpty():
            self._waiting.insert_new(
                last_per_key(pending, self._waiting.shape.key, ["scored_at"])
            )
