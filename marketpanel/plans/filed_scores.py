"""Maintain scores partitioned by post time, denormalized with the post columns sentiment bars need.

The source score table is partitioned by scoring time, so a bar's scores can be in any partition.
This table stores them in the partition for the bar's day. New scores are matched to their posts
through the key index. Scores for late-arriving posts stay in the first partition until the post
is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.keyed import stack
from marketpanel.plans.following import get_consumer_lock, read_incremental
from marketpanel.plans.key_index import KeyIndex
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.sources.schemas import (
    POST_LOOKUP_KEY,
    SCORES_BY_POST_TIME,
    POST_SCORES,
    POSTS,
)
from marketpanel.sources.store import Store, Table
from marketpanel.sources.versions import Progress

_MISSING_POST_TS = 0
_SCORE_COLUMNS = [
    name for name in SCORES_BY_POST_TIME.columns if name in POST_SCORES.columns
]
_POST_COLUMNS = [name for name in SCORES_BY_POST_TIME.columns if name in POSTS.columns]


def sync_scores_by_post_time(store: Store) -> Table:
    """Refresh and return the table of all successful scores, partitioned by post time."""
    target = store.table(SCORES_BY_POST_TIME)
    index = KeyIndex(store.posts)
    with get_consumer_lock(target):
        posts = read_incremental(store.posts, target)
        scores = read_incremental(store.scores, target)
        progress = {**posts.progress, **scores.progress}
        if posts.whole or scores.whole:
            enriched = _join_post_columns(store.scores.read(), store.posts.read())
            run_concurrently(
                store.spark, lambda: target.rebuild(enriched, progress), index.refresh
            )
        elif posts.rows is not None or scores.rows is not None:
            index.refresh()
            _file(target, index, posts.rows, scores.rows, progress)
    return target


def _file(
    target: Table,
    index: KeyIndex,
    posts: DataFrame | None,
    scores: DataFrame | None,
    progress: Progress,
) -> None:
    """Upsert all scores of newly written or scored posts, scanning only those posts' partitions."""
    spark = target.store.spark
    keys = stack(
        df.select(*POST_LOOKUP_KEY) for df in (posts, scores) if df is not None
    )
    locations = index.locate(keys)
    timestamps = locations.select("post_ts")
    if posts is not None:
        timestamps = timestamps.union(spark.range(1).select(epoch(_MISSING_POST_TS)))
    matched_posts, old = run_concurrently(
        spark,
        lambda: filter_by_keys(
            index.table.read_beside(locations), locations, POST_LOOKUP_KEY
        ),
        lambda: checkpoint(
            filter_by_keys(target.read_beside(timestamps), keys, POST_LOOKUP_KEY)
        ),
    )
    merged = old.select(_SCORE_COLUMNS)
    if scores is not None:
        merged = merged.union(
            scores.join(old, list(SCORES_BY_POST_TIME.key), "left_anti").select(
                _SCORE_COLUMNS
            )
        )
    new = checkpoint(_join_post_columns(merged, matched_posts))
    target.append(
        new.subtract(old), None if posts is None else old.subtract(new), progress
    )


def _join_post_columns(scores: DataFrame, posts: DataFrame) -> DataFrame:
    successful_scores = scores.filter(F.col("compound").isNotNull()).select(
        _SCORE_COLUMNS
    )
    joined = successful_scores.join(
        posts.select(_POST_COLUMNS), list(POST_LOOKUP_KEY), "left"
    )
    return joined.fillna({"post_ts": _MISSING_POST_TS}).select(
        *SCORES_BY_POST_TIME.columns
    )
