"""Insert posts and keep the post key index and per-model scoring queues in sync."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketpanel.plans.key_index import KeyIndex
from marketpanel.plans.scoring_queue import list_queues
from marketpanel.session import run_concurrently
from marketpanel.sources.schemas import POSTS
from marketpanel.sources.store import Store


def insert_posts(store: Store, posts: DataFrame) -> DataFrame:
    """Insert and return the posts with new keys. Stored posts are immutable.

    `posts` must have unique keys. It is evaluated more than once, so it should be cheap to compute.
    """
    incoming = posts.select(*POSTS.columns)
    inserted = store.posts.insert_new(incoming, rivals=KeyIndex(store.posts).near)
    index_and_enqueue_posts(store)
    return inserted.select(*POSTS.columns)


def index_and_enqueue_posts(store: Store) -> None:
    """Index the posts stored since the last call, and enqueue them for every model."""
    sync_tasks = (queue.sync for queue in list_queues(store))
    run_concurrently(store.spark, KeyIndex(store.posts).refresh, *sync_tasks)
