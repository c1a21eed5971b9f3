"""Streaming jobs that deduplicate posts and aggregate post volume."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators.audience import VOLUME_TOTALS, sliding_volume
from marketpanel.operators.posts import (
    POST_SOURCES,
    INGESTION_ORDER,
    PostSource,
    deduplicate_across_sources,
    normalize_payloads,
)
from marketpanel.plans.intake import quarantine_posts
from marketpanel.plans.post_table import index_and_enqueue_posts
from marketpanel.session import run_concurrently
from marketpanel.settings import Asset
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import POSTS, Schema
from marketpanel.sources.store import Store
from marketpanel.streaming.runner import AVAILABLE_NOW, MicroBatch, Pace, start_stream
from marketpanel.streaming.state import FirstArrivalDeduplicator, merge_totals
from marketpanel.streaming.tables import POST_VOLUME


def follow_posts(
    store: Store,
    landing: DataFolder,
    assets: Sequence[Asset],
    pace: Pace = AVAILABLE_NOW,
    sources: Sequence[PostSource] = POST_SOURCES,
) -> StreamingQuery:
    """Deduplicate and store posts, keeping the earliest fetched record however late it arrives.

    An out-of-order record replaces a later one written by this stream. Posts written by other
    jobs are never modified. The list of `sources` must stay the same across restarts.

    State is seeded with existing keys over as many batches as `pace` requires, using half of each
    batch's byte limit. Until seeding completes, new posts are checked against the key index.
    """
    split_config = pace.share(1, of=2)
    deduplicator = FirstArrivalDeduplicator(
        store.posts, INGESTION_ORDER, "posts", split_config
    )

    def key_by_source(
        inputs: Mapping[Schema, DataFrame],
    ) -> dict[PostSource, DataFrame]:
        return {source: inputs[source.shape] for source in sources}

    def store_posts(batch: MicroBatch) -> None:
        if not batch.is_in(store.posts):
            posts = deduplicate_across_sources(key_by_source(batch.rows), assets)
            deduplicator.store(batch, *deduplicator.contest(batch, posts))
        index_and_enqueue_posts(store)

    def process_batch(batch: MicroBatch) -> None:
        run_concurrently(
            store.spark,
            lambda: store_posts(batch),
            lambda: quarantine_posts(store, key_by_source(batch.rows)),
        )

    def build_state(inputs: Mapping[Schema, DataFrame]) -> DataFrame:
        return deduplicator.memory(normalize_payloads(key_by_source(inputs)))

    schemas = [source.shape for source in sources]
    return start_stream(
        store, landing, "posts", schemas, process_batch, split_config, build_state
    )


def follow_volume(
    store: Store, landing: DataFolder, pace: Pace = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate post counts and engagement per asset over 24-hour windows sliding by one bar."""
    input_schema = POSTS.only("asset", "post_ts", "is_original", "upvotes", "shares")
    sums = [F.sum(total).alias(total) for total in VOLUME_TOTALS]

    def process_batch(batch: MicroBatch) -> None:
        merge_totals(
            store.table(POST_VOLUME),
            batch,
            sliding_volume(batch.rows[input_schema]),
            sums,
        )

    return start_stream(store, landing, "volume", [input_schema], process_batch, pace)
