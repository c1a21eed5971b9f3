"""Run streaming jobs over landing files in micro-batches.

These streams use no watermarks, which would drop late rows. State that must be retained
indefinitely is kept in the store's tables and in RocksDB, off the executor heap. Spark can replay
a batch after a restart, so each job is either idempotent or commits the batch ID in the same
atomic write as its rows.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators.keyed import stack
from marketpanel.plans.intake import quarantine_corrupt_records
from marketpanel.sources.folder import (
    CORRUPT_RECORD_COLUMN,
    DataFolder,
    drop_corrupt_records,
)
from marketpanel.sources.schemas import Schema
from marketpanel.sources.store import Store, Table

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger interval and batch size limits for a stream.

    Without an `interval` such as "1 minute", the stream processes all available files and stops.
    A batch reads at most `files_per_batch` files per source if set, otherwise `bytes_per_batch`
    across all sources. A single file that exceeds its source's share is read on its own.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 4 * 1024**3

    def share(self, num_sources: int, of: int) -> Pace:
        """Return a copy with the byte limit scaled by `num_sources / of`."""
        return replace(
            self, bytes_per_batch=max(self.bytes_per_batch * num_sources // of, 1)
        )


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's input rows by schema, with the updated state rows in `recalled`."""

    stream: str
    number: int
    rows: Mapping[Schema, DataFrame]
    recalled: DataFrame | None = None

    @property
    def progress(self) -> dict[str, int]:
        """The progress marker to pass to the write that commits this batch."""
        return {self.stream: self.number}

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        last_batch_id = table.progress(self.stream)
        if last_batch_id > self.number:
            raise RuntimeError(
                f"{table.path} is ahead of the checkpoint of {self.stream!r}"
            )
        return last_batch_id == self.number


def checkpoint_folder(store: Store, name: str) -> str:
    """Return a stream's checkpoint location, kept in the store with the tables it must match."""
    return f"{store.root}/_streams/{name}"


def start_stream(
    store: Store,
    landing: DataFolder | None,
    name: str,
    schemas: Sequence[Schema],
    process_batch: Callable[[MicroBatch], object],
    trigger_config: Pace,
    build_state: Callable[[Mapping[Schema, DataFrame]], DataFrame] | None = None,
    with_payloads: bool = True,
) -> StreamingQuery:
    """Start one query over the files of several schemas, so that its tables have a single writer.

    `build_state` defines a stateful aggregation of the payloads, whose updated rows are passed
    with each batch. Jobs that need only those rows can set `with_payloads=False`.
    """
    source_config = trigger_config.share(1, max(len(schemas), 1))
    streams = {
        s: landing.stream(
            s, source_config.files_per_batch, source_config.bytes_per_batch
        )
        for s in schemas
    }
    branches = {
        schema.name: df if with_payloads else df.dropna(subset=[CORRUPT_RECORD_COLUMN])
        for schema, df in streams.items()
        if with_payloads or CORRUPT_RECORD_COLUMN in df.columns
    }
    if build_state:
        branches["recalled"] = build_state(
            {schema: drop_corrupt_records(df) for schema, df in streams.items()}
        )
    combined = stack(
        df.select(F.struct("*").alias(branch)) for branch, df in branches.items()
    )

    def split_and_process(batch_df: DataFrame, batch_id: int) -> None:
        def select_branch(branch: str) -> DataFrame:
            return batch_df.filter(F.col(branch).isNotNull()).select(f"{branch}.*")

        try:
            # Cache the batch so that reading one branch does not recompute all the others. The
            # count is needed because state is committed only if the batch is fully consumed.
            if build_state or len(branches) > 1:
                batch_df.persist().count()
            payloads = {
                s: quarantine_corrupt_records(store, s, select_branch(s.name))
                for s in schemas
                if s.name in branches
            }
            process_batch(
                MicroBatch(
                    name,
                    batch_id,
                    payloads,
                    select_branch("recalled") if build_state else None,
                )
            )
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = combined.writeStream.outputMode("update").foreachBatch(split_and_process)
    writer = writer.option("checkpointLocation", checkpoint_folder(store, name))
    with _rocksdb_state_defaults(store.spark):
        return writer.trigger(**trigger).start()


@contextmanager
def _rocksdb_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set RocksDB defaults for a starting query, keeping existing session values."""
    with _query_start_lock:
        unset_keys = [
            name for name in _STATE_SETTINGS if spark.conf.get(name, None) is None
        ]
        for name in unset_keys:
            spark.conf.set(name, _STATE_SETTINGS[name])
        try:
            yield
        finally:
            for name in unset_keys:
                spark.conf.unset(name)
