"""Change feeds that stream a store table's existing rows, then its changes, in bounded batches."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketpanel.operators.joins import join_lookup
from marketpanel.sources.folder import UNLIMITED_FILE_AGE
from marketpanel.sources.schemas import to_ddl
from marketpanel.sources.store import Table
from marketpanel.sources.versions import Progress
from marketpanel.streaming.runner import MicroBatch, Pace

log = logging.getLogger(__name__)

# Upper bound on the size of a row of keys and numbers, used to fit each file within one batch.
_ROW_BYTES = 256
_POLL_SECONDS = 1.0
# No upstream service issues IDs with this prefix.
_SEED_MARKER_PREFIX = "\0seeded up to "


class ChangeFeed:
    """Copies selected columns of a table's newly written rows to a streaming file source.

    Delivery is at-least-once: a restart may copy rows twice, so the stream must tolerate duplicates.
    """

    def __init__(
        self, table: Table, columns: Sequence[str], name: str, pace: Pace
    ) -> None:
        self._table = table
        self._columns = list(columns)
        self._pace = pace
        self._folder = f"{table.store.root}/_seeds/{name}"
        version_files = table.store.files.names(f"{self._folder}.versions")
        # `_copied` is the last version copied; `_covered` is the latest with nothing left to copy.
        self._copied = self._covered = max(
            map(int, filter(str.isdigit, version_files)), default=-1
        )

    def stream(self) -> DataFrame:
        schema = to_ddl(
            {name: self._table.shape.file_columns[name] for name in self._columns}
        )
        options = {
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": self._pace.bytes_per_batch,
        }
        reader = self._table.store.spark.readStream.options(**options)
        return reader.schema(schema).parquet(f"{self._folder}/*")

    def copy_news(self) -> None:
        current_version = self._table.version().number
        if (changes_df := self._written_after(self._covered)) is not None:
            self._copy(changes_df, current_version)
            self._table.store.files.publish_text(
                f"{self._folder}.versions/{current_version}", ""
            )
            self._copied = current_version
        self._covered = max(self._covered, current_version)

    def repeat(self, df: DataFrame) -> None:
        """Replay the given rows through the stream."""
        self._copy(df.select(self._columns), max(self._copied, 0))

    def _copy(self, df: DataFrame, version: int) -> None:
        records_per_file = max(self._pace.bytes_per_batch // _ROW_BYTES, 1)
        folder = f"{self._folder}/{version}-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", records_per_file).parquet(folder)

    def _written_after(self, version: int) -> DataFrame | None:
        if not self._table.has_writes_after(version):
            return None
        changes_df = self._table.rows_written_after(version)
        return (
            self._table.read(notes=True) if changes_df is None else changes_df
        ).select(self._columns)


class StateSeeder(ChangeFeed):
    """Seeds a stream's state from its own sink table and tracks which rows are not loaded yet.

    Every copy ends with a seed marker. Files are streamed oldest first, so once a marker arrives,
    the state contains all rows up to its version. The stream commits this version with its writes.
    """

    def __init__(
        self, table: Table, columns: Sequence[str], stream_name: str, pace: Pace
    ) -> None:
        super().__init__(table, columns, stream_name, pace)
        self._marker = f"{stream_name} knows {table.shape.name}"
        self._loaded = table.progress(self._marker)
        self._covered = max(self._covered, self._loaded)
        self.copy_news()

    def unseen(self, batch: MicroBatch) -> DataFrame | None:
        """Return the rows that may be missing from the batch's state, or None. Call once per batch."""
        if self._loaded < self._copied:
            markers_df = batch.recalled.filter(is_seed_marker(self._columns)).select(
                self._columns[0]
            )
            versions = (
                int(marker.removeprefix(_SEED_MARKER_PREFIX))
                for (marker,) in markers_df.collect()
            )
            self._loaded = max([self._loaded, *versions])
        if self._loaded >= self._copied:
            self._loaded = self._covered
        unseen_df = self._written_after(self._loaded)
        # An available-now stream has already listed its files and would miss a new copy.
        if self._pace.interval:
            self.copy_news()
        return unseen_df

    def is_loading_history(self) -> bool:
        return self._loaded < 0

    def progress(self, batch: MicroBatch) -> Progress:
        """Return the progress to commit with the batch's write, whose rows are already in state."""
        if not self._table.has_writes_after(self._covered):
            self._covered = self._table.version().number + 1
            if self._loaded >= self._copied:
                self._loaded = self._covered
        return {**batch.progress, self._marker: self._loaded}

    def _copy(self, df: DataFrame, version: int) -> None:
        super()._copy(df, version)
        marker = F.lit(f"{_SEED_MARKER_PREFIX}{version}").alias(self._columns[0])
        super()._copy(df.sparkSession.range(1, numPartitions=1).select(marker), version)


class PendingRowBuffer:
    """Buffers rows until the row they reference arrives in `parent_table`, then replays them.

    Rows are deleted only after being replayed, so a restart may duplicate them but never loses them.
    """

    def __init__(
        self, pending_table: Table, parent_table: Table, feed: ChangeFeed
    ) -> None:
        self._waiting = pending_table
        self._awaited = parent_table
        self._feed = feed
        self._compared: tuple[int, int] | None = None

    def copy_news(self) -> None:
        versions = self._waiting.version().number, self._awaited.version().number
        if versions != self._compared and not self._waiting.is_blank():
            join_key = list(self._awaited.shape.key)
            matched_df = join_lookup(
                self._waiting.read(), self._awaited.read().select(join_key), join_key
            )
            if not matched_df.isEmpty():
                self._feed.repeat(matched_df)
                self._waiting.append(matched_df.limit(0), replacing=matched_df)
        self._compared = versions


def is_seed_marker(key_columns: Sequence[str]) -> Column:
    """Return a predicate for seed markers, which the stateful operator must emit to its batch."""
    return F.col(key_columns[0]).startswith(_SEED_MARKER_PREFIX)


def poll_feeds(
    query: StreamingQuery, feeds: Sequence[ChangeFeed | PendingRowBuffer]
) -> None:
    """Forward other jobs' writes to the stream while it is active, even if no input files arrive."""

    def poll() -> None:
        while query.isActive:
            try:
                for feed in feeds:
                    feed.copy_news()
            except Exception:
                log.exception("stored rows did not reach the stream; trying again")
            time.sleep(_POLL_SECONDS)

    threading.Thread(target=poll, name="stream feeds", daemon=True).start()
