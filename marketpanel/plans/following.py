"""Incremental reads and change tracking for derived tables.

The consumer table commits the source version atomically with its own rows. It therefore picks up
writes from any job, and if a job fails between writing the two tables, the next run catches up.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.sources.store import Table
from marketpanel.sources.versions import Progress, paths_in

_consumer_locks: WeakKeyDictionary[Table, threading.Lock] = WeakKeyDictionary()


@dataclass(frozen=True)
class IncrementalBatch:
    """Source `rows` written since the consumer's last processed version, or None if there are none.

    If the increment cannot be determined, `rows` is a full snapshot and `whole` is True. Commit
    `progress` with the consumer's write.
    """

    rows: DataFrame | None
    whole: bool
    progress: Progress


def read_incremental(
    source: Table, consumer: Table, name: str | None = None
) -> IncrementalBatch:
    name = name or source.shape.name
    processed_version = consumer.progress(name)
    progress = {name: source.version().number}
    if not source.has_writes_after(processed_version):
        return IncrementalBatch(None, False, progress)
    rows = source.rows_written_after(processed_version)
    return IncrementalBatch(
        source.read(notes=True) if rows is None else rows, rows is None, progress
    )


@dataclass(frozen=True)
class ChangeSet:
    """Rows added to (`gained`) and removed from (`lost`) a source table.

    If the changes cannot be determined, `gained` is a full snapshot and `whole` is True.
    """

    gained: DataFrame
    lost: DataFrame | None
    whole: bool
    progress: Progress


def read_change_set(source: Table, consumer: Table) -> ChangeSet | None:
    """Return source changes since the consumer's last processed version, or None if unchanged.

    Unlike `read_incremental`, this includes deletes. Changes are tracked per folder, so an
    unchanged row rewritten along with a changed one appears as both removed and added.
    """
    return read_change_set_since(source, consumer.progress(source.shape.name))


def read_change_set_since(source: Table, since_version: int) -> ChangeSet | None:
    """Like `read_change_set`, but from a given source version; -1 means before the first."""
    new = source.version()
    old = source.version(since_version) if since_version >= 0 else new.emptied()
    if (old.folders, old.adopted, old.rewritten) == (
        new.folders,
        new.adopted,
        new.rewritten,
    ):
        return None
    before, after = (set(paths_in(version.folders)) for version in (old, new))
    removed = before - after
    rewritten = set(new.rewritten) - set(old.rewritten)
    progress = {source.shape.name: new.number}
    readable = all(
        source.store.files.exists(f"{source.path}/{path}") for path in removed
    )
    if not readable or source.rows_written_after(since_version) is None:
        return ChangeSet(source.scan(new), None, True, progress)

    def read_paths(paths: set[str]) -> DataFrame:
        return source.scan(replace(new, folders={0: sorted(paths)}, adopted=None))

    removed_rows = read_paths(removed).union(
        source.scan(replace(old, folders={}), rewritten)
    )
    return ChangeSet(
        read_paths(after - before),
        removed_rows if removed or rewritten else None,
        False,
        progress,
    )


def get_consumer_lock(consumer: Table) -> threading.Lock:
    """Return the lock that concurrent jobs hold from reading source changes until writing them."""
    return _consumer_locks.setdefault(consumer, threading.Lock())


class TimestampWatermark:
    """Find rows at or after a timestamp in a table that is not ordered by those timestamp columns.

    The consumer stores the maximum timestamp it has seen as a high watermark. Later timestamps can
    only appear in later writes.
    """

    def __init__(self, source: Table, consumer: Table, *columns: str) -> None:
        self._source, self._columns = source, columns
        self._news = read_incremental(
            source, consumer, f"stamps of {source.shape.name}"
        )
        self._marker = f"newest stamp of {source.shape.name}"
        self._newest = consumer.progress(self._marker)

    def since(self, start_ts: int) -> DataFrame:
        """Return the rows, as written, with any timestamp column at or after `start_ts`."""
        df = self._source.read() if start_ts <= self._newest else self._news.rows
        df = self._source.read().limit(0) if df is None else df
        return df.filter(
            " OR ".join(f"`{name}` >= {start_ts}" for name in self._columns)
        )

    def progress(self) -> Progress:
        """Return the source version and watermark to commit with the consumer's next write."""
        timestamps = [self._newest]
        if self._news.rows is not None:
            timestamps += self._news.rows.agg(*map(F.max, self._columns)).first()
        return {
            **self._news.progress,
            self._marker: max(ts for ts in timestamps if ts is not None),
        }
