"""Track which landed files each batch job has consumed.

The ledger records each file's name, size and modification time. A file is therefore picked up
whenever it lands, regardless of its age or that of its rows, and is reprocessed if a collector
rewrites it. Landed files are never moved or modified. A job records its files only after its
writes, which are idempotent by key, so a retry rereads them without creating duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators.keyed import stack
from marketpanel.session import checkpoint
from marketpanel.sources.folder import FILE_METADATA_EXPRS, DataFolder
from marketpanel.sources.schemas import CONSUMED_FILES, Schema
from marketpanel.sources.store import Store

# Above this many new files, filter by the oldest one's modification time instead of by name.
# This may reread some consumed files.
NAMED_FILES = 10_000
# Name of the job that loads all payloads for every schema.
FULL_LOAD_JOB = "everything"

_MIN_TIMESTAMP = -(2**63)


class NewFiles(DataFolder):
    """A view of a landing folder that excludes files `job` has consumed, unless `again` is set.

    The job name must include every setting that affects which payloads it stores. If the job only
    loads payloads from `since` onwards, a run with an earlier `since` rereads the files.
    Files are selected by a filter on `_metadata`, so consumed ones are listed but never opened.
    """

    def __init__(
        self,
        store: Store,
        landing: DataFolder,
        job: str,
        since: int = _MIN_TIMESTAMP,
        again: bool = False,
    ) -> None:
        super().__init__(landing.spark, landing.root)
        self._landing = landing
        self._ledger = store.table(CONSUMED_FILES)
        self._job = job
        self._since = since
        self._again = again
        self._found: dict[Schema, tuple[DataFrame, Column | None]] = {}

    def has_news(self, shape: Schema) -> bool:
        """Return whether the schema has any unconsumed files."""
        return self.holds(shape) and self._find(shape)[1] is not None

    def deliveries(self, shape: Schema, traced: bool = False) -> DataFrame:
        # Snapshot the file list first, so that every file marked as consumed has also been read.
        _, is_new = self._find(shape)
        df = self._landing.deliveries(shape, traced=True)
        if not self._again:
            df = df.limit(0) if is_new is None else df.filter(is_new)
        return df if traced else df.drop(*FILE_METADATA_EXPRS)

    def consume(self, still_needed: DataFrame | None = None) -> None:
        """Mark the files read as consumed, except those in the `file` column of `still_needed`."""
        listings = [
            files for files, is_new in self._found.values() if is_new is not None
        ]
        if listings:
            files = stack(listings)
            if still_needed is not None:
                files = files.join(
                    still_needed.select("file").distinct(), "file", "left_anti"
                )
            metadata = {"job": F.lit(self._job), "since": epoch(self._since)}
            self._ledger.append(files.withColumns(metadata))

    def _find(self, shape: Schema) -> tuple[DataFrame, Column | None]:
        """Return a schema's new files and a file metadata predicate that selects them, if any."""
        if shape not in self._found:
            covers_run = (F.col("job") == self._job) & (F.col("since") <= self._since)
            consumed = self._ledger.read().filter(covers_run)
            listing = self._landing.files(shape)
            files = checkpoint(listing.join(consumed, ["file", "edition"], "left_anti"))
            oldest = files.orderBy("modified").limit(NAMED_FILES + 1).collect()
            if len(oldest) > NAMED_FILES:
                is_new = F.col("modified") >= oldest[0].modified
            else:
                is_new = (
                    F.col("file").isin([row.file for row in oldest]) if oldest else None
                )
            self._found[shape] = files, is_new
        return self._found[shape]


@contextmanager
def consuming(
    store: Store,
    landing: DataFolder,
    job: str,
    since: int = _MIN_TIMESTAMP,
    again: bool = False,
) -> Iterator[NewFiles]:
    """Yield the job's new files and mark them as consumed if the block exits without an error."""
    files = NewFiles(store, landing, job, since, again)
    yield files
    files.consume()
