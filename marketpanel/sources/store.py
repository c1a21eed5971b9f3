"""Keyed Parquet tables, partitioned by time, with atomic appends and upserts.

An append writes only the new rows. An upsert skips unchanged rows, appends the rest, and rewrites
only the folders containing their previous versions. Writes never overwrite or delete a file, so a
DataFrame stays readable after later writes. Only one application may write to a table at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import chain
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.literals import in_int_set
from marketpanel.operators.clustering import cluster_rows, plan_clusters
from marketpanel.operators.joins import KeySet
from marketpanel.operators.keyed import get_changed_rows, conform_to_schema, stack
from marketpanel.session import checkpoint, listing_per_core
from marketpanel.settings import DAY, FOLDER_ROWS, PARTITION_DAYS
from marketpanel.sources import schemas
from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.schemas import TableSchema
from marketpanel.sources.versions import (
    EARLIEST,
    LATEST,
    Folders,
    Progress,
    Version,
    VersionLog,
    paths_in,
)

_PARTITION_COLUMN = "part"
_SMALL_FOLDER_BYTES = 256 * 1024 * 1024
_SMALL_FOLDERS = 8

Watchers = dict[str, tuple[str, Callable[["Table"], None]]]
_watchers: WeakKeyDictionary[SparkSession, Watchers] = WeakKeyDictionary()


class Store:
    """A collection of tables under one root folder.

    `partition_days` sets the partition width for new tables; existing tables keep theirs. Small
    partitions are packed into shared folders of `folder_rows` rows. The larger of a partition and
    a shared folder bounds how much data a correction rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        partition_days: int = PARTITION_DAYS,
        folder_rows: int = FOLDER_ROWS,
    ) -> None:
        if partition_days < 1:
            raise ValueError("partition_days must be at least 1")
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.partition_seconds = partition_days * DAY
        self.folder_rows = folder_rows
        self.files = HadoopFileSystem(spark, self.root)
        # Maps a label to (root, callback). The callback runs on this session's commits under root.
        self.watchers = _watchers.setdefault(spark, {})
        self._tables: dict[str, Table] = {}

        self.bars = self.table(schemas.BARS)
        self.posts = self.table(schemas.POSTS)
        self.runs = self.table(schemas.SCORING_RUNS)
        self.scores = self.table(schemas.POST_SCORES)
        self.sentiment_bars = self.table(schemas.SENTIMENT_BARS)
        self.panel = self.table(schemas.PANEL)
        self.quality_log = self.table(schemas.QUALITY_LOG)

    def table(self, shape: TableSchema) -> Table:
        return self._tables.setdefault(shape.name, Table(self, shape))


class Table:
    """A versioned table in a store. A table that was never written reads as empty.

    Write methods expect rows with unique keys and return them, read back from Parquet.
    """

    def __init__(self, store: Store, shape: TableSchema) -> None:
        self.shape = shape
        self.path = f"{store.root}/{shape.name}"
        self.store = store
        self._log = VersionLog(store.files, self.path)
        self._writer = threading.Lock()

    def read(self, notes: bool = False, since: int | None = None) -> DataFrame:
        """Read the current rows, optionally only from `since` onward, pruning older partitions."""
        version = self.version()
        if since is None:
            df = self.scan(version)
        else:
            min_partition = version.period_of(since) * version.lanes
            recent_folders = {
                part: paths
                for part, paths in version.folders.items()
                if part >= min_partition
            }
            df = self.scan(replace(version, folders=recent_folders))
            df = df.filter(F.col(self.shape.time_column) >= since)
        return df if notes or not self.shape.notes else df.drop(*self.shape.notes)

    def read_dated(self) -> DataFrame:
        """Read the current rows with `partition_date`, the UTC start date of their partition.

        Filtering on that column prunes single-partition folders without opening their files.
        """
        version = self.version()
        ref_counts = Counter(chain.from_iterable(version.folders.values()))
        dedicated, shared = (
            [p for p, n in ref_counts.items() if (n > 1) == is_shared]
            for is_shared in (False, True)
        )
        mixed_df = self._adopted(version, None).union(
            self._parquet(*self._absolute(shared))
        )
        sources = [mixed_df.withColumn(_PARTITION_COLUMN, self._partition(version))]
        if dedicated:
            partition_id = F.regexp_extract(
                "_metadata.file_path", rf"/{_PARTITION_COLUMN}=(\d+)/[^/]+$", 1
            )
            sources.append(
                self._open({0: dedicated}).withColumn(
                    _PARTITION_COLUMN, partition_id.cast("bigint")
                )
            )
        epoch_day = f"{_PARTITION_COLUMN} div {version.lanes} * {version.partition_seconds // DAY}"
        partition_date = F.expr(f"date_from_unix_date(int({epoch_day}))").alias(
            "partition_date"
        )
        return stack(sources).select(*self.shape.columns, partition_date)

    def read_spans(
        self,
        ranges_df: DataFrame,
        start_expr: str = "first",
        end_expr: str = "last",
        lane: str | None = None,
    ) -> DataFrame:
        """Read all partitions that overlap any of the time ranges, including metadata columns.

        `start_expr` and `end_expr` are SQL expressions over `ranges_df`. If `lane` is given,
        partitions of other lanes are pruned.
        """
        version = self.version()
        if self.is_blank():
            return self._parquet()
        by_start = ranges_df.groupBy(self._period(version, start_expr))
        bounds_df = by_start.agg(F.max(self._period(version, end_expr)))
        lanes = range(version.lanes)
        if lane in self.shape.lanes:
            lanes = [(self.shape.lanes.index(lane) + 1) % version.lanes]
        periods = set(
            chain.from_iterable(
                range(start, end + 1) for start, end in bounds_df.collect()
            )
        )
        return self.scan(
            version, {period * version.lanes + n for period in periods for n in lanes}
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read all rows in the time periods that `df` touches, including metadata columns."""
        return self.read_spans(df, self.shape.time_column, self.shape.time_column)

    def scan(
        self, version: Version, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a table version, optionally restricted to the given partitions."""
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        if version.adopted is None:
            return self._open(folders)
        external_df = self._adopted(version, partitions)
        return external_df.unionByName(self._open(folders)) if folders else external_df

    def version(self, version_number: int | None = None) -> Version:
        """Return a version, by default the latest. Its number is -1 if the table does not exist."""
        version = (
            self._log.latest()
            if version_number is None
            else self._log.read(version_number)
        )
        return version or Version(
            -1, self.store.partition_seconds, lanes=len(self.shape.lanes) + 1
        )

    def exists(self) -> bool:
        return self.version().number >= 0

    def is_blank(self) -> bool:
        """Return whether the table has no data files."""
        version = self.version()
        return not version.folders and version.adopted is None

    def progress(self, producer: str) -> int:
        """Return the last progress value committed by `producer`, or -1 if there is none."""
        return self.version().progress.get(producer, -1)

    def has_writes_after(self, version_number: int) -> bool:
        """Return whether any rows may have been written after the given version."""
        return self._changes_after(version_number) != []

    def rows_written_after(self, version_number: int) -> DataFrame | None:
        """Return the rows as written after the given version, or None if the changes are unknown."""
        paths = self._changes_after(version_number)
        return None if paths is None else self._parquet(*paths)

    def keys_written_after(self, version_number: int) -> DataFrame | None:
        """Return the distinct keys of `rows_written_after`."""
        changes_df = self.rows_written_after(version_number)
        return (
            None
            if changes_df is None
            else changes_df.select(*self.shape.key).distinct()
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        with self._writing() as version:
            if version.number < 0:
                self._commit(version.emptied())

    def adopt(self, parquet_path: str) -> None:
        """Initialize an empty table from valid external Parquet data without copying or modifying it."""
        with self._writing() as version:
            if version.adopted == parquet_path:
                return
            if not self.is_blank():
                raise ValueError(f"{self.path} already holds data")
            self._commit(replace(version.emptied(), adopted=parquet_path))

    def rebuild(self, df: DataFrame, progress: Progress | None = None) -> DataFrame:
        """Overwrite the table with `df` and reset all previously recorded progress."""
        with self._writing() as version:
            new_folders = self._write(df, version)
            self._commit(
                replace(
                    version.emptied(),
                    folders=new_folders,
                    progress=dict(progress or {}),
                )
            )
        return self._open(new_folders)

    def append(
        self,
        df: DataFrame,
        replacing: DataFrame | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Append `df` and, in the same commit, delete existing rows whose keys are in `replacing`.

        Only the folders containing those rows are rewritten, not their entire partitions.
        """
        with self._writing() as version:
            new_folders = self._write(df, version)
            has_deletes = replacing is not None and not self.is_blank()
            row_counts = self._sizes(replacing, version) if has_deletes else Counter()
            self._swap(version, new_folders, replacing, row_counts, progress)
        return self._appended(new_folders)

    def insert_new(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        rivals: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Insert rows whose key is not in the table yet. Existing rows are never updated.

        `rivals` narrows the key lookup: given `df`, it must return at least the matching stored keys.
        """
        key = list(self.shape.key)
        with self._writing() as version:
            existing_df = rivals(df) if rivals else self.scan(version)
            # An anti join alone would shuffle every stored key, however small the input is.
            matched_df = existing_df.join(df, key, "left_semi")
            new_folders = self._write(df.join(matched_df, key, "left_anti"), version)
            self._publish(
                version,
                version.followed_by(new_folders, new_folders, progress=progress),
            )
        return self._appended(new_folders)

    def upsert(
        self,
        df: DataFrame,
        fill: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        stamp: str | None = None,
        progress: Progress | None = None,
    ) -> DataFrame:
        """Upsert rows, updating only the columns present in `df`. See `get_changed_rows`."""

        def merge_fn(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return get_changed_rows(
                existing_df,
                incoming_df,
                self.shape.key,
                df.columns,
                fill,
                newest_by,
                stamp,
            )

        return self.merge(df, merge_fn, progress)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace the rows returned by `merge_fn(existing_df, incoming_df)`.

        The incoming rows are computed once, and only the output of `merge_fn` is written. Their
        `carry` columns are passed to `merge_fn` but not stored. `existing_df` contains every stored
        row that matches an incoming key, and may contain others.
        """
        if self.shape.time_column not in (None, *self.shape.key):
            raise ValueError(
                f"the key of {self.shape.name} does not fix a row's partition"
            )
        with self._writing() as version:
            if self.is_blank():
                new_folders, row_counts = self._write_counting(df, version)
                incoming_df = replacing = self._open(new_folders)
            else:
                incoming_df = checkpoint(conform_to_schema(df, self.shape, carry))
                incoming_counts = self._sizes(incoming_df, version)
                existing_df = self.scan(version, incoming_counts.keys())
                existing_df = KeySet(
                    incoming_df, self.shape.key, incoming_counts.total()
                ).near(existing_df)
                new_folders, row_counts = self._write_counting(
                    merge_fn(existing_df, incoming_df), version
                )
                replacing = self._open(new_folders)
            self._swap(version, new_folders, replacing, row_counts, progress)
        self._tidy(new_folders)
        return incoming_df

    def compact(self, max_small_folders: int = _SMALL_FOLDERS) -> int:
        """Compact partitions with too many small folders and return the number compacted."""

        def is_small(path: str) -> bool:
            return self.store.files.size(f"{self.path}/{path}") < _SMALL_FOLDER_BYTES

        with self._writing() as version:
            candidates = (
                item
                for item in version.folders.items()
                if len(item[1]) > max_small_folders
            )
            small_folders = {
                part: list(filter(is_small, paths)) for part, paths in candidates
            }
            to_compact = {
                p: paths
                for p, paths in small_folders.items()
                if len(paths) > max_small_folders
            }
            if to_compact:
                compacted = self._write(self._open(to_compact), version)
                self._publish(
                    version, version.followed_by({}, compacted, paths_in(to_compact))
                )
        return len(to_compact)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes. Delete them only while no job runs."""
        used = set(paths_in(self.version().folders))
        unused = []
        for name in self.store.files.names(f"{self.path}/data"):
            partition_paths = set(paths_in(self._partitions_in(f"data/{name}")))
            unused += (
                sorted(partition_paths - used)
                if partition_paths & used
                else [f"data/{name}"]
            )
        return self._absolute(unused)

    @contextmanager
    def _writing(self) -> Iterator[Version]:
        with self._writer:
            yield self.version()

    def _changes_after(self, version_number: int) -> list[str] | None:
        """Return the folders of rows written after a version, or None if any are unknown or missing."""
        current_version = self.version().number
        if version_number < 0:
            return [] if self.is_blank() else None
        changes = [
            self._log.read(n).changes
            for n in range(version_number + 1, current_version + 1)
        ]
        if None in changes:
            return None
        paths = self._absolute(chain.from_iterable(changes))
        return paths if all(map(self.store.files.exists, paths)) else None

    def _appended(self, new_folders: Folders) -> DataFrame:
        self._tidy(new_folders)
        return self._open(new_folders)

    def _tidy(self, new_folders: Folders) -> None:
        """Compact periodically, since every write adds a folder and streaming jobs write often."""
        folders = self.version().folders
        if any(len(folders[part]) % (2 * _SMALL_FOLDERS) == 0 for part in new_folders):
            self.compact()

    @staticmethod
    def _period(version: Version, time_expr: str) -> Column:
        clamped = f"least(greatest({time_expr}, {EARLIEST}), {LATEST})"
        return F.expr(f"{clamped} div {version.partition_seconds}")

    def _partition(self, version: Version) -> Column:
        if self.shape.time_column is None:
            return F.lit(0)
        period = self._period(version, self.shape.time_column)
        if version.lanes == 1:
            return period
        lane = F.find_in_set(self.shape.lane_column, F.lit(",".join(self.shape.lanes)))
        return period * version.lanes + F.coalesce(lane, F.lit(0)) % version.lanes

    def _sizes(self, df: DataFrame, version: Version) -> Counter[int]:
        """Count the rows of `df` in each table partition."""
        return Counter(
            dict(
                df.groupBy(self._partition(version).alias(_PARTITION_COLUMN))
                .count()
                .collect()
            )
        )

    def _swap(
        self,
        version: Version,
        new_folders: Folders,
        replacing: DataFrame | None,
        row_counts: Counter[int],
        progress: Progress | None,
    ) -> None:
        """Commit `new_folders` and delete the existing rows whose keys are in `replacing`.

        `row_counts` holds the per-partition counts of `replacing`. Only those partitions are scanned.
        """
        added = dict(new_folders)
        folders = []
        external_partitions = set()
        if partitions := (
            set(row_counts)
            if version.adopted
            else row_counts.keys() & version.folders.keys()
        ):
            keys = KeySet(
                conform_to_schema(replacing, self.shape),
                self.shape.key,
                row_counts.total(),
            )
            folders, external_partitions, replaced_counts = self._holders(
                version, keys, partitions
            )
        if folders or external_partitions:
            affected_df = stack(
                [
                    self._parquet(*self._absolute(folders)),
                    self._adopted(version, external_partitions),
                ]
            )
            remaining_counts = self._sizes(affected_df, version) - replaced_counts
            for part, paths in self._write_sized(
                keys.lacking(affected_df), remaining_counts, version
            ).items():
                added[part] = paths + added.get(part, [])
        self._publish(
            version,
            version.followed_by(
                new_folders, added, folders, external_partitions, progress
            ),
        )

    def _holders(
        self, version: Version, keys: KeySet, partitions: set[int]
    ) -> tuple[list[str], set[int], Counter[int]]:
        """Return the folders and external partitions containing `keys`, and match counts per partition."""
        sources = [
            self._adopted(version, partitions).withColumn(
                "_file", F.lit(None).cast("string")
            )
        ]
        if managed_folders := version.folders_of(partitions):
            sources.append(
                self._open(managed_folders).withColumn(
                    "_file", F.col("_metadata.file_path")
                )
            )
        by_file = keys.having(stack(sources)).groupBy(
            "_file", self._partition(version).alias(_PARTITION_COLUMN)
        )
        folder = F.regexp_extract(
            "_file", rf"(data/\w+/{_PARTITION_COLUMN}=\d+)/[^/]+$", 1
        )
        folders = set()
        external_partitions = set()
        row_counts = Counter()
        for path, part, count in (
            by_file.count().select(folder, _PARTITION_COLUMN, "count").collect()
        ):
            row_counts[part] += count
            if path:
                folders.add(path)
            else:
                external_partitions.add(part)
        return sorted(folders), external_partitions, row_counts

    def _absolute(self, paths: Iterable[str]) -> list[str]:
        return [f"{self.path}/{path}" for path in paths]

    def _parquet(self, *paths: str) -> DataFrame:
        reader = self.store.spark.read.schema(schemas.to_ddl(self.shape.file_columns))
        with listing_per_core(self.store.spark):
            df = reader.parquet(*paths)
        # limit(0) lets the optimizer eliminate joins and unions that involve an empty table.
        return df if paths else df.limit(0)

    def _open(self, folders: Folders) -> DataFrame:
        return self._parquet(*self._absolute(paths_in(folders)))

    def _adopted(
        self, version: Version, partitions: Collection[int] | None
    ) -> DataFrame:
        """Read external rows (see `adopt`) not yet rewritten, optionally restricted to `partitions`."""
        if version.adopted is None or partitions is not None and not partitions:
            return self._parquet()
        external_df = self._parquet(version.adopted)
        if version.rewritten:
            external_df = external_df.filter(~self._is_in(version, version.rewritten))
        if partitions is not None and self.shape.time_column:
            # A plain range predicate can be pushed down, which lets Parquet skip row groups.
            in_range = F.col(self.shape.time_column).between(
                *version.time_range(partitions)
            )
            external_df = external_df.filter(
                in_range & self._is_in(version, partitions)
            )
        return external_df

    def _is_in(self, version: Version, partitions: Collection[int]) -> Column:
        return in_int_set(self._partition(version), partitions)

    def _write(self, df: DataFrame, version: Version) -> Folders:
        return self._write_counting(df, version)[0]

    def _write_counting(
        self, df: DataFrame, version: Version
    ) -> tuple[Folders, Counter[int]]:
        """Write `df`, computing it only once, and return its folders and per-partition row counts."""
        cached_df = conform_to_schema(df, self.shape).persist()
        try:
            row_counts = self._sizes(cached_df, version)
            return self._write_sized(cached_df, row_counts, version), row_counts
        finally:
            cached_df.unpersist()

    def _write_sized(
        self, df: DataFrame, row_counts: Counter[int], version: Version
    ) -> Folders:
        """Write `df` using precomputed per-partition row counts. It must match the table schema."""
        if not row_counts:
            return {}
        folder = f"data/{uuid.uuid4().hex}"
        clusters = plan_clusters(row_counts, self.store.folder_rows, version.lanes)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition(version))
        writer = cluster_rows(
            partitioned_df,
            _PARTITION_COLUMN,
            clusters,
            self.shape.file_order,
            row_counts,
        ).write
        writer = writer.options(**self.shape.write_options).partitionBy(
            _PARTITION_COLUMN
        )
        writer.parquet(f"{self.path}/{folder}")
        folders = self._partitions_in(folder)
        return folders | {
            part: folders[cluster_id]
            for part, cluster_id in clusters.items()
            if cluster_id in folders
        }

    def _partitions_in(self, folder: str) -> Folders:
        return {
            int(name.removeprefix(f"{_PARTITION_COLUMN}=")): [f"{folder}/{name}"]
            for name in self.store.files.names(f"{self.path}/{folder}")
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _publish(self, current_version: Version, next_version: Version) -> None:
        if next_version != replace(
            current_version, number=next_version.number, changes=next_version.changes
        ):
            self._commit(next_version)

    def _commit(self, version: Version) -> None:
        self._log.publish(version)
        for root, on_write in list(self.store.watchers.values()):
            if root == self.store.root:
                on_write(self)
