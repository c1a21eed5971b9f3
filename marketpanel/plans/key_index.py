"""Secondary index for looking up posts or their scores by key in time-partitioned tables.

The index is a narrow table of keys and timestamps, sorted by key and written in small Parquet
pages. Key predicates are pushed down to the page statistics, so a lookup reads about one page per
key regardless of store size. The timestamps then identify the partitions that hold the full rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.key_ranges import build_key_range_filter
from marketpanel.plans.following import get_consumer_lock, read_incremental
from marketpanel.session import checkpoint
from marketpanel.sources.schemas import POST_LOOKUP_KEY, TableSchema
from marketpanel.sources.store import Table

# Reading a single page loads all of its row group's page statistics and any dictionary.
_INDEX_PARQUET_OPTIONS = {
    "parquet.page.row.count.limit": "512",
    "parquet.block.row.count.limit": "32768",
    "parquet.enable.dictionary": "false",
}


def build_index_shape(schema: TableSchema) -> TableSchema:
    """Build the schema of a table's index, which holds each row's post key and timestamp."""
    key = tuple(name for name in POST_LOOKUP_KEY if name in schema.key)
    columns = {name: schema.file_columns[name] for name in (*key, schema.time_column)}
    return TableSchema(
        f"{schema.name}_keys", columns, key, key, write_options=_INDEX_PARQUET_OPTIONS
    )


class KeyIndex:
    """A secondary index on a table's key. Only `refresh` and `merge_runs` write to the store.

    Lookups are correct even if the index is stale or missing, as unindexed rows are also scanned.
    """

    def __init__(self, table: Table) -> None:
        self.table = table
        self.entries = table.store.table(build_index_shape(table.shape))
        self._key, self._columns = list(self.entries.shape.key), list(
            self.entries.shape.columns
        )

    def refresh(self) -> None:
        """Append a sorted run of the keys written since the last refresh."""
        with get_consumer_lock(self.entries):
            unindexed = read_incremental(self.table, self.entries)
            if unindexed.rows is not None:
                write = self.entries.rebuild if unindexed.whole else self.entries.append
                write(unindexed.rows.select(self._columns), progress=unindexed.progress)

    def merge_runs(self) -> None:
        """Compact all sorted runs into one.

        Small runs are compacted automatically, but large ones remain and add reads to each lookup.
        """
        with get_consumer_lock(self.entries):
            version = self.entries.version()
            if any(len(runs) > 1 for runs in version.folders.values()):
                self.entries.rebuild(self.entries.read(), version.progress)

    def near(self, keys: DataFrame) -> DataFrame:
        """Return keys and timestamps of all rows matching `keys`, possibly with false positives."""
        unindexed = read_incremental(self.table, self.entries)
        if unindexed.whole or self.entries.is_blank():
            return self.table.read(notes=True).select(self._columns)
        entries = self.entries.read()
        if unindexed.rows is not None:
            entries = entries.union(unindexed.rows.select(self._columns))
        return entries.filter(build_key_range_filter(keys, self._key[0]))

    def locate(self, keys: DataFrame) -> DataFrame:
        """Return each stored key in `keys` with all current and past timestamps of its rows."""
        return checkpoint(self.near(keys).join(keys, self._key, "left_semi"))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Read the full rows for `keys`, scanning only the partitions that contain them."""
        locations = self.locate(keys)
        df = self.table.read_beside(locations).select(*self.table.shape.columns)
        return df if locations.isEmpty() else filter_by_keys(df, locations, self._key)
