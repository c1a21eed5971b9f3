"""Shared query helpers: the default as-of time, snapshot readers and scratch stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators.assets import collect_tracked_assets
from marketpanel.operators.bars import filter_by_market
from marketpanel.operators.scores import scored_posts
from marketpanel.plans.coverage import TableSummary
from marketpanel.session import scratch_folder
from marketpanel.settings import Asset
from marketpanel.sources import schemas
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import Schema, TableSchema
from marketpanel.sources.store import Store

# Default as-of time for queries: 2024-07-01 10:00 UTC.
AS_OF = 1_719_828_000


class Snapshot(DataFolder):
    """A data folder containing exported tables and raw payloads.

    If the folder is also a store root, reads fall back to its current tables for missing exports.
    """

    def read(self, schema: Schema) -> DataFrame:
        store_schema = schemas.PANEL if schema is schemas.PRIOR_PANEL else schema
        if isinstance(store_schema, TableSchema) and not self.holds(schema):
            table = Store(self.spark, self.root).table(store_schema)
            if table.exists():
                return table.read()
        return super().read(schema)

    def assets(self) -> list[Asset]:
        return collect_tracked_assets(self.read(schemas.ASSET_UNIVERSE))

    def bars(self) -> DataFrame:
        return self.read(schemas.BARS)

    def study_bars(self) -> DataFrame:
        return filter_by_market(self.bars())

    def posts(self) -> DataFrame:
        return self.read(schemas.POSTS)

    def panel(self) -> DataFrame:
        return self.read(schemas.PRIOR_PANEL)

    def scored_posts(self, model: str | None = None) -> DataFrame:
        scores = self.read(schemas.POST_SCORES)
        runs = self.read(schemas.SCORING_RUNS)
        return scored_posts(self.posts(), scores, runs, model)

    def summary(self, summary: TableSummary) -> DataFrame:
        """Compute the summary from the export, falling back to the store's maintained totals."""
        export_schema = _get_export_schema(summary.shape)
        store = Store(self.spark, self.root)
        if not self.holds(export_schema) and store.table(summary.shape).exists():
            return summary.of(store)
        return summary.counted(self.read(export_schema))

    def export_of(self, table: TableSchema) -> str:
        return self.path(_get_export_schema(table))


def create_scratch_store(
    spark: SparkSession, data_dir: str, *tables: TableSchema
) -> tuple[Store, Snapshot]:
    """Create a store with `tables` seeded from snapshot exports, and return `(store, snapshot)`."""
    store = Store(spark, scratch_folder(spark, "store"))
    snapshot = Snapshot(spark, data_dir)
    for table in tables:
        store.table(table).adopt(snapshot.export_of(table))
    return store, snapshot


def _get_export_schema(table: TableSchema) -> Schema:
    return schemas.PRIOR_PANEL if table is schemas.PANEL else table
