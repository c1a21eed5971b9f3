"""Replay a snapshot by copying its rows unchanged to a new landing folder in batches."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column

from marketpanel.session import scratch_folder, run_concurrently
from marketpanel.sources.folder import DataFolder
from marketpanel.sources.schemas import Schema


class Replay(DataFolder):
    """A landing folder in the shared scratch space, populated from a snapshot."""

    def __init__(self, snapshot: DataFolder) -> None:
        super().__init__(snapshot.spark, scratch_folder(snapshot.spark, "landing"))
        self._snapshot = snapshot

    def land(self, batch_filters: Mapping[Schema, Column]) -> None:
        """Append the snapshot rows matching each dataset's filter as new Parquet files."""

        def append_rows(schema: Schema, condition: Column) -> None:
            df = self._snapshot.read(schema).filter(condition)
            df.write.mode("append").parquet(f"{self.root}/{schema.name}.parquet")

        run_concurrently(
            self.spark, *(partial(append_rows, *item) for item in batch_filters.items())
        )
