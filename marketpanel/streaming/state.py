"""Streaming state: running totals in tables and per-key aggregates in Spark's state store.

State lets a batch look up its own keys without scanning a growing table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import filter_by_keys
from marketpanel.operators.keyed import stack
from marketpanel.plans.key_index import KeyIndex
from marketpanel.session import checkpoint
from marketpanel.sources.store import Table
from marketpanel.streaming.feeds import StateSeeder, is_seed_marker
from marketpanel.streaming.runner import MicroBatch, Pace


def merge_totals(
    table: Table, batch: MicroBatch, totals: DataFrame, agg_exprs: Sequence[Column]
) -> None:
    """Merge a batch's totals into a table exactly once, combining rows per key with `agg_exprs`."""
    key = list(table.shape.key)

    def combine(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.join(incoming, key, "left_semi")
            .unionByName(incoming)
            .groupBy(key)
            .agg(*agg_exprs)
        )

    if not batch.is_in(table):
        table.merge(totals, combine, batch.progress)


def aggregate_with_state(
    df: DataFrame,
    key: Sequence[str],
    *agg_exprs: Column,
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Return a stream of the running aggregates `agg_exprs` for each key present in a batch.

    The `known` column indicates whether the key appeared in an earlier batch or in `seeds`.
    """
    batch_ts = F.unix_micros(F.current_timestamp())
    timestamped = df.withColumn("_batch", batch_ts)
    if seeds is not None:
        timestamped = stack(
            [
                timestamped,
                seeds.withColumn(
                    "_batch", F.when(is_seed_marker(key), batch_ts).otherwise(0)
                ),
            ]
        )
    batch_bounds = [F.min("_batch").alias("_first"), F.max("_batch").alias("_last")]
    state = timestamped.groupBy(*key).agg(*agg_exprs, *batch_bounds).filter("_last > 0")
    return state.withColumn("known", F.col("_first") < F.col("_last")).drop(
        "_first", "_last"
    )


class FirstArrivalDeduplicator:
    """Deduplicates a table by key, keeping the first row by `order` however late it arrives.

    An existing row without a `seq` was not written by a stream and is never replaced. The table is
    read only for candidates whose key was seen before, and only in the partitions of those keys.
    """

    def __init__(
        self, table: Table, order: Sequence[str], stream: str, pace: Pace
    ) -> None:
        self._table, self._order = table, order
        self._key = list(table.shape.key)
        self._time = table.shape.time_column
        self._columns = [*self._key, self._time, *order]
        self._seeds = StateSeeder(table, self._columns, stream, pace)

    def memory(self, df: DataFrame) -> DataFrame:
        """Track each key's minimum `order` value and the time range that can contain its row."""
        masked_order = {
            name: F.when(F.col("seq").isNotNull(), F.col(name)) for name in self._order
        }
        return aggregate_with_state(
            df.select(*self._columns),
            self._key,
            F.min(F.struct(*self._order)).alias("least"),
            F.min(self._time).alias("first"),
            F.max(self._time).alias("last"),
            seeds=self._seeds.stream().withColumns(masked_order),
        )

    def contest(
        self, batch: MicroBatch, candidates: DataFrame, *extra_columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return candidates that are new or precede their stored row, and the rows they replace.

        Replaced rows include their key, time and `order` columns, plus `extra_columns`.
        """
        key, sort_key = self._key, F.struct(*self._order)
        earliest = checkpoint(
            candidates.join(batch.recalled, key).filter(sort_key == F.col("least"))
        )
        lookup_keys = earliest.filter("known").select(*key, "first", "last")
        if (
            unseeded := self._seeds.unseen(batch)
        ) is not None and not earliest.isEmpty():
            if self._seeds.is_loading_history():
                unseeded = KeyIndex(self._table).near(earliest)
            conflicts = filter_by_keys(unseeded, earliest, key).select(
                *key, self._time, self._time
            )
            lookup_keys = checkpoint(lookup_keys.union(conflicts))
        earliest = earliest.select(*candidates.columns)
        partition_rows = self._table.read_spans(lookup_keys).select(
            *self._columns, *extra_columns
        )
        if lookup_keys.isEmpty():
            return earliest, partition_rows
        existing = checkpoint(filter_by_keys(partition_rows, lookup_keys, key))
        precedes_existing = F.col("rival.seq").isNotNull() & (sort_key < F.col("rival"))
        joined = earliest.join(
            existing.select(*key, sort_key.alias("rival")), key, "left"
        )
        to_insert = joined.filter(F.col("rival").isNull() | precedes_existing).drop(
            "rival"
        )
        return to_insert, existing.join(to_insert, key, "left_semi")

    def store(
        self, batch: MicroBatch, to_insert: DataFrame, to_replace: DataFrame
    ) -> None:
        self._table.append(to_insert, to_replace, self._seeds.progress(batch))
