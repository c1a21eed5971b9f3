"""Quarantine records that cannot be stored, so that no input is silently dropped."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.candles import rejected_candles
from marketpanel.operators.posts import PostSource, get_rejected_payloads
from marketpanel.session import checkpoint
from marketpanel.sources.folder import (
    CORRUPT_RECORD_COLUMN,
    DataFolder,
    drop_corrupt_records,
)
from marketpanel.sources.schemas import (
    REJECTED_CANDLES,
    REJECTED_POSTS,
    REJECTED_ROWS,
    Schema,
)
from marketpanel.sources.store import Store, Table


def read_payloads(store: Store, landing: DataFolder, schema: Schema) -> DataFrame:
    """Read the landed payloads for a schema, quarantining corrupt records."""
    return quarantine_corrupt_records(store, schema, landing.deliveries(schema))


def quarantine_corrupt_records(
    store: Store, schema: Schema, raw_df: DataFrame
) -> DataFrame:
    """Quarantine records that could not be parsed and return the rest."""
    if CORRUPT_RECORD_COLUMN in raw_df.columns:
        corrupt = (
            raw_df.select(F.col(CORRUPT_RECORD_COLUMN).alias("payload"))
            .dropna()
            .distinct()
        )
        metadata = {
            "source_table": F.lit(schema.name),
            "reject_reason": F.lit("unreadable"),
        }
        store.table(REJECTED_ROWS).insert_new(corrupt.withColumns(metadata))
    return drop_corrupt_records(raw_df)


def quarantine_candles(store: Store, pages: DataFrame) -> DataFrame:
    """Quarantine the invalid candles in `pages` and return the newly quarantined rows."""
    return _write_new_rejects(store.table(REJECTED_CANDLES), rejected_candles(pages))


def quarantine_posts(
    store: Store, payloads: Mapping[PostSource, DataFrame]
) -> DataFrame:
    """Quarantine invalid post payloads and return the newly quarantined rows."""
    return _write_new_rejects(
        store.table(REJECTED_POSTS), get_rejected_payloads(payloads)
    )


def count_rejects(store: Store) -> DataFrame:
    """Count quarantined records per source and reject reason."""
    keys = ["source_table", "reject_reason"]
    candles = (
        store.table(REJECTED_CANDLES).read().withColumn(keys[0], F.lit("candle_pages"))
    )
    posts, rows = (
        store.table(schema).read() for schema in (REJECTED_POSTS, REJECTED_ROWS)
    )
    rejected = (
        candles.select(*keys).union(posts.select(*keys)).union(rows.select(*keys))
    )
    return rejected.groupBy(*keys).agg(F.count("*").alias("rejected"))


def filter_by_values(
    df: DataFrame, column: str, values: Sequence[str] | None
) -> DataFrame:
    """Return the rows whose `column` is in `values`, or all rows if `values` is None."""
    return df if values is None else df.filter(F.col(column).isin(list(values)))


def _write_new_rejects(table: Table, rejects: DataFrame) -> DataFrame:
    """Insert new rejects, checkpointing them because deduplication reads them several times."""
    candidates = rejects if table.is_blank() else checkpoint(rejects)
    return table.insert_new(candidates, rivals=table.read_beside)
