"""Create a store, load historical data into it and register its SQL views."""

from __future__ import annotations

import logging
import re
import threading
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.bars import latest_per_asset
from marketpanel.operators.coverage import panel_coverage
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import conform_input, first_per_key, is_storable, stack
from marketpanel.operators.panel import clean_rows
from marketpanel.plans.coverage import LATEST_BARS, PANEL_COVERAGE
from marketpanel.plans.post_table import insert_posts
from marketpanel.session import run_concurrently
from marketpanel.settings import STUDY_MARKET, Market
from marketpanel.sources.schemas import (
    BARS,
    PANEL,
    POSTS,
    REJECTED_ROWS,
    STORE_TABLES,
    TableSchema,
)
from marketpanel.sources.store import Store, Table
from marketpanel.sources.versions import Progress

log = logging.getLogger(__name__)

VIEWS = {
    "v_latest_ohlcv": (BARS, latest_per_asset),
    "v_clean_panel": (PANEL, clean_rows),
    "v_coverage_summary": (PANEL, panel_coverage),
}
# In SQL, these views read from materialized aggregates when the store has them.
_SUMMARIES = {"v_latest_ohlcv": LATEST_BARS, "v_coverage_summary": PANEL_COVERAGE}

_MARKET_KEY_PREFIX = "market "
_NAME_FILE = "_name"
# A table and its aggregates may be written concurrently. The latest read must be registered last.
_view_lock = threading.Lock()


def create_tables(store: Store) -> None:
    """Create the tables that do not exist yet."""
    for schema in STORE_TABLES:
        store.table(schema).create()


def set_store_name(store: Store, name: str) -> None:
    """Set the store's permanent name, which prefixes its tables and views in SQL."""
    if not re.fullmatch("[a-z][a-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not made of lower-case letters, digits and underscores"
        )
    if (existing_name := _read_store_name(store)) is None:
        store.files.publish_text(f"{store.root}/{_NAME_FILE}", name)
    elif existing_name != name:
        raise ValueError(f"the store is already named {existing_name!r}")


def register_views(store: Store, name: str | None = None) -> None:
    """Register the tables and views for `spark.sql` as temp views named `<name>_<object>`.

    `name` defaults to the store's name and cannot be used by another store. Unnamed stores share
    the unprefixed view names, which point to the most recently registered store.

    The views refresh on every write in this session. Call this again to pick up writes from another
    application. Each table also gets a `<table>_dated` view with a `partition_date` to filter by.
    """
    prefix = _get_view_prefix(store, name)
    watcher = (store.root, partial(_refresh_table_views, prefix=prefix))
    if (
        prefix
        and (registered_root := store.watchers.setdefault(prefix, watcher)[0])
        != store.root
    ):
        raise ValueError(
            f"the names {prefix}* already show the store at {registered_root}"
        )
    store.watchers[prefix] = watcher
    for schema in STORE_TABLES:
        _refresh_table_views(store.table(schema), prefix)


def unregister_views(store: Store, name: str | None = None) -> None:
    """Drop the temp views created by `register_views` if they point to this store."""
    prefix = _get_view_prefix(store, name)
    if store.watchers.get(prefix, [None])[0] == store.root:
        del store.watchers[prefix]
        table_views = [
            schema.name + suffix for schema in STORE_TABLES for suffix in ("", "_dated")
        ]
        for view_name in (*table_views, *VIEWS):
            store.spark.catalog.dropTempView(prefix + view_name)


def read_tables_and_views(store: Store) -> dict[str, DataFrame]:
    """Return the current rows of every table and view, keyed by name."""
    tables = {schema.name: store.table(schema).read() for schema in STORE_TABLES}
    return tables | {
        name: build_view(tables[schema.name])
        for name, (schema, build_view) in VIEWS.items()
    }


def validate_panel_market(store: Store, market: Market) -> Progress:
    """Check that `market` matches the panel's, and return the progress entry to commit on write.

    The panel's key has no exchange or interval, so a second market would overwrite the first.
    Existing rows with no recorded market are assumed to belong to the study market.
    """

    def format_market_key(m: Market) -> str:
        return f"{_MARKET_KEY_PREFIX}{m.exchange} {m.interval}"

    default_key = format_market_key(market if store.panel.is_blank() else STUDY_MARKET)
    current_key = next(
        (k for k in store.panel.version().progress if k.startswith(_MARKET_KEY_PREFIX)),
        default_key,
    )
    if current_key != format_market_key(market):
        raise ValueError(
            f"the panel holds the {current_key}; use another store for the {format_market_key(market)}"
        )
    return {current_key: 0}


def initialize(
    store: Store,
    history: Mapping[TableSchema, DataFrame] | None = None,
    market: Market = STUDY_MARKET,
    name: str | None = None,
) -> None:
    """Create the store and load any history. Idempotent: a rerun neither adds nor removes rows."""
    if name is not None:
        set_store_name(store, name)
    create_tables(store)
    load_tasks = (
        partial(load_history, store, *export, market)
        for export in (history or {}).items()
    )
    run_concurrently(store.spark, *load_tasks)
    register_views(store)


def load_history(
    store: Store, shape: TableSchema, history: DataFrame, market: Market = STUDY_MARKET
) -> None:
    """Insert exported rows into a table, conformed to its declared columns, types and defaults.

    A row is quarantined if a value cannot be cast, a required column is null or a different row
    already has its key. When loading the panel, `market` is recorded as its market.
    """
    table = store.table(shape)
    progress = validate_panel_market(store, market) if shape is PANEL else None
    # `interval` is a keyword in Spark SQL, so the store calls that column `bar_interval`.
    incoming = conform_input(
        history.withColumnRenamed("interval", "bar_interval"), shape
    )
    valid = incoming.filter(is_storable(shape)).drop("malformed")
    deduplicated = _deduplicate_by_key(valid, shape.key)
    inserted = (
        insert_posts(store, deduplicated)
        if shape is POSTS
        else table.insert_new(deduplicated, progress)
    )
    if len(set(run_concurrently(store.spark, inserted.count, incoming.count))) == 1:
        return

    # Compare rows by a hash of key and content to avoid shuffling text.
    payload = F.to_json(F.struct(*shape.columns))
    incoming_payload = F.coalesce("malformed", payload)
    hashed = incoming.withColumn("row_hash", F.md5(incoming_payload))
    unmatched_hashes = hashed.select("row_hash").exceptAll(
        table.read().select(F.md5(payload))
    )
    reason = F.when(F.col("malformed").isNotNull(), "malformed").otherwise(
        F.when(is_storable(shape), "repeated_key").otherwise("missing_required")
    )
    rejected = join_lookup(
        hashed, unmatched_hashes.distinct(), ["row_hash"], "left_semi"
    ).select(
        F.lit(shape.name).alias("source_table"),
        reason.alias("reject_reason"),
        incoming_payload.alias("payload"),
    )
    rejected_count = store.table(REJECTED_ROWS).insert_new(rejected.distinct()).count()
    if rejected_count:
        log.warning(
            "%d rows offered to %s went to quarantine", rejected_count, shape.name
        )


def describe(store: Store) -> DataFrame:
    """Return the object kind, column count and row count of every table and view."""
    return stack(
        df.selectExpr(
            f"'{name}' AS object_name",
            f"'{'view' if name in VIEWS else 'table'}' AS object_kind",
            f"{len(df.columns)}L AS column_count",
            "count(*) AS row_count",
        )
        for name, df in read_tables_and_views(store).items()
    )


def _read_store_name(store: Store) -> str | None:
    path = f"{store.root}/{_NAME_FILE}"
    return store.files.read_text(path) if store.files.exists(path) else None


def _get_view_prefix(store: Store, name: str | None) -> str:
    name = name or _read_store_name(store)
    return f"{name.lower()}_" if name else ""


def _refresh_table_views(table: Table, prefix: str) -> None:
    """Re-register a table's temp views and dependent views against its current version."""
    for name, summary in _SUMMARIES.items():
        if summary.reads(table):
            with _view_lock:
                summary.of(table.store).createOrReplaceTempView(prefix + name)
    if table.shape in STORE_TABLES:
        dated_df = table.read_dated()
        dated_df.createOrReplaceTempView(f"{prefix}{table.shape.name}_dated")
        df = dated_df.drop("partition_date")
        df.createOrReplaceTempView(prefix + table.shape.name)
        for name, (schema, build_view) in VIEWS.items():
            if schema is table.shape and name not in _SUMMARIES:
                build_view(df).createOrReplaceTempView(prefix + name)


def _deduplicate_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per key. If there are no duplicates, only the keys are shuffled."""
    if df.groupBy(*key).count().filter(F.col("count") > 1).isEmpty():
        return df
    hashed = df.withColumn("_content", F.xxhash64(*df.columns))
    return first_per_key(hashed, key, ["_content"]).drop("_content")
