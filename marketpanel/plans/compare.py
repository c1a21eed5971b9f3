"""Reconcile two stores, such as a live store and a full rebuild from the landed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.keyed import stack
from marketpanel.operators.reconcile import differences
from marketpanel.plans.setup import read_tables_and_views
from marketpanel.session import run_concurrently
from marketpanel.sources.schemas import BAR_KEY, PANEL_KEY
from marketpanel.sources.store import Store

# The tables and views that are compared by default, with their keys.
COMPARISON_KEYS = {
    "ohlcv_raw": BAR_KEY,
    "research_panel": PANEL_KEY,
    "v_clean_panel": PANEL_KEY,
    "v_latest_ohlcv": ("asset",),
    "v_coverage_summary": ("asset",),
}

KeysByTable = Mapping[str, Sequence[str]]


def compare_stores(
    a: Store, b: Store, table_keys: KeysByTable = COMPARISON_KEYS
) -> DataFrame:
    """Report row differences between two stores per object and asset, without modifying either."""
    return compare(
        read_tables_and_views(a).__getitem__,
        read_tables_and_views(b).__getitem__,
        table_keys,
    )


def compare(
    read_a: Callable[[str], DataFrame],
    read_b: Callable[[str], DataFrame],
    table_keys: KeysByTable = COMPARISON_KEYS,
) -> DataFrame:
    """Report row differences given two functions that read a table or view by name, e.g. by SQL."""
    inputs = [(read_a(name), read_b(name), key) for name, key in table_keys.items()]
    diffs = run_concurrently(
        inputs[0][0].sparkSession, *(partial(differences, *args) for args in inputs)
    )
    return stack(
        df.select(F.lit(name).alias("object_name"), "*")
        for name, df in zip(table_keys, diffs)
    )
