"""Report coverage and latest bars from pre-aggregated totals to avoid rescanning history.

Each table has a small totals table, updated incrementally from its added and removed files. The
reports match those that `operators.coverage` computes with a full scan. Read-only consumers, such
as the SQL views, apply the pending file changes to the totals in their own query plan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import utc_date
from marketpanel.operators import coverage as counting
from marketpanel.operators.bars import in_market, latest_per_asset, filter_by_market
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import stack
from marketpanel.operators.totals import TotalsSpec
from marketpanel.plans.following import (
    read_change_set,
    read_change_set_since,
    get_consumer_lock,
)
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import STUDY_MARKET, Market
from marketpanel.sources.schemas import (
    BARS,
    PANEL,
    POSTS,
    QUALITY_LOG,
    SERIES_KEY,
    TableSchema,
)
from marketpanel.sources.store import Store, Table

# Readers inspect every write missing from the totals. Beyond this many, they do a full scan.
MAX_LAG = 64

_PANEL_SUMS = {
    "bars_with_price": "int(has_price)",
    "bars_with_sentiment": "int(has_sentiment)",
    "bars_complete": "int(has_price AND has_sentiment)",
    "posts": "post_count",
    "counted_bars": "int(post_count IS NOT NULL)",
}
TOTALS_SPECS = {
    BARS: TotalsSpec(BARS, SERIES_KEY, keeps_latest=True),
    POSTS: TotalsSpec(POSTS, ("asset", "platform"), {"upvotes": "upvotes"}),
    PANEL: TotalsSpec(PANEL, ("asset",), _PANEL_SUMS),
    QUALITY_LOG: TotalsSpec(QUALITY_LOG, ("asset",)),
}


def get_totals_spec(shape: TableSchema) -> TotalsSpec:
    """Return a table's totals spec, defaulting to the row count and time range per asset."""
    return TOTALS_SPECS.get(shape) or TotalsSpec(shape, ("asset",))


def totals_of(table: Table) -> DataFrame:
    """Refresh and return a table's totals. Only the first use scans the whole table."""
    spec = get_totals_spec(table.shape)
    totals_table = table.store.table(spec.shape)
    with get_consumer_lock(totals_table):
        if changes := read_change_set(table, totals_table):
            if changes.whole:
                updated = spec.of(changes.gained)
            else:
                updated = spec.updated(
                    totals_table.read(), changes.gained, changes.lost
                )
            if changes.lost is not None:
                updated = _recompute_stale_totals(checkpoint(updated), table, spec)
            totals_table.rebuild(updated, changes.progress)
        return totals_table.read()


def plan_incremental_totals(table: Table) -> DataFrame | None:
    """Return a lazy plan for the table's current totals, or None if the stored ones are unusable.

    Nothing is executed or written. The plan reads the stored totals and the files added or removed
    since their last refresh.
    """
    spec = get_totals_spec(table.shape)
    totals_table = table.store.table(spec.shape)
    totals_version = totals_table.version()
    processed_version = totals_version.progress.get(table.shape.name, -1)
    if processed_version < 0 or table.version().number - processed_version > MAX_LAG:
        return None
    changes = read_change_set_since(table, processed_version)
    if changes is None:
        return totals_table.scan(totals_version)
    if changes.whole:
        return None
    updated = spec.updated(
        totals_table.scan(totals_version), changes.gained, changes.lost
    )
    if changes.lost is None:
        return updated.drop("stale")
    # Adaptive query execution prunes this branch, including its scan, when no group is stale.
    recomputed = spec.of(table.read()).join(
        updated.filter("stale"), list(spec.group), "semi"
    )
    return updated.filter("NOT stale").drop("stale").unionByName(recomputed)


@dataclass(frozen=True)
class TableSummary:
    """A report on one table, computed from its rows (`counted`) or its totals (`from_totals`)."""

    shape: TableSchema
    counted: Callable[[DataFrame], DataFrame]
    from_totals: Callable[[DataFrame], DataFrame]

    def of(self, store: Store) -> DataFrame:
        """Build the report from the store's current state, without writing to it."""
        table = store.table(self.shape)
        totals = plan_incremental_totals(table)
        return (
            self.counted(table.read()) if totals is None else self.from_totals(totals)
        )

    def reads(self, table: Table) -> bool:
        return table.shape.name in (
            self.shape.name,
            get_totals_spec(self.shape).shape.name,
        )


def report(store: Store, market: Market = STUDY_MARKET) -> DataFrame:
    """Build a report with sections for bars, posts and issues, and each asset's last close."""
    bars, posts, issues = _totals(store.bars, store.posts, store.quality_log)
    sections = {
        "bars": filter_by_market(bars, market),
        "posts": posts,
        "issues": issues.agg(
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count")
        ),
    }
    labelled = stack(
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    return labelled.fillna("all", ["asset", "platform"]).select(
        "section",
        "asset",
        "platform",
        "row_count",
        *_date_span(),
        F.col("latest.close").alias("last_close"),
    )


def latest_bars(store: Store) -> DataFrame:
    """Return each asset's latest bar across exchanges and intervals."""
    return _latest_bars_from_totals(totals_of(store.bars))


def panel_coverage(store: Store) -> DataFrame:
    """Count the panel rows with prices, sentiment or both for each asset."""
    return _panel_coverage_from_totals(totals_of(store.panel))


def asset_summary(store: Store, market: Market = STUDY_MARKET) -> DataFrame:
    """Summarize bars, panel rows, posts and issues, with one row per asset found in any of them."""
    bars, panel, posts, issues = _totals(
        store.bars, store.panel, store.posts, store.quality_log
    )
    bar_cols = {
        "bars": "row_count",
        "earliest_bar": "first_ts",
        "latest_bar": "last_ts",
        "last_close": "latest.close",
    }
    post_filters = {
        f"{name}_posts": F.col("platform") == name for name in ("reddit", "twitter")
    }
    per_table = [
        bars.groupBy("asset").agg(
            *(
                F.max(F.when(in_market(market), F.col(c))).alias(n)
                for n, c in bar_cols.items()
            )
        ),
        panel.selectExpr("asset", "row_count AS panel_rows"),
        posts.groupBy("asset").agg(
            *(
                F.sum(F.when(cond, F.col("row_count"))).alias(n)
                for n, cond in post_filters.items()
            ),
            F.sum("upvotes").alias("upvotes"),
        ),
        issues.selectExpr("asset", "row_count AS dq_issues"),
    ]
    summary = reduce(lambda left, right: left.join(right, "asset", "full"), per_table)
    return summary.fillna(
        0, ["bars", "panel_rows", *post_filters, "upvotes", "dq_issues"]
    )


def _totals(*tables: Table) -> list[DataFrame]:
    return run_concurrently(
        tables[0].store.spark, *(partial(totals_of, table) for table in tables)
    )


def _recompute_stale_totals(
    updated: DataFrame, table: Table, totals: TotalsSpec
) -> DataFrame:
    stale_keys = updated.filter("stale").select(*totals.group)
    if stale_keys.isEmpty():
        return updated
    recomputed = totals.of(
        join_lookup(table.read(), stale_keys, totals.group, "left_semi")
    )
    return stack([updated.filter("NOT stale"), recomputed])


def _date_span() -> list[Column]:
    return [utc_date("first_ts").alias("earliest"), utc_date("last_ts").alias("latest")]


def _latest_bars_from_totals(totals: DataFrame) -> DataFrame:
    return latest_per_asset(totals.select("latest.*"))


def _bar_coverage_from_totals(totals: DataFrame) -> DataFrame:
    return filter_by_market(totals).select(
        "asset", F.col("row_count").alias("bars"), *_date_span()
    )


def _post_coverage_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "asset", "platform", F.col("row_count").alias("posts"), *_date_span()
    )


def _panel_coverage_from_totals(totals: DataFrame) -> DataFrame:
    return totals.select(
        "asset",
        F.col("row_count").alias("total_bars"),
        "bars_with_price",
        "bars_with_sentiment",
        "bars_complete",
        counting.mean_posts_per_bar(F.col("posts"), F.col("counted_bars")),
        F.col("first_ts").alias("earliest_bar"),
        F.col("last_ts").alias("latest_bar"),
    )


LATEST_BARS = TableSummary(BARS, latest_per_asset, _latest_bars_from_totals)
BAR_COVERAGE = TableSummary(BARS, counting.bar_coverage, _bar_coverage_from_totals)
POST_COVERAGE = TableSummary(POSTS, counting.post_coverage, _post_coverage_from_totals)
PANEL_COVERAGE = TableSummary(
    PANEL, counting.panel_coverage, _panel_coverage_from_totals
)
