"""Build the sentiment bar table and update it for late-arriving posts and new scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.times import epoch
from marketpanel.operators import sentiment
from marketpanel.operators.joins import KeySet
from marketpanel.operators.scores import latest_per_model, with_model_names
from marketpanel.plans.filed_scores import sync_scores_by_post_time
from marketpanel.plans.following import TimestampWatermark, read_change_set
from marketpanel.session import checkpoint, run_concurrently
from marketpanel.settings import BAR_SECONDS, SCORING_MODEL
from marketpanel.sources.schemas import (
    SCORES_BY_POST_TIME,
    PANEL_KEY,
    SENTIMENT_BARS,
    SENTIMENT_VINTAGES,
    VELOCITY_LAGS,
)
from marketpanel.sources.store import Store, Table
from marketpanel.sources.versions import Progress


def build_bars(
    store: Store,
    as_of: int,
    known_at: int | None = None,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Rebuild the bars for all models, using only data available at `known_at` if given."""
    scores_table = sync_scores_by_post_time(store)
    progress, scores = {
        SCORES_BY_POST_TIME.name: scores_table.version().number
    }, scores_table.read()
    if known_at is not None:
        progress, scores = {}, scores.filter(
            F.greatest("ingested_at", "scored_at") <= known_at
        )
    bars, watermark_progress = run_concurrently(
        store.spark,
        lambda: sentiment.sentiment_bars(
            _get_latest_scores(store, scores), as_of, bar_seconds
        ),
        _get_watermark(scores_table).progress,
    )
    return store.sentiment_bars.rebuild(bars, {**progress, **watermark_progress})


def catch_up(store: Store, as_of: int, bar_seconds: int = BAR_SECONDS) -> None:
    """Recompute the bars affected by posts and scores written since the last sync.

    Reads only the days containing those posts. Rebuilds the table if it has never been synced.
    """
    scores_table = sync_scores_by_post_time(store)
    changes = read_change_set(scores_table, store.sentiment_bars)
    if changes is None:
        return
    if changes.whole:
        build_bars(store, as_of, bar_seconds=bar_seconds)
        return
    changed_scores = changes.gained
    if changes.lost is not None:
        changed_scores = (
            changed_scores.union(changes.lost)
            .groupBy(changed_scores.columns)
            .count()
            .filter("count = 1")
        )
    progress = {**changes.progress, **_get_watermark(scores_table).progress()}
    repair(
        store,
        _recompute_levels(scores_table, changed_scores, bar_seconds),
        as_of,
        bar_seconds,
        progress,
    )


def refresh_bars(
    store: Store,
    built_at: int,
    as_of: int,
    model: str = SCORING_MODEL,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Recompute every model's bars that contain a post ingested or scored after `built_at`.

    Bars whose velocity depends on those bars are also updated, so the result matches a full
    rebuild. Returns the old and new count and mean of `model`'s recomputed bars.
    """
    scores_table = sync_scores_by_post_time(store)
    watermark = _get_watermark(scores_table)
    recomputed = _recompute_levels(
        scores_table, watermark.since(built_at + 1), bar_seconds
    )
    new_levels = recomputed.filter(F.col("changed_at") > built_at)
    old_bars = sentiment.filter_all_platform_bars(
        store.sentiment_bars.read_beside(new_levels), model
    )
    repair(store, new_levels, as_of, bar_seconds, watermark.progress())

    old_columns = (
        "post_count AS old_post_count",
        "sentiment_mean AS old_sentiment_mean",
    )
    return (
        sentiment.filter_all_platform_bars(new_levels, model)
        .join(old_bars.selectExpr(*PANEL_KEY, *old_columns), list(PANEL_KEY), "left")
        .fillna({"old_post_count": 0})
        .select(
            *PANEL_KEY,
            "old_post_count",
            "post_count",
            "old_sentiment_mean",
            "sentiment_mean",
        )
    )


def repair(
    store: Store,
    new_levels: DataFrame,
    as_of: int,
    bar_seconds: int,
    progress: Progress | None = None,
) -> None:
    """Upsert recomputed levels and the velocities they affect. A null count deletes the bar."""
    max_lag_seconds = max(VELOCITY_LAGS.values()) * bar_seconds
    existing = store.sentiment_bars.read_spans(
        new_levels, f"ts_open - {max_lag_seconds}", f"ts_open + {max_lag_seconds}"
    )
    recomputed = checkpoint(
        sentiment.recompute_affected_bars(existing, new_levels, bar_seconds)
    )
    upserts = recomputed.filter(F.col("post_count").isNotNull())
    store.sentiment_bars.append(
        upserts.withColumn("computed_at", epoch(as_of)), recomputed, progress
    )


def build_vintages(
    store: Store, model: str = SCORING_MODEL, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Write and return the full version history of a model's all-platform bars."""
    table = store.table(SENTIMENT_VINTAGES)
    scores = with_model_names(
        sync_scores_by_post_time(store).read(), store.runs.read(), model
    )
    versions = sentiment.vintages(scores, bar_seconds).withColumn(
        "model_name", F.lit(model)
    )
    existing = table.read().filter(F.col("model_name") == model)
    return table.append(versions, replacing=existing).drop("model_name")


def read_bars_as_of(store: Store, time: int, model: str = SCORING_MODEL) -> DataFrame:
    """Return the version of each bar that was current at `time`, to avoid look-ahead bias."""
    is_current = (F.col("known_from") <= time) & ~(
        F.col("known_until") <= time
    ).eqNullSafe(True)
    versions = store.table(SENTIMENT_VINTAGES).read()
    return versions.filter(is_current & (F.col("model_name") == model)).drop(
        "model_name"
    )


def _get_watermark(scores_table: Table) -> TimestampWatermark:
    return TimestampWatermark(
        scores_table, scores_table.store.sentiment_bars, "ingested_at", "scored_at"
    )


def _get_latest_scores(store: Store, scores: DataFrame) -> DataFrame:
    tagged = scores.filter(F.col("asset").isNotNull())
    return latest_per_model(with_model_names(tagged, store.runs.read()))


def _recompute_levels(
    scores_table: Table, changed_scores: DataFrame, bar_seconds: int
) -> DataFrame:
    """Recompute levels for bars with added or removed scores; null if a bar has no posts left."""
    store = scores_table.store
    key = list(SENTIMENT_BARS.key)
    assigned = sentiment.assign_to_bars(
        with_model_names(changed_scores, store.runs.read()), bar_seconds
    )
    affected_keys = checkpoint(
        sentiment.with_all_platform_rows(assigned).select(key).distinct()
    )
    scores = scores_table.read_spans(
        affected_keys, "ts_open", f"ts_open + {bar_seconds - 1}"
    )
    candidates = KeySet(affected_keys, PANEL_KEY).near(
        sentiment.assign_to_bars(scores, bar_seconds)
    )
    levels = sentiment.levels_with_median(
        _get_latest_scores(store, candidates), bar_seconds
    )
    return checkpoint(affected_keys.join(levels, key, "left"))
