"""Research queries that test whether sentiment predicts returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketpanel.operators import reactions
from marketpanel.plans import learning
from marketpanel.queries.snapshot import Snapshot, create_scratch_store
from marketpanel.research import (
    backtest,
    cross_section,
    describe,
    forecasting,
    granger,
    regimes,
    regression,
    robust,
    timing,
)
from marketpanel.settings import SCORING_MODEL
from marketpanel.sources.schemas import PANEL


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts and summary statistics for each asset's panel variables."""
    return describe.profile(Snapshot(spark, data_dir).panel())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return describe.correlations(Snapshot(spark, data_dir).panel())


def signal_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-asset OLS regression of each forward return on each sentiment signal."""
    return regression.fit_signal_regressions(Snapshot(spark, data_dir).panel())


def signal_panel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress panel returns on sentiment, controlling for momentum, volatility and volume."""
    return regression.fit_fixed_effects(Snapshot(spark, data_dir).panel())


def signal_robust_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a per-asset Huber regression of next-bar return on sentiment, robust to outliers."""
    return robust.fit_huber_regressions(Snapshot(spark, data_dir).panel())


def signal_granger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test Granger causality between sentiment and returns in both directions, per asset."""
    return granger.granger_tests(Snapshot(spark, data_dir).panel())


def signal_rank_ic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-sectional rank correlation of signals and forward returns per bar."""
    return cross_section.rank_correlations(Snapshot(spark, data_dir).panel())


def signal_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forward returns by sentiment velocity quintile."""
    return cross_section.quintile_returns(Snapshot(spark, data_dir).panel())


def signal_backtest(
    spark: SparkSession, data_dir: str, cost: float = backtest.TRANSACTION_COST
) -> DataFrame:
    """Backtest a long-short portfolio per signal over the full panel, with costs and drawdown."""
    return backtest.backtest(Snapshot(spark, data_dir).panel(), cost=cost)


def signal_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether sentiment leads or lags returns by up to 48 hours, per asset."""
    return timing.lead_lag(Snapshot(spark, data_dir).panel())


def signal_rolling_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's rolling one-week correlation of sentiment and next-bar return."""
    return timing.rolling_regression(Snapshot(spark, data_dir).panel())


def sentiment_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean market-adjusted returns around sentiment shocks."""
    return timing.event_study(Snapshot(spark, data_dir).panel())


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each next-bar return with a regression fitted only on the asset's prior data."""
    return forecasting.walk_forward(Snapshot(spark, data_dir).panel())


def panel_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the panel rows into four market and sentiment regimes."""
    return regimes.find_regimes(Snapshot(spark, data_dir).panel())


def return_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a next-bar direction classifier, and predict the later, held-out bars."""
    store, _ = create_scratch_store(spark, data_dir, PANEL)
    return learning.train_direction_model(store).predictions


def post_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tagged post to the last price known at posting time and the price a day later."""
    snapshot = Snapshot(spark, data_dir)
    return reactions.price_reactions(snapshot.posts(), snapshot.study_bars())


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's hit rate: how often bullish or bearish posts matched the next move."""
    snapshot = Snapshot(spark, data_dir)
    return reactions.compute_author_hit_rates(
        snapshot.scored_posts(SCORING_MODEL), snapshot.study_bars()
    )


def model_signal_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well each scoring model and platform predicts the next-bar return."""
    snapshot = Snapshot(spark, data_dir)
    return regression.compare_models(snapshot.scored_posts(), snapshot.study_bars())
