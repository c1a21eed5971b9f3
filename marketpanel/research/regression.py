"""Ordinary least squares (OLS) regressions of returns on sentiment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import moments
from marketpanel.functions.literals import typed_literal
from marketpanel.models.solvers import correlation_cholesky
from marketpanel.operators.panel import clean_rows
from marketpanel.operators.prices import forward_returns
from marketpanel.operators.sentiment import levels
from marketpanel.research.samples import melt, scatter_matrices, signal_return_pairs
from marketpanel.session import checkpoint
from marketpanel.settings import BAR_SECONDS, RELIABLE_POSTS
from marketpanel.sources.schemas import PANEL_KEY, RETURNS, SIGNALS

PANEL_TERMS = (
    "sentiment_mean",
    "sentiment_velocity_1",
    "controversy_score",
    "price_momentum_1",
    "realized_vol_6",
    "log_volume",
)

# A residual sum of squares below this fraction of the total is floating-point cancellation error.
_PERFECT_FIT_TOLERANCE = 4e-15


def fit_signal_regressions(
    panel: DataFrame, signals: Sequence[str] = SIGNALS
) -> DataFrame:
    """Regress each forward return on each signal per asset, given at least three clean rows."""
    n = F.col("n")
    sxx = F.col("sxx")
    syy = F.col("syy")
    raw_rss = syy - moments.slope() * F.col("sxy")
    rss = F.when(raw_rss <= syy * _PERFECT_FIT_TOLERANCE, 0.0).otherwise(raw_rss)
    return (
        signal_return_pairs(panel, signals)
        .groupBy("asset", "signal", "horizon")
        .agg(*moments.pair_moments("x", "y"))
        .filter(n >= 3)
        .select(
            "asset",
            "signal",
            "horizon",
            "n",
            moments.slope().alias("slope"),
            moments.intercept().alias("intercept"),
            (1 - F.try_divide(rss, syy)).alias("r2"),
            F.sqrt(F.try_divide(rss, (n - 2) * sxx)).alias("slope_se"),
        )
    )


def compare_models(
    scored: DataFrame, bars: DataFrame, bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Measure how well reliable sentiment bars predict next-bar returns, per model and platform."""
    reliable_bars = levels(scored, bar_seconds).filter(
        F.col("post_count") >= RELIABLE_POSTS
    )
    returns = forward_returns(bars, bar_seconds).filter(F.col("ret_1bar").isNotNull())
    is_estimable = (F.col("n") >= 3) & moments.both_have_variance()
    return (
        reliable_bars.join(returns, list(PANEL_KEY))
        .groupBy("model_name", "platform")
        .agg(
            *moments.pair_moments("sentiment_mean", "ret_1bar"),
            F.count_distinct("asset").alias("assets"),
        )
        .select(
            "model_name",
            "platform",
            "n",
            "assets",
            F.when(is_estimable, moments.correlation()).alias("correlation"),
            F.when(is_estimable, moments.slope()).alias("slope"),
        )
    )


def fit_fixed_effects(
    panel: DataFrame, terms: Sequence[str] = PANEL_TERMS
) -> DataFrame:
    """Fit an asset fixed-effects regression per horizon, with standard errors clustered by asset.

    One pass reduces the panel to a small scatter matrix per asset. Their sum gives the
    coefficients, and each matrix gives that asset's influence on them. The variance is the sum of
    squared influences. Horizons with fewer than two assets or with collinear terms are omitted.
    """
    clean_df = clean_rows(panel, *terms).select("asset", *terms, *RETURNS)
    sample = melt(clean_df, RETURNS, "horizon", "y").withColumn(
        "values", F.array(*terms, "y")
    )
    asset_matrices = checkpoint(
        scatter_matrices(sample, ["horizon", "asset"], len(terms) + 1)
    )

    fits = typed_literal(
        _solve_horizons(asset_matrices, terms),
        "map<string,array<struct<term string, coefficient double, weights array<double>>>>",
    )
    influence = F.expr(
        "aggregate(zip_with(weights, cells, (w, c) -> w * c), 0D, (s, v) -> s + v)"
    )
    fit = F.try_element_at(fits, F.col("horizon"))
    return (
        asset_matrices.select(
            "horizon", "n", F.flatten("scatter").alias("cells"), F.inline(fit)
        )
        .groupBy("horizon", "term")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("assets"),
            F.max("coefficient").alias("coefficient"),
            F.sqrt(F.sum(F.pow(influence, 2))).alias("std_error"),
        )
    )


def _solve_horizons(
    asset_matrices: DataFrame, terms: Sequence[str]
) -> dict[str, list[dict]]:
    """Solve for each term's coefficient and influence weights, per horizon.

    The weights map an asset's scatter matrix to its influence on the coefficient.
    """
    size = len(terms) + 1
    cells = asset_matrices.select(
        "horizon", F.posexplode(F.flatten("scatter")).alias("cell", "value")
    )
    totals = cells.groupBy("horizon", "cell").agg(
        F.sum("value"), F.count("*").alias("assets")
    )
    scatter_by_horizon: dict[str, np.ndarray] = {}
    for horizon, cell, value, _ in totals.filter("assets >= 2").collect():
        scatter_by_horizon.setdefault(horizon, np.zeros((size, size))).flat[
            cell
        ] = value

    fits = {}
    for horizon, scatter in scatter_by_horizon.items():
        if correlation_cholesky(scatter[:-1, :-1]) is None:
            continue
        inverse = np.linalg.inv(scatter[:-1, :-1])
        coefficients = inverse @ scatter[:-1, -1]
        residual_weights = np.append(-coefficients, 1.0)
        fits[horizon] = [
            {
                "term": term,
                "coefficient": coefficients[i],
                "weights": np.outer(np.append(inverse[i], 0.0), residual_weights)
                .ravel()
                .tolist(),
            }
            for i, term in enumerate(terms)
        ]
    return fits
