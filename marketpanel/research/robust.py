"""Outlier-robust Huber (1964) regressions of the next return on sentiment."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions import moments
from marketpanel.models.solvers import minimize_huber
from marketpanel.models.tasks import robust_line
from marketpanel.operators.joins import join_lookup
from marketpanel.operators.panel import clean_rows
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.session import checkpoint

# Maximum points per asset for a single-task fit. Larger assets use the distributed solver.
TASK_POINTS = 1_000_000

_SCHEMA = "asset string, n bigint, delta double, intercept double, slope double"


def fit_huber_regressions(
    panel: DataFrame,
    signal: str = "sentiment_mean",
    target: str = "ret_1bar",
    min_rows: int = 10,
) -> DataFrame:
    """Fit a Huber regression on the clean rows of each asset with a non-constant signal.

    The loss switches from quadratic to linear at `delta`, twice the median absolute OLS residual.
    Most assets are fitted in a single task; very large ones use the distributed solver.
    """
    points = clean_rows(panel, signal, target).select(
        "asset", F.col(signal).alias("x"), F.col(target).alias("y")
    )
    stats = checkpoint(
        points.groupBy("asset")
        .agg(*moments.pair_moments("x", "y"))
        .filter((F.col("n") >= min_rows) & (F.col("sxx") > 0))
    )
    small_assets = stats.filter(F.col("n") <= TASK_POINTS)
    large_assets = stats.filter(F.col("n") > TASK_POINTS)
    small_asset_points = join_lookup(
        points, small_assets.select("asset"), ["asset"], "left_semi"
    )
    fits = (
        repartition_small_input(small_asset_points, "asset")
        .groupBy("asset")
        .applyInPandas(robust_line, _SCHEMA)
    )
    return (
        fits
        if large_assets.isEmpty()
        else fits.unionByName(_fit_distributed(points, large_assets))
    )


def _fit_distributed(points: DataFrame, stats: DataFrame) -> DataFrame:
    """Fit the OLS residuals on the standardized signal, with one aggregation per solver step."""
    ols_fits = stats.select(
        "asset",
        "n",
        "mean_x",
        F.sqrt(F.col("sxx") / F.col("n")).alias("scale"),
        moments.intercept().alias("intercept"),
        moments.slope().alias("slope"),
    )
    residuals = checkpoint(
        join_lookup(points, ols_fits, ["asset"]).selectExpr(
            "asset", "(x - mean_x) / scale AS x", "y - intercept - slope * x AS y"
        )
    )
    magnitudes = residuals.select("asset", (2 * F.abs("y")).alias("size"))
    # Safe to collect: one row per asset above TASK_POINTS, so at most a millionth of the panel.
    assets = ols_fits.join(
        aggregate_with_medians(magnitudes, ["asset"], {"delta": "size"}), "asset"
    )
    fits = assets.toPandas()

    def compute_sums(coefs: np.ndarray) -> np.ndarray:
        params = fits[["asset", "delta"]].assign(shift=coefs[:, 0], tilt=coefs[:, 1])
        joined = join_lookup(
            residuals, points.sparkSession.createDataFrame(params), ["asset"]
        )
        return (
            _huber_sums(joined)
            .toPandas()
            .set_index("asset")
            .loc[fits["asset"]]
            .to_numpy()
        )

    intercept_adj, slope_adj = minimize_huber(compute_sums, np.zeros((len(fits), 2))).T
    fits["slope"] += slope_adj / fits["scale"]
    fits["intercept"] += intercept_adj - slope_adj * fits["mean_x"] / fits["scale"]
    columns = ["asset", "n", "delta", "intercept", "slope"]
    return points.sparkSession.createDataFrame(fits[columns], _SCHEMA)


def _huber_sums(df: DataFrame) -> DataFrame:
    """Compute the distributed equivalent of `solvers.huber_sums` for each asset."""
    x, delta = F.col("x"), F.col("delta")
    residual = F.col("y") - F.col("shift") - F.col("tilt") * x
    clipped = F.greatest(-delta, F.least(delta, residual))
    is_inlier = F.abs(residual) <= delta
    inlier_weight = is_inlier.cast("double")
    outlier_weight = F.when(is_inlier, 0.0).otherwise(delta / F.abs(residual))
    terms = [clipped * (residual - clipped / 2), clipped, clipped * x]
    terms += [
        weight * power
        for weight in (inlier_weight, outlier_weight)
        for power in (1, x, x * x)
    ]
    return df.groupBy("asset").agg(
        *(F.sum(t).alias(f"sum_{i}") for i, t in enumerate(terms))
    )
