"""Granger (1969) causality tests between sentiment and returns, in both directions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.models.tasks import f_tests
from marketpanel.operators.series import with_neighbours
from marketpanel.research.samples import sample_moments
from marketpanel.settings import BAR_SECONDS
from marketpanel.sources.schemas import PANEL_KEY

# Maps each test direction to its (cause, effect) columns.
DIRECTIONS = {
    "sentiment_to_price": ("sentiment_mean", "price_momentum_1"),
    "price_to_sentiment": ("price_momentum_1", "sentiment_mean"),
}


def granger_tests(
    panel: DataFrame, lags: Sequence[int] = (1, 3, 6), bar_seconds: int = BAR_SECONDS
) -> DataFrame:
    """Run an F-test on the cause's lagged values for each asset, direction and lag order.

    An observation requires both variables at every lag. Rows are grouped into disjoint samples by
    their highest complete lag order and which variables are non-null. Cross products are computed
    once per sample, and each test pools the eligible samples.
    """
    variables = ("sentiment_mean", "price_momentum_1")
    max_lag = max(lags)
    history = with_neighbours(
        panel.select(*PANEL_KEY, *variables),
        ["asset"],
        variables,
        max_lag,
        -1,
        bar_seconds,
    ).withColumn("past", F.reverse("neighbours"))
    complete_lags = (
        F.when(F.get("past", n - 1)["ts_open"] == F.col("ts_open") - n * bar_seconds, n)
        for n in sorted(lags, reverse=True)
    )
    lagged = (F.get("past", i)[name] for i in range(max_lag) for name in variables)
    observations = history.select(
        "asset",
        F.coalesce(*complete_lags).alias("depth"),
        F.array(*map(F.isnotnull, variables)).alias("present"),
        F.array(*(F.coalesce(col, F.lit(0.0)) for col in (*variables, *lagged))).alias(
            "values"
        ),
    ).dropna(subset=["depth"])
    moments = sample_moments(
        observations, ["asset", "depth", "present"], 2 * max_lag + 2
    )
    samples = F.collect_list(F.struct("depth", "present", "n", "lines")).alias(
        "samples"
    )
    effect_indices = {
        name: variables.index(effect) for name, (_, effect) in DIRECTIONS.items()
    }
    return (
        moments.groupBy("asset")
        .agg(samples)
        .mapInPandas(
            partial(f_tests, lags=lags, effects=effect_indices),
            "asset string, direction string, lags bigint, n bigint, f_stat double, p_value double",
        )
    )
