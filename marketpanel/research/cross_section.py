"""Cross-sectional analysis of signals and returns at each bar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.moments import correlation, pair_moments
from marketpanel.operators.ranking import average_ranks, with_row_numbers
from marketpanel.research.samples import signal_return_pairs

RANKED_SIGNALS = ("sentiment_mean", "sentiment_velocity_1", "sentiment_accel_1")


def rank_correlations(
    panel: DataFrame, signals: Sequence[str] = RANKED_SIGNALS, min_assets: int = 5
) -> DataFrame:
    """Compute the cross-sectional Spearman correlation with returns per signal, horizon and bar."""
    group_keys = ["signal", "horizon", "ts_open"]
    return (
        average_ranks(signal_return_pairs(panel, signals), group_keys, ["x", "y"])
        .groupBy(*group_keys)
        .agg(*pair_moments("x", "y"))
        .filter(F.col("n") >= min_assets)
        .select(*group_keys, F.col("n").alias("assets"), correlation().alias("rank_ic"))
    )


def quintile_returns(
    panel: DataFrame, signal: str = "sentiment_velocity_1"
) -> DataFrame:
    """Compute forward returns by signal quintile, re-ranking the assets at every bar.

    Bars are equally weighted, regardless of their asset count.
    """
    ranked = with_row_numbers(
        signal_return_pairs(panel, [signal]), ["horizon", "ts_open"], ["x", "asset"]
    )
    quintile = F.expr("5 * (place - 1) div total + 1").alias("quintile")
    return (
        ranked.filter(F.col("total") >= 5)
        .groupBy("horizon", "ts_open", quintile)
        .agg(F.count("*").alias("members"), F.avg("y").alias("bar_return"))
        .groupBy("horizon", "quintile")
        .agg(
            F.count("*").alias("bars"),
            F.sum("members").alias("observations"),
            F.avg("bar_return").alias("mean_return"),
            F.stddev_samp("bar_return").alias("std_return"),
        )
    )
