"""Backtests of sentiment signals as long-short portfolios, net of transaction costs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import stack
from marketpanel.operators.panel import clean_rows
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.session import checkpoint
from marketpanel.sources.schemas import PANEL_KEY

TRADED_SIGNALS = ("sentiment_mean", "sentiment_velocity_1", "sentiment_accel_1")
TRANSACTION_COST = 0.001

_REBALANCE_KEY = ["signal", "ts_open"]


def compute_positions(
    panel: DataFrame, signals: Sequence[str] = TRADED_SIGNALS
) -> DataFrame:
    """Return the portfolio `weight` and next-bar return for each signal, timestamp and asset.

    Among clean rows with a non-null signal, assets above the median equally share a weight of 0.5
    and those below share -0.5. No positions are taken unless both sides have at least one asset.
    Weights never depend on returns.
    """
    signal_values = clean_rows(panel).unpivot(
        [*PANEL_KEY, "ret_1bar"], list(signals), "signal", "value"
    )
    signal_values = signal_values.filter(F.col("value").isNotNull())
    medians = aggregate_with_medians(signal_values, _REBALANCE_KEY, {"median": "value"})
    candidates = join_lookup(signal_values, medians, _REBALANCE_KEY).filter(
        F.col("value") != F.col("median")
    )
    with_side = checkpoint(
        candidates.withColumn("long", F.col("value") > F.col("median"))
    )
    is_long = F.col("long")
    side_counts = with_side.groupBy(_REBALANCE_KEY).agg(
        F.count_if(is_long).alias("up"), F.count_if(~is_long).alias("down")
    )
    weight = F.when(is_long, 0.5 / F.col("up")).otherwise(-0.5 / F.col("down"))
    positions = join_lookup(
        with_side, side_counts.filter("up > 0 AND down > 0"), _REBALANCE_KEY
    )
    return positions.select(
        *_REBALANCE_KEY, "asset", weight.alias("weight"), "ret_1bar"
    )


def backtest(
    panel: DataFrame,
    signals: Sequence[str] = TRADED_SIGNALS,
    cost: float = TRANSACTION_COST,
) -> DataFrame:
    """Compute position counts, turnover, returns and drawdown per signal and panel timestamp.

    Turnover is the total absolute weight change since the previous panel timestamp, and `cost` is
    charged per unit of turnover. Null returns count as 0. Returns are summed without compounding,
    and the running peak for drawdown starts at 0. Window partitions have one row per timestamp,
    so their size does not grow with the number of assets.
    """
    signal_window = Window.partitionBy("signal").orderBy("ts_open")
    signal_times = (
        panel.select("ts_open")
        .distinct()
        .withColumn("signal", F.explode(F.lit(list(signals))))
    )
    rebalances = checkpoint(
        signal_times.withColumn("next_ts", F.lead("ts_open").over(signal_window))
    )

    positions = compute_positions(panel, signals)
    weight = F.col("weight")
    closing_trades = join_lookup(positions, rebalances, _REBALANCE_KEY).selectExpr(
        "signal", "next_ts AS ts_open", "asset", "-weight AS change"
    )
    per_asset = stack([positions.withColumn("change", weight), closing_trades]).groupBy(
        *_REBALANCE_KEY, "asset"
    )
    net_trades = per_asset.agg(
        *(F.sum(name).alias(name) for name in ("weight", "change", "ret_1bar"))
    )
    rebalance_metrics = net_trades.groupBy(_REBALANCE_KEY).agg(
        F.count_if(weight > 0).alias("longs"),
        F.count_if(weight < 0).alias("shorts"),
        F.sum(weight * F.expm1("ret_1bar")).alias("gross_return"),
        F.sum(F.abs("change")).alias("turnover"),
    )

    cumulative_window = signal_window.rowsBetween(Window.unboundedPreceding, 0)
    peak = F.greatest(F.max("cumulative_return").over(cumulative_window), F.lit(0.0))
    return (
        rebalances.select(_REBALANCE_KEY)
        .join(rebalance_metrics, _REBALANCE_KEY, "left")
        .fillna(0)
        .withColumn("net_return", F.col("gross_return") - cost * F.col("turnover"))
        .withColumn("cumulative_return", F.sum("net_return").over(cumulative_window))
        .withColumn("drawdown", peak - F.col("cumulative_return"))
    )
