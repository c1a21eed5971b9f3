"""Descriptive statistics for exploring the panel before modelling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.functions.moments import correlation, pair_moments
from marketpanel.operators.panel import clean_rows
from marketpanel.operators.ranking import aggregate_with_medians
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.sources.schemas import PANEL_KEY, PRICE_FEATURES, RETURNS, SIGNALS

PROFILE_COLUMNS = (
    *RETURNS,
    "log_volume",
    "realized_vol_6",
    "bar_range",
    "post_count",
    "sentiment_mean",
    "sentiment_velocity_1",
    "sentiment_accel_1",
    "controversy_score",
)
CORRELATION_FEATURES = (*PRICE_FEATURES, "post_count", *SIGNALS)


def profile(panel: DataFrame, features: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Compute count, null count, mean, stddev, min, max and exact median per asset and feature."""
    aggregations = [
        F.expr(
            f"struct('{name}' AS feature, count({name}) AS n, count_if({name} IS NULL) AS missing,"
            f" avg({name}) AS mean_value, stddev_samp({name}) AS std_value,"
            f" double(min({name})) AS min_value, double(max({name})) AS max_value)"
        ).alias(f"of_{name}")
        for name in features
    ]
    medians = {f"median_{name}": name for name in features}
    summary = aggregate_with_medians(panel, ["asset"], medians, *aggregations)
    feature_structs = (
        F.col(f"of_{n}").withField("median_value", F.col(f"median_{n}"))
        for n in features
    )
    stat_columns = [f"{name}_value" for name in ("mean", "std", "min", "median", "max")]
    return summary.select("asset", F.inline(F.array(*feature_structs))).select(
        "asset", "feature", "n", "missing", *stat_columns
    )


def correlations(
    panel: DataFrame, features: Sequence[str] = CORRELATION_FEATURES
) -> DataFrame:
    """Compute pairwise feature correlations over the clean rows where both values are non-null."""
    names = sorted(features)
    clean_panel = repartition_small_input(clean_rows(panel), *PANEL_KEY)
    feature_arrays = clean_panel.select(
        F.array(*names).cast("array<double>").alias("values")
    )
    # An all-null row does not affect the statistics but ensures that every pair has an output row,
    # even when the panel is empty.
    nulls = F.array_repeat(F.lit(None).cast("double"), len(names))
    padded = feature_arrays.union(
        panel.sparkSession.range(1, numPartitions=1).select(nulls)
    )

    remaining_values = F.slice("values", F.col("a") + 2, len(names))
    both_non_null = F.col("x").isNotNull() & F.col("y").isNotNull()
    return (
        padded.select("values", F.posexplode("values").alias("a", "x"))
        .select("a", "x", F.posexplode(remaining_values).alias("further", "y"))
        .withColumns({name: F.when(both_non_null, F.col(name)) for name in ("x", "y")})
        .groupBy("a", "further")
        .agg(*pair_moments("x", "y"))
        .select(
            F.get(F.lit(names), F.col("a")).alias("feature_a"),
            F.get(F.lit(names), F.col("a") + F.col("further") + 1).alias("feature_b"),
            "n",
            correlation().alias("correlation"),
        )
    )
