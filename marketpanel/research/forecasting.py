"""Walk-forward out-of-sample forecasts from a linear regression refitted at every bar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketpanel.functions.moments import pair_moments
from marketpanel.operators.panel import clean_rows
from marketpanel.operators.series import TIME_BUCKET, apply_range_window, time_bucket_id
from marketpanel.settings import BAR_SECONDS
from marketpanel.sources.schemas import PANEL_KEY


def walk_forward(
    panel: DataFrame,
    signal: str = "sentiment_mean",
    min_rows: int = 10,
    bar_seconds: int = BAR_SECONDS,
) -> DataFrame:
    """Forecast each clean row's next return, training on its asset's rows at least one bar older.

    Each fit uses running sums within a time bucket plus the totals of the asset's earlier
    buckets. `baseline` is the historical mean return, which is also used as the forecast while
    the signal has been constant.
    """
    points = clean_rows(panel, signal, "ret_1bar").select(
        *PANEL_KEY, F.col(signal).alias("x"), F.col("ret_1bar").alias("y")
    )
    prior_sums = _prior_period_sums(points, bar_seconds)
    x, y = F.col("x") - F.col("origin"), F.col("y")

    def add_training_stats(df: DataFrame, window: WindowSpec) -> DataFrame:
        train_window = window.rangeBetween(Window.unboundedPreceding, -bar_seconds)
        terms = {
            "n": F.lit(1),
            "sum_x": x,
            "sum_y": y,
            "sum_xx": x * x,
            "sum_xy": x * y,
        }
        stats = {
            name: F.col(name) + F.coalesce(F.sum(term).over(train_window), F.lit(0))
            for name, term in terms.items()
        }
        stats["min_x"] = F.least("min_x", F.min("x").over(train_window))
        stats["max_x"] = F.greatest("max_x", F.max("x").over(train_window))
        return df.join(prior_sums, ["asset", TIME_BUCKET]).withColumns(stats)

    mean_x, mean_y = (F.try_divide(total, "n") for total in ("sum_x", "sum_y"))
    slope = F.try_divide(
        F.col("sum_xy") - F.col("sum_x") * mean_y,
        F.col("sum_xx") - F.col("sum_x") * mean_x,
    )
    prediction = F.when(F.col("min_x") < F.col("max_x"), mean_y + slope * (x - mean_x))
    return (
        apply_range_window(points, ["asset"], add_training_stats, back=bar_seconds)
        .filter(F.col("n") >= min_rows)
        .select(
            *PANEL_KEY,
            F.col("n").alias("train_rows"),
            F.coalesce(prediction, mean_y).alias("forecast"),
            mean_y.alias("baseline"),
            y.alias("actual"),
        )
    )


def _prior_period_sums(points: DataFrame, bar_seconds: int) -> DataFrame:
    """For each asset and time bucket, aggregate the rows whose return was known before it began.

    Signals are shifted by `origin`, the asset's first value, to avoid catastrophic cancellation.
    """
    available_bucket = time_bucket_id(bar_seconds)
    # A row whose return is known in a later bucket is also emitted, with null values, in its own
    # bucket so that this bucket still gets a totals row.
    exploded = points.withColumn(
        TIME_BUCKET, F.explode(F.sequence(time_bucket_id(), available_bucket))
    )
    masked = exploded.withColumn("first_x", F.col("x")).withColumns(
        {
            name: F.when(F.col(TIME_BUCKET) == available_bucket, F.col(name))
            for name in ("x", "y")
        }
    )
    bucket_stats = masked.groupBy("asset", TIME_BUCKET).agg(
        *pair_moments("x", "y"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min_by("first_x", "ts_open").alias("first_x"),
    )
    asset_window = Window.partitionBy("asset").orderBy(TIME_BUCKET)
    prior_window = asset_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_prior_buckets(term: Column) -> Column:
        return F.coalesce(F.sum(term).over(prior_window), F.lit(0))

    n = F.col("n")
    offset = F.col("mean_x") - F.col("origin")
    mean_y = F.col("mean_y")
    return bucket_stats.withColumn(
        "origin", F.first("first_x").over(asset_window)
    ).select(
        "asset",
        TIME_BUCKET,
        "origin",
        sum_prior_buckets(n).alias("n"),
        sum_prior_buckets(n * offset).alias("sum_x"),
        sum_prior_buckets(n * mean_y).alias("sum_y"),
        sum_prior_buckets(F.col("sxx") + n * offset * offset).alias("sum_xx"),
        sum_prior_buckets(F.col("sxy") + n * offset * mean_y).alias("sum_xy"),
        F.min("min_x").over(prior_window).alias("min_x"),
        F.max("max_x").over(prior_window).alias("max_x"),
    )
