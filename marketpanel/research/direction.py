"""A classifier for the direction of an asset's next-bar return."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.panel import clean_rows
from marketpanel.operators.ranking import with_running_totals
from marketpanel.research.samples import nullify_non_finite
from marketpanel.sources.schemas import PANEL_KEY, PRICE_FEATURES, SIGNALS

FEATURES = (*PRICE_FEATURES, "post_count", *SIGNALS)

_CLIP_DEVIATIONS = 3


def split_by_time(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split clean rows labelled `went_up` into train (earliest 80% of timestamps) and test sets."""
    examples = clean_rows(
        nullify_non_finite(panel, FEATURES), "ret_1bar", "sentiment_mean"
    ).select(*PANEL_KEY, *FEATURES, (F.col("ret_1bar") > 0).alias("went_up"))
    timestamps = examples.select("ts_open").distinct().withColumn("panel", F.lit(0))
    ranked_timestamps = with_running_totals(
        timestamps, ["panel"], ["ts_open"], F.lit(1)
    )
    (train_cutoff,) = (
        ranked_timestamps.filter("5 * running <= 4 * total")
        .agg(F.max("ts_open"))
        .first()
    )
    is_train = (
        F.lit(False) if train_cutoff is None else F.col("ts_open") <= train_cutoff
    )
    return examples.filter(is_train), examples.filter(~is_train)


def fit_direction(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> PipelineModel | None:
    """Fit a logistic regression across all assets, or return None if there are no training rows.

    Features are standardized to z-scores and clipped to limit the influence of outliers, with
    nulls imputed as 0. Returns are mostly noise, so an L1 penalty drops every feature whose effect
    is within two standard errors of zero.
    """
    stat_exprs = (F.array(F.avg(name), F.stddev_pop(name)) for name in features)
    row_count, *feature_stats = train_df.agg(F.count("*"), *stat_exprs).first()
    if not row_count:
        return None
    zscore_sql = ", ".join(
        f"{_clipped_zscore_sql(name, mean, stddev)} AS z_{name}"
        for name, (mean, stddev) in zip(features, feature_stats)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {zscore_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"z_{name}" for name in features], outputCol="features"
        ),
        LogisticRegression(
            family="binomial",
            elasticNetParam=1.0,
            regParam=row_count**-0.5,
            maxIter=1000,
            tol=1e-4,
        ),
    ]
    labelled = train_df.withColumn("label", F.col("went_up").cast("double"))
    model = Pipeline(stages=stages).fit(labelled)
    regression = model.stages[-1]
    if regression.summary.totalIterations >= regression.getMaxIter():
        raise RuntimeError("the direction model has not converged")
    return model


def predict_direction(df: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the predicted probability `prob_up`, defaulting to 0.5 if `model` is None."""
    if model is None:
        return df.withColumn("prob_up", F.lit(0.5))
    # Score with a column expression to stay within whole-stage codegen. Serializing the fitted
    # model to tasks fails in Spark 4.1 once the session has used an Observation.
    scaler, assembler, regression = model.stages
    terms = zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
    logit = sum(
        (F.col(name) * weight for name, weight in terms), F.lit(regression.intercept)
    )
    return scaler.transform(df).select(
        *df.columns, (1 / (1 + F.exp(-logit))).alias("prob_up")
    )


def area_under_curve(df: DataFrame, score_column: str) -> float:
    """Compute the area under the ROC curve of `score_column` against the `went_up` label."""
    labelled = df.select(score_column, F.col("went_up").cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol=score_column).evaluate(
        labelled
    )


def _clipped_zscore_sql(name: str, mean: float | None, stddev: float | None) -> str:
    if not stddev:
        return "0D"
    zscore = f"coalesce(({name} - {mean!r}D) / {stddev!r}D, 0D)"
    return f"greatest(-{_CLIP_DEVIATIONS}D, least({_CLIP_DEVIATIONS}D, {zscore}))"
