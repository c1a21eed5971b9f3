"""Test statistics with no SQL equivalent against brute force, known values and held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Observation
from pyspark.sql import functions as F

from marketpanel.models import solvers
from marketpanel.plans import learning
from marketpanel.queries.catalog import QUERIES
from marketpanel.queries.definitions import list_sql_queries
from marketpanel.queries.sentiment import SCORE_TABLES
from marketpanel.queries.snapshot import Snapshot, create_scratch_store
from marketpanel.research import (
    direction,
    granger,
    language,
    regimes,
    regression,
    robust,
)
from marketpanel.settings import BAR_SECONDS
from marketpanel.sources.schemas import PANEL, RETURNS
from tests.helpers import assert_same_rows, values
from tests.rows import at, panel_row


@pytest.fixture(params=["sample_dir", "odd_dir"])
def panel(request, spark):
    return Snapshot(spark, request.getfixturevalue(request.param)).panel()


def clean(panel, *required_cols) -> pd.DataFrame:
    rows = panel.filter(
        "has_price AND has_sentiment AND sentiment_quality = 'high'"
    ).toPandas()
    return rows.dropna(subset=list(required_cols))


def residuals(regressors, y):
    design = np.column_stack([np.ones(len(y)), *regressors])
    full_rank = np.linalg.matrix_rank(design) == design.shape[1]
    return y - design @ np.linalg.lstsq(design, y)[0], full_rank


def f_tail(f, d1, d2):
    """Compute P(F > f) by integrating the beta density with the substitution x = sin(angle)**2."""

    def integrate(upper):
        nodes, weights = np.polynomial.legendre.leggauss(400)
        angles = (nodes + 1) * upper / 2
        return (
            upper * weights @ (np.sin(angles) ** (d2 - 1) * np.cos(angles) ** (d1 - 1))
        )

    return integrate(math.asin(math.sqrt(d2 / (d2 + d1 * f)))) / integrate(math.pi / 2)


@pytest.mark.parametrize("query", sorted(set(QUERIES) - set(list_sql_queries())))
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert QUERIES[query](spark, empty_dir).count() == 0


def test_granger_tests_match_restricted_and_unrestricted_regressions(panel):
    expected = []
    for asset, rows in panel.toPandas().groupby("asset"):
        rows = rows.set_index("ts_open")
        for name, (cause, effect) in granger.DIRECTIONS.items():
            for lags in (1, 3, 6):
                lagged = [
                    rows[column].reindex(rows.index - lag * BAR_SECONDS).to_numpy()
                    for column in (effect, cause)
                    for lag in range(1, lags + 1)
                ]
                sample = np.array([*lagged, rows[effect].to_numpy()])
                *regressors, y = sample[:, ~np.isnan(sample).any(axis=0)]
                if (dof := len(y) - 2 * lags - 1) > 0:
                    restricted, _ = residuals(regressors[:lags], y)
                    unrestricted, full_rank = residuals(regressors, y)
                    f_test = (None, None)
                    if full_rank and unrestricted @ unrestricted > 1e-20:
                        f = (
                            (restricted @ restricted - unrestricted @ unrestricted)
                            / lags
                            / (unrestricted @ unrestricted / dof)
                        )
                        f_test = (f, f_tail(f, lags, dof))
                    expected.append((asset, name, lags, len(y), *f_test))
    assert_same_rows(granger.granger_tests(panel), expected, tolerance=1e-8)


@pytest.mark.parametrize("freedom", [1, 7, 5_000, 10**7])
@pytest.mark.parametrize("f", [0.0, 1e-6, 0.9, 2.1, 40.0])
def test_incomplete_beta_matches_closed_form(freedom, f):
    x, a = freedom / (freedom + 2 * f), freedom / 2
    assert solvers.incomplete_beta(x, a, 1) == pytest.approx(x**a, rel=1e-7)
    assert solvers.incomplete_beta(x, 0.5, 0.5) == pytest.approx(
        2 * math.asin(x**0.5) / math.pi
    )


@pytest.mark.parametrize("f", [0.5, 2.9, 3.1, 30.0])
def test_large_sample_tail_probability_matches_normal_limit(f):
    tail = solvers.incomplete_beta(1e8 / (1e8 + f), 5e7, 0.5)
    assert tail == pytest.approx(math.erfc(math.sqrt(f / 2)), rel=1e-5)


def test_fixed_effects_match_demeaned_regression(panel):
    terms, expected = list(regression.PANEL_TERMS), []
    for horizon in RETURNS:
        rows = clean(panel, horizon, *terms)
        sample = rows[[*terms, horizon]]
        demeaned = sample - sample.groupby(rows["asset"]).transform("mean")
        x, y = demeaned[terms], demeaned[horizon]
        coefficients = np.linalg.lstsq(x, y)[0]
        cluster_scores = (
            x.mul(y - x @ coefficients, axis=0).groupby(rows["asset"]).sum().to_numpy()
        )
        xtx_inv = np.linalg.inv(x.T @ x)
        std_errors = np.sqrt(
            np.diag(xtx_inv @ cluster_scores.T @ cluster_scores @ xtx_inv)
        )
        for term, *estimate in zip(terms, coefficients, std_errors):
            expected.append((horizon, term, len(rows), len(cluster_scores), *estimate))
    assert_same_rows(regression.fit_fixed_effects(panel), expected)


def test_fixed_effects_require_two_assets_and_non_collinear_terms(panel):
    single_asset_df = panel.filter(panel.asset == clean(panel)["asset"].mode()[0])
    assert regression.fit_fixed_effects(single_asset_df).isEmpty()
    collinear_df = panel.withColumn(
        "log_volume", 3 * panel.sentiment_mean - panel.realized_vol_6
    )
    assert regression.fit_fixed_effects(collinear_df).isEmpty()


@pytest.mark.parametrize("share_in_tasks", [1.0, 0.4])
def test_huber_loss_gradient_is_zero_at_fitted_coefficients(
    panel, monkeypatch, share_in_tasks
):
    by_asset = clean(panel, "sentiment_mean", "ret_1bar").groupby("asset")
    monkeypatch.setattr(
        robust, "TASK_POINTS", int(by_asset.size().quantile(share_in_tasks))
    )
    assert (by_asset.size().max() > robust.TASK_POINTS) == (share_in_tasks < 1)
    fits = {asset: fit for asset, *fit in values(robust.fit_huber_regressions(panel))}
    for asset, rows in by_asset:
        x = rows["sentiment_mean"].to_numpy()
        y = rows["ret_1bar"].to_numpy()
        if len(x) >= 10 and x.min() < x.max():
            n, delta, intercept, slope = fits.pop(asset)
            assert (n, delta) == (
                len(x),
                pytest.approx(2 * np.median(abs(residuals([x], y)[0]))),
            )
            clipped_resid = np.clip(y - intercept - slope * x, -delta, delta)
            assert [clipped_resid.mean(), (clipped_resid * x).mean()] == pytest.approx(
                [0, 0], abs=1e-10
            )
    assert not fits


def test_huber_solver_converges_on_heavy_tailed_samples():
    rng = np.random.default_rng(0)
    for _ in range(1500):
        n = rng.integers(10, 40)
        x = np.append(rng.standard_cauchy(n - 2).round(rng.integers(0, 3)), [0, 1])
        y = rng.standard_cauchy(n) ** 3 * (rng.random(n) < rng.random())
        delta, intercept, slope = solvers.fit_huber_line(x, y)
        clipped_resid = np.clip(y - intercept - slope * x, -delta, delta)
        assert (
            max(abs(clipped_resid.mean()), abs((clipped_resid * x).mean() / x.std()))
            <= 1e-7 * delta
        )


def test_huber_solver_recovers_exact_linear_fit():
    x = np.arange(12.0)
    assert solvers.fit_huber_line(x, 2 - 0.5 * x) == pytest.approx((0, 2, -0.5))


def test_regimes_are_converged_ordered_by_size_and_deterministic(panel):
    features = list(regimes.REGIME_FEATURES)
    regimes_df = regimes.find_regimes(panel)
    rows = clean(panel, *features).merge(
        regimes_df.toPandas(), how="outer", validate="1:1"
    )
    points = (rows[features] - rows[features].mean()) / rows[features].std()
    centroids = points.groupby(rows["regime"]).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)

    sizes = rows["regime"].value_counts().sort_index()
    assert list(sizes.index) == [1, 2, 3, 4] and sizes.is_monotonic_decreasing
    assert rows["distance"].to_numpy() == pytest.approx(
        distances[rows.index, rows["regime"] - 1]
    )
    assert (distances.argmin(axis=1) + 1 == rows["regime"]).mean() >= 0.99
    assert_same_rows(regimes.find_regimes(panel.repartition(5)), regimes_df)


@pytest.mark.parametrize("sizes", [[1], [7], [5, 2], [500, 3, 2, 1]])
def test_few_distinct_points_are_assigned_separate_regimes(rows_of, sizes):
    constant_features = dict.fromkeys(regimes.REGIME_FEATURES, 0.1)
    rows = [
        panel_row(
            at(n), asset=str(rank), **constant_features | {"sentiment_mean": rank / 7}
        )
        for rank, size in enumerate(sizes, start=1)
        for n in range(size)
    ]
    regimes_df = regimes.find_regimes(rows_of(PANEL, *rows)).select(
        "asset", "regime", "distance"
    )
    assert_same_rows(
        regimes_df, [(row["asset"], int(row["asset"]), 0.0) for row in rows]
    )


def test_classifier_beats_majority_class_baseline_and_is_reusable(spark, sample_dir):
    store, snapshot = create_scratch_store(spark, sample_dir, *SCORE_TABLES)
    training = learning.train_classifier(store)
    rows = training.predictions.join(
        snapshot.posts(), ["platform", "post_id"]
    ).toPandas()
    held_out = rows.dropna(subset=["label"])
    accuracy = (held_out["label"] == held_out["predicted"]).mean()

    assert (held_out["post_ts"] % 5 == 0).all()
    assert training.quality["accuracy"] == pytest.approx(accuracy)
    assert accuracy >= held_out["label"].value_counts(normalize=True).max() + 0.1
    assert rows["confidence"].between(1 / 3, 1).all()
    assert rows.groupby("text_body")["confidence"].nunique().max() == 1

    texts_df = spark.createDataFrame(rows[["platform", "post_id", "text_body"]])
    predictions_df = learning.classify_posts(store, texts_df)
    assert_same_rows(
        predictions_df, training.predictions.select(*predictions_df.columns)
    )


@pytest.mark.parametrize(
    ("examples", "answer"),
    [
        ([], ("neutral", 1 / 3)),
        ([("bear", "...")], ("bear", 1.0)),
        ([("bull", "up"), ("bull", "up"), ("bear", "down")], ("bull", 2 / 3)),
    ],
)
def test_out_of_vocabulary_text_falls_back_to_class_priors(spark, examples, answer):
    train_df = spark.createDataFrame(examples, "label string, text_body string")
    texts_df = spark.createDataFrame(
        [(1, "sideways"), (2, "")], "id int, text_body string"
    )
    predictions_df = language.classify(texts_df, language.fit_classifier(train_df))
    assert_same_rows(predictions_df, [(1, *answer), (2, *answer)], tolerance=1e-5)


def test_direction_model_is_comparable_to_sentiment_baseline_and_is_saved(
    spark, large_sample_dir
):
    store, snapshot = create_scratch_store(spark, large_sample_dir, PANEL)
    training = learning.train_direction_model(store)
    sample = clean(snapshot.panel(), "ret_1bar", "sentiment_mean")
    timestamps = sorted(set(sample["ts_open"]))
    held_out = sample[sample["ts_open"].isin(timestamps[len(timestamps) * 4 // 5 :])]
    rows = held_out.merge(training.predictions.toPandas(), how="outer", validate="1:1")
    is_up = rows["ret_1bar"] > 0

    def compute_auc(column):
        return (rows[column].rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (
            ~is_up
        ).sum()

    assert len(rows) == len(held_out) and (rows["went_up"] == is_up).all()
    assert compute_auc("prob_up") >= compute_auc("sentiment_mean") - 0.03
    expected = {
        "auc": compute_auc("prob_up"),
        "sentiment_auc": compute_auc("sentiment_mean"),
    }
    assert training.quality == pytest.approx(expected, abs=1e-3)

    _, test_df = direction.split_by_time(snapshot.panel())
    scored_df = PipelineModel.load(training.model_path).transform(test_df)
    predictions_df = scored_df.withColumn("prob_up", vector_to_array("probability")[1])
    assert_same_rows(
        predictions_df.select(*training.predictions.columns), training.predictions
    )
    assert not set(direction.FEATURES) & set(RETURNS)


@pytest.mark.parametrize(
    ("bars", "change", "prob_up"), [(1, 1.0, 0.5), (5, 1.0, 1), (5, -1.0, 0)]
)
def test_direction_model_handles_single_class_history(
    store, rows_of, bars, change, prob_up
):
    rows = (
        panel_row(at(n), ret_1bar=change, sentiment_mean=n / 9) for n in range(bars)
    )
    store.panel.append(rows_of(PANEL, *rows))
    assert values(learning.train_direction_model(store).predictions, "prob_up") == [
        (prob_up,)
    ]


def test_ml_models_treat_nan_and_infinity_as_missing(store, rows_of):
    volatilities = [math.nan, math.inf, -math.inf, *range(17)]
    constant_features = dict.fromkeys(regimes.REGIME_FEATURES, 0.1)
    rows = [
        panel_row(
            at(n),
            ret_1bar=(-1.0) ** n,
            **constant_features | {"realized_vol_6": volatility},
        )
        for n, volatility in enumerate(volatilities)
    ]
    store.panel.append(rows_of(PANEL, *rows))
    assert regimes.find_regimes(store.panel.read()).count() == 17
    predictions_df = learning.train_direction_model(store).predictions
    assert predictions_df.filter("prob_up BETWEEN 0 AND 1").count() == 4


@pytest.mark.parametrize("query", ["panel_regimes", "return_direction_model"])
def test_ml_models_run_in_session_with_observed_metrics(spark, odd_dir, query):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert not QUERIES[query](spark, odd_dir).isEmpty()


def test_solvers_raise_on_non_convergence(monkeypatch):
    assert solvers.incomplete_beta(0.5, 1e8, 1e8) == pytest.approx(0.5, rel=1e-5)
    monkeypatch.setattr(solvers, "_MAX_DEPTH", 200)
    monkeypatch.setattr(solvers, "_MAX_STEPS", 1)
    with pytest.raises(solvers.ConvergenceError):
        solvers.incomplete_beta(0.5, 1e8, 1e8)
    with pytest.raises(solvers.ConvergenceError):
        solvers.fit_huber_line(*np.random.default_rng(1).standard_cauchy((2, 100)))
