"""Numerical routines for F-tests and Huber regression on small summaries aggregated by Spark."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

# A variable is treated as linearly dependent if its unexplained variance fraction is below this.
DEPENDENCE_TOLERANCE = 1e-11

_MAX_STEPS = 5000
_MAX_DEPTH = 2**22


class ConvergenceError(ArithmeticError):
    """Raised when an iterative method fails to converge within its tolerance."""


def nested_f_test(scatter: np.ndarray, n: int, n_added: int) -> tuple[float, float]:
    """Return the F-statistic and p-value for the last `n_added` regressors, or NaN if undefined.

    `scatter` holds the centred cross products of the regressors, followed by the response.
    """
    factor = correlation_cholesky(scatter)
    dof = n - len(scatter)
    if factor is None or dof < 1:
        return math.nan, math.nan
    # The last row splits the response variance into each regressor's increment and the residual.
    variance_ratios = factor[-1] ** 2
    explained = variance_ratios[-1 - n_added : -1].sum()
    residual = variance_ratios[-1]
    p_value = incomplete_beta(residual / (residual + explained), dof / 2, n_added / 2)
    return explained / n_added / (residual / dof), p_value


def pooled_scatter(sample_sizes: np.ndarray, stats: np.ndarray) -> np.ndarray:
    """Merge per-sample statistics into the scatter matrix of the combined data.

    For each sample and variable, `stats` holds the minimum, maximum, mean, and centred cross
    products with itself and the following variables, wrapping around. Constant variables get 0.
    """
    mins = stats[..., 0]
    maxs = stats[..., 1]
    means = stats[..., 2]
    band = stats[..., 3:]
    n_vars = means.shape[1]
    row, offset = np.indices(band.shape[1:])
    scatter = np.zeros((n_vars, n_vars))
    scatter[row, (row + offset) % n_vars] = scatter[(row + offset) % n_vars, row] = (
        band.sum(axis=0)
    )
    deviations = means - np.average(means, axis=0, weights=sample_sizes)
    nonconstant = mins.min(axis=0) < maxs.max(axis=0)
    return (scatter + (sample_sizes * deviations.T) @ deviations) * np.outer(
        nonconstant, nonconstant
    )


def correlation_cholesky(scatter: np.ndarray) -> np.ndarray | None:
    """Return the correlation matrix's Cholesky factor, or None if the variables are collinear."""
    scale = np.sqrt(np.diag(scatter))
    if not (scale > 0).all():
        return None
    try:
        factor = np.linalg.cholesky(scatter / np.outer(scale, scale))
    except np.linalg.LinAlgError:
        return None
    return factor if (np.diag(factor) ** 2 > DEPENDENCE_TOLERANCE).all() else None


def incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularized incomplete beta function by continued fraction (DLMF 8.17.22)."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - incomplete_beta(1 - x, b, a)
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    prefactor = math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) / a
    depth = 16
    value = _beta_continued_fraction(x, a, b, 8)
    while depth <= _MAX_DEPTH:
        previous = value
        value = _beta_continued_fraction(x, a, b, depth)
        if math.isclose(value, previous, rel_tol=1e-13):
            return prefactor / value
        depth *= 2
    raise ConvergenceError(f"the incomplete beta function at {x}, {a}, {b}")


def _beta_continued_fraction(x: float, a: float, b: float, depth: int) -> float:
    tail = 1.0
    for m in range(depth, -1, -1):
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        tail = 1 + odd / (1 + even / tail)
    return tail


def huber_sums(
    x: np.ndarray, y: np.ndarray, delta: float, coefs: np.ndarray
) -> np.ndarray:
    """Compute the nine sums that `minimize_huber` needs at `coefs` (intercept, slope).

    These are the loss; its negative gradient; and the sums of 1, x and x * x, first over inliers
    (|residual| <= `delta`) and then over outliers, which are weighted by delta / |residual|.
    """
    residual = y - coefs[0] - coefs[1] * x
    clipped = np.clip(residual, -delta, delta)
    is_inlier = np.abs(residual) <= delta
    outlier_weights = np.where(
        is_inlier, 0.0, delta / np.maximum(np.abs(residual), delta)
    )
    powers = np.stack([np.ones_like(x), x, x * x])
    return np.hstack(
        [
            clipped @ (residual - clipped / 2),
            powers[:2] @ clipped,
            powers @ is_inlier,
            powers @ outlier_weights,
        ]
    )


def minimize_huber(
    compute_sums: Callable[[np.ndarray], np.ndarray], coefs: np.ndarray
) -> np.ndarray:
    """Minimize the Huber loss of several regressions, one per row of `coefs`.

    `compute_sums` returns a row of `huber_sums` per regression. Damping scales the outliers'
    contribution to the approximate Hessian: 1 gives a reweighted least squares step, which always
    descends, and near 0 gives a Newton step, which is exact once the inlier set is correct.
    """
    sums = compute_sums(coefs)
    damping = np.full(len(coefs), 0.01)
    for _ in range(_MAX_STEPS):
        hessian = (sums[:, 3:6] + damping[:, None] * sums[:, 6:9])[:, [[0, 1], [1, 2]]]
        step = (np.linalg.pinv(hessian, hermitian=True) @ sums[:, 1:3, None])[:, :, 0]
        expected_decrease = (step * sums[:, 1:3]).sum(axis=1)
        if (expected_decrease <= 1e-22 * sums[:, 0]).all():
            return coefs
        trial_sums = compute_sums(coefs + step)
        accepted = (trial_sums[:, 0] <= sums[:, 0] * (1 + 1e-13)) | (damping == 1)
        coefs = np.where(accepted[:, None], coefs + step, coefs)
        sums = np.where(accepted[:, None], trial_sums, sums)
        damping = np.clip(np.where(accepted, damping / 10, damping * 4), 1e-9, 1)
    raise ConvergenceError(f"a Huber line is still moving after {_MAX_STEPS} steps")


def fit_huber_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Fit a Huber regression and return (delta, intercept, slope).

    Delta is twice the median absolute residual of the least-squares fit.
    """
    x_mean, x_std = x.mean(), x.std()
    x_scaled = (x - x_mean) / x_std
    coefs = np.array([y.mean(), x_scaled @ (y - y.mean()) / (x_scaled @ x_scaled)])
    residual = y - coefs[0] - coefs[1] * x_scaled
    delta = 2 * float(np.median(np.abs(residual)))
    if delta > 0:

        def compute_sums(trial_coefs: np.ndarray) -> np.ndarray:
            return huber_sums(x_scaled, residual, delta, trial_coefs[0])[None]

        coefs = coefs + minimize_huber(compute_sums, np.zeros((1, 2)))[0]
    return delta, coefs[0] - coefs[1] * x_mean / x_std, coefs[1] / x_std
