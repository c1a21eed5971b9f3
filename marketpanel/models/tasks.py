"""Wrappers that adapt the solvers to Spark's pandas function APIs."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd

from marketpanel.models.solvers import fit_huber_line, nested_f_test, pooled_scatter


def f_tests(
    frames: Iterator[pd.DataFrame], lags: Sequence[int], effects: Mapping[str, int]
) -> Iterator[pd.DataFrame]:
    """Run a Granger causality F-test for each asset, direction and lag order.

    The `samples` column interleaves two variables, ordered by increasing lag. `effects` maps each
    direction to the index of its dependent variable.
    """
    columns = ["asset", "direction", "lags", "n", "f_stat", "p_value"]
    for pdf in frames:
        results = [
            (asset, direction, lag_order, *result)
            for asset, samples in zip(pdf["asset"], pdf["samples"])
            for direction, target_index in effects.items()
            for lag_order in lags
            if (result := _f_test(samples, target_index, lag_order))
        ]
        if results:
            yield pd.DataFrame(results, columns=columns)


def _f_test(
    samples: Sequence[dict], target_index: int, lags: int
) -> tuple[int, float, float] | None:
    valid_samples = [
        s for s in samples if s["depth"] >= lags and s["present"][target_index]
    ]
    sizes = np.array([s["n"] for s in valid_samples], np.int64)
    if (n := int(sizes.sum())) <= 2 * lags + 1:
        return None
    scatter = pooled_scatter(
        sizes, np.array([np.stack(s["lines"]) for s in valid_samples])
    )
    lag_offsets = 2 * np.arange(1, lags + 1)
    indices = [
        *lag_offsets + target_index,
        *lag_offsets + 1 - target_index,
        target_index,
    ]
    return n, *nested_f_test(scatter[np.ix_(indices, indices)], n, lags)


def robust_line(points: pd.DataFrame) -> pd.DataFrame:
    """Fit a Huber regression line to one asset's points."""
    fit = fit_huber_line(points["x"].to_numpy(), points["y"].to_numpy())
    row = (points["asset"].iat[0], len(points), *fit)
    return pd.DataFrame([row], columns=["asset", "n", "delta", "intercept", "slope"])
