"""Bivariate moments, and the linear regression and correlation derived from them."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def pair_moments(x: str, y: str, window: WindowSpec | None = None) -> list[Column]:
    """Return the aggregates n, mean_x, mean_y and the centred sums sxx, syy and sxy.

    `x` and `y` must be null in the same rows. A constant variable gets a sum of squares of exactly
    0. It is detected from min and max, since merging partial variances adds floating-point error.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    n = apply_window(F.count(x))
    x_varies = apply_window(F.min(x)) < apply_window(F.max(x))
    y_varies = apply_window(F.min(y)) < apply_window(F.max(y))
    return [
        n.alias("n"),
        apply_window(F.avg(x)).alias("mean_x"),
        apply_window(F.avg(y)).alias("mean_y"),
        F.when(x_varies, apply_window(F.var_pop(x)) * n).otherwise(0.0).alias("sxx"),
        F.when(y_varies, apply_window(F.var_pop(y)) * n).otherwise(0.0).alias("syy"),
        F.when(x_varies & y_varies, apply_window(F.covar_pop(x, y)) * n)
        .otherwise(0.0)
        .alias("sxy"),
    ]


def both_have_variance() -> Column:
    """Return whether both variables have nonzero variance."""
    return (F.col("sxx") > 0) & (F.col("syy") > 0)


def correlation() -> Column:
    """Return the Pearson correlation, or null if either variable is constant."""
    ratio = F.try_divide(F.col("sxy"), F.sqrt("sxx") * F.sqrt("syy"))
    return F.when(
        both_have_variance(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    )


def slope() -> Column:
    """Return the least-squares slope of y on x, or null if x is constant."""
    return F.try_divide(F.col("sxy"), F.col("sxx"))


def intercept() -> Column:
    """Return the least-squares intercept, or null if x is constant."""
    return F.col("mean_y") - slope() * F.col("mean_x")
