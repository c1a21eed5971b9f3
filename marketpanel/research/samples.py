"""Long-format samples and cross-product matrices shared by the statistical analyses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.panel import clean_rows
from marketpanel.operators.spreading import repartition_small_input
from marketpanel.sources.schemas import PANEL_KEY, RETURNS


def nullify_non_finite(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NaN and infinite values with null, as a single one corrupts a fit for all assets."""
    return df.withColumns(
        {
            name: F.expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
            for name in columns
        }
    )


def melt(df: DataFrame, columns: Iterable[str], name: str, value: str) -> DataFrame:
    """Unpivot `columns` into (`name`, `value`) rows, dropping nulls and keeping other columns."""
    value_cols = list(columns)
    id_cols = [column for column in df.columns if column not in value_cols]
    stack_args = ", ".join(
        f"'{column}', CAST({column} AS double)" for column in value_cols
    )
    stacked = df.selectExpr(
        *id_cols, f"stack({len(value_cols)}, {stack_args}) AS ({name}, {value})"
    )
    return stacked.filter(F.col(value).isNotNull())


def signal_return_pairs(panel: DataFrame, signals: Sequence[str]) -> DataFrame:
    """Unpivot each clean row into a signal value `x` and return `y` per `signal` and `horizon`."""
    clean_df = repartition_small_input(
        clean_rows(panel).select(*PANEL_KEY, *signals, *RETURNS), *PANEL_KEY
    )
    return melt(melt(clean_df, signals, "signal", "x"), RETURNS, "horizon", "y")


def scatter_matrices(df: DataFrame, group_cols: Sequence[str], width: int) -> DataFrame:
    """Compute `n` and `scatter`, the centred cross products of the `values` array, per group.

    Arrays within a group must have the same length, at most `width`. Each matrix row uses built-in
    aggregates, so groups of any size are partially aggregated before the shuffle. The row for a
    constant variable is exactly 0.
    """
    products = ", ".join(
        f"covar_pop(value, get(values, {j})) * count(*)" for j in range(width)
    )
    zeros = f"array_repeat(0D, {width})"
    row_expr = F.expr(f"IF(min(value) < max(value), array({products}), {zeros})")
    matrix_rows = (
        df.select(*group_cols, "values", F.posexplode("values").alias("place", "value"))
        .groupBy(*group_cols, "place")
        .agg(F.count("*").alias("n"), row_expr.alias("line"))
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    square_matrix = F.transform(
        "scatter", lambda row: F.slice(row, 1, F.size("scatter"))
    )
    matrices = matrix_rows.groupBy(*group_cols).agg(
        F.max("n").alias("n"), sorted_rows.alias("scatter")
    )
    return matrices.withColumn("scatter", square_matrix)


def sample_moments(df: DataFrame, group_cols: Sequence[str], width: int) -> DataFrame:
    """Compute `n` and the moments (`lines`) of the `values` array per group for `pooled_scatter`.

    Each variable is multiplied by only half of the others, which is enough to cover every pair.
    """
    paired_values = (
        f"values[(place + {offset}) % {width}]" for offset in range(width // 2 + 1)
    )
    products = ", ".join(
        f"covar_pop(value, {other}) * count(*)" for other in paired_values
    )
    row_expr = F.expr(f"array(min(value), max(value), avg(value), {products})")
    moment_rows = (
        df.select(*group_cols, "values", F.posexplode("values").alias("place", "value"))
        .groupBy(*group_cols, "place")
        .agg(F.count("*").alias("n"), row_expr.alias("line"))
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("place", "line")))["line"]
    return moment_rows.groupBy(*group_cols).agg(
        F.max("n").alias("n"), sorted_rows.alias("lines")
    )
