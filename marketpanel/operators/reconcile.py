"""Reconcile two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import KeySet
from marketpanel.operators.keyed import stack
from marketpanel.session import checkpoint

# Excluded from comparisons because they record when a row was written, not its content.
AUDIT_TIMESTAMP_COLUMNS = ("ingested_at", "updated_at", "logged_at", "computed_at")
TOLERANCE = 1e-9

_COUNT_COLUMNS = ("only_a", "only_b", "equal_rows", "differing_rows")
_UNMATCHED_EXPRS = ("int(b IS NULL) AS only_a", "int(a IS NULL) AS only_b")


def diff_rows(
    a: DataFrame, b: DataFrame, key: Sequence[str], tolerance: float = TOLERANCE
) -> DataFrame:
    """Full outer join on `key`, returning structs `a` and `b` and the sorted `changed` column names.

    Comparisons are null-safe. Doubles are equal within `tolerance` times the larger magnitude.
    """
    dtypes = {
        name: dtype
        for name, dtype in a.dtypes
        if name not in (*key, *AUDIT_TIMESTAMP_COLUMNS)
    }

    def differs(name: str) -> Column:
        x, y = F.col("a")[name], F.col("b")[name]
        if dtypes[name] != "double":
            return ~x.eqNullSafe(y)
        relative_diff = F.try_divide(F.abs(x - y), F.greatest(F.abs(x), F.abs(y)))
        return ~x.eqNullSafe(y) & ~F.coalesce(relative_diff <= tolerance, F.lit(False))

    left, right = (
        df.select(*key, F.struct(*dtypes).alias(side)) for side, df in zip("ab", (a, b))
    )
    changed_cols = F.array_compact(
        F.array(*(F.when(differs(name), name) for name in sorted(dtypes)))
    )
    is_matched = F.col("a").isNotNull() & F.col("b").isNotNull()
    return left.join(right, list(key), "full").withColumn(
        "changed", F.when(is_matched, changed_cols)
    )


def differences(
    a: DataFrame,
    b: DataFrame,
    key: Sequence[str],
    by: str = "asset",
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Count unmatched, equal and differing rows per value of `by`, and list the changed columns.

    `by` must be a key column. Rows are first joined using only the key and a 64-bit hash of their
    values. Only rows whose hashes differ are shuffled in full and compared column by column.
    """
    value_cols = sorted(
        name for name in a.columns if name not in (*key, *AUDIT_TIMESTAMP_COLUMNS)
    )
    partial_counts = []
    # Skip the hash pass if the types differ, since equal values would hash differently, or if each
    # group is a single row, where two passes are not worth the cost.
    if (
        list(key) != [by]
        and a.select(*key, *value_cols).dtypes == b.select(*key, *value_cols).dtypes
    ):
        prescreened_df = checkpoint(_prescreen_matches(a, b, key, value_cols, by))
        mismatch_keys = KeySet(
            prescreened_df.filter("doubtful IS NOT NULL").select("doubtful.*"), key
        )
        # Count all matched keys as equal, then subtract those that turn out to differ.
        partial_counts.append(prescreened_df.drop("doubtful"))
        diff_df = diff_rows(
            mismatch_keys.near(a), mismatch_keys.near(b), key, tolerance
        )
        count_exprs = ["-int(array_size(changed) > 0) AS equal_rows"]
    else:
        diff_df = diff_rows(a, b, key, tolerance)
        count_exprs = [*_UNMATCHED_EXPRS, "int(array_size(changed) = 0) AS equal_rows"]
    differing_expr = "int(array_size(changed) > 0) AS differing_rows"
    partial_counts.append(
        diff_df.selectExpr(f"`{by}`", "changed", *count_exprs, differing_expr)
    )

    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
    changed_exprs = (
        F.when(F.bool_or(F.array_contains("changed", name)), name)
        for name in value_cols
    )
    changed_cols = F.array_compact(F.array(*changed_exprs)).alias("changed_columns")
    return stack(partial_counts).groupBy(by).agg(*sums, changed_cols)


def _prescreen_matches(
    a: DataFrame, b: DataFrame, key: Sequence[str], value_cols: Sequence[str], by: str
) -> DataFrame:
    """Count matched and unmatched rows per value of `by`, comparing row hashes.

    Each key with a hash mismatch gets its own output row, with the key in `doubtful`.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(*value_cols, *(F.col(name).isNull() for name in value_cols))
    left, right = (
        df.select(*key, row_hash.alias(side)) for side, df in zip("ab", (a, b))
    )
    mismatch_key = F.when(F.col("a") != F.col("b"), F.struct(*key)).alias("doubtful")
    return (
        left.join(right, list(key), "full")
        .groupBy(by, mismatch_key)
        .agg(
            F.count_if(F.col("b").isNull()).alias("only_a"),
            F.count_if(F.col("a").isNull()).alias("only_b"),
            F.count_if(F.col("a").isNotNull() & F.col("b").isNotNull()).alias(
                "equal_rows"
            ),
        )
    )
