"""Test that reconciliation shuffles full rows only for mismatched records."""

import pytest

from marketpanel.operators import joins
from marketpanel.operators.reconcile import differences
from tests.helpers import values, measure_job


def test_matching_rows_are_not_shuffled_in_full(spark):
    def reconcile():
        results.extend(values(differences(left_df, right_df, ["asset", "id"])))

    noise_cols = [f"double(xxhash64(id, {n})) AS c{n}" for n in range(30)]
    results = []
    left_df, right_df = (
        spark.range(10_000).selectExpr(
            "'A' AS asset", "id", f"{mark_expr} AS mark", *noise_cols
        )
        for mark_expr in ("false", "id < 10")
    )
    full_shuffle_bytes = 2 * 10_000 * len(noise_cols) * 8
    assert measure_job(spark, reconcile).shuffled_bytes < full_shuffle_bytes / 4
    assert results == [("A", 0, 0, 9990, 10, ["mark"])]


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_handles_swapped_nulls_rounding_and_null_or_duplicate_keys(
    spark, monkeypatch, few_keys
):
    monkeypatch.setattr(joins, "FEW_KEYS", few_keys)
    shared = [("A", None, 1.0, 1.0), (None, 1, 1.0, 1.0), ("B", 1, 1.0, float("nan"))]
    left = [("A", 1, None, 2.0), ("A", 2, 1e9, 0.0), ("B", 1, 3.0, float("nan"))]
    right = [("A", 1, 2.0, None), ("A", 2, 1e9 + 0.5, -0.0), ("C", 1, None, None)]
    schema = "asset string, id long, x double, y double"
    left_df, right_df = (
        spark.createDataFrame([*shared, *rows], schema) for rows in (left, right)
    )
    assert values(differences(left_df, right_df, ["asset", "id"])) == [
        (None, 1, 1, 0, 0, []),
        ("A", 1, 1, 1, 1, ["x", "y"]),
        ("B", 0, 0, 1, 1, ["x"]),
        ("C", 0, 1, 0, 0, []),
    ]
