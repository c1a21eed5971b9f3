"""Build pushdown predicates from a table of keys, for data skipping with Parquet statistics."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Up to POINTS values use equality predicates. Larger sets use at most RANGES range predicates.
POINTS, RANGES = 500, 64

_PREFIX_LENGTHS = (0, 1, 2, 3, 4, 6, 8, 11, 14)


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a compact predicate matching every value of a string column, allowing false positives.

    On files sorted by that column, the scan can skip pages that contain none of the keys. Large key
    sets are grouped by the longest prefix that yields at most `RANGES` groups. Source services
    assign increasing IDs, so a batch of any size usually falls into a few narrow ranges.
    """
    values = keys_df.select(F.col(column).cast("binary").alias("value")).dropna()
    sample = values.distinct().limit(POINTS + 1).collect()
    if len(sample) <= POINTS:
        predicates = [f"`{column}` = {_to_sql_literal(value)}" for (value,) in sample]
    else:
        predicates = [
            f"`{column}` >= {_to_sql_literal(low)} AND `{column}` <= {_to_sql_literal(high)}"
            for low, high in _compute_key_ranges(
                values, [bytes(value) for (value,) in sample]
            )
        ]
    return F.expr(" OR ".join(predicates) or "false")


def _compute_key_ranges(
    values: DataFrame, sample: list[bytes]
) -> list[tuple[bytes, bytes]]:
    # A prefix length with too many groups in the sample also has too many in the full set.
    lengths = [
        n for n in _PREFIX_LENGTHS if len({value[:n] for value in sample}) <= RANGES
    ]
    prefix_bounds = values.groupBy(
        F.substring("value", 1, max(lengths)).alias("prefix")
    ).agg(F.min("value").alias("low"), F.max("value").alias("high"))
    exploded = prefix_bounds.withColumn("length", F.explode(F.lit(lengths)))
    groups = exploded.groupBy("length", F.substring("prefix", 1, F.col("length")))
    bounds = groups.agg(F.min("low"), F.max("high")).orderBy("length")
    # Longer prefixes yield more groups, so the limit covers every length with at most RANGES groups.
    by_length = defaultdict(list)
    for length, _, low, high in bounds.limit(
        len(_PREFIX_LENGTHS) * RANGES + 1
    ).collect():
        by_length[length].append((low, high))
    cutoff_length = min(
        (n for n, ranges in by_length.items() if len(ranges) > RANGES), default=None
    )
    return by_length[
        max(n for n in by_length if cutoff_length is None or n < cutoff_length)
    ]


def _to_sql_literal(value: bytes) -> str:
    return f"CAST(X'{value.hex()}' AS STRING)"
