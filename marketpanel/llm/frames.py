"""DataFrame helpers that keep operators' temporary columns from colliding with the caller's."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct is wrapped in `explode`, so it is evaluated once per row no matter how many
    downstream columns and filters reference its fields.
    """
    temp_col = unique_column_name(df, "fields")
    with_struct = df.withColumn(temp_col, F.explode(F.array(struct)))
    fields = with_struct.schema[temp_col].dataType.fieldNames()
    return with_struct.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if it is reused or referenced in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def text_or_empty(text_col: str) -> Column:
    """Cast the column to string, replacing null with the empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array. `combine` must be associative and ignore nulls.

    The stride doubles on each pass (Hillis and Steele, 1986), so the scan scales to long arrays.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(acc, lambda value, i: combine(value, F.get(acc, i - stride)))

    def stride_exponents(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.array_size(array))) - 1)

    return let(
        values, lambda array: F.aggregate(stride_exponents(array), array, scan_step)
    )


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in [0, `n_buckets`) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))
