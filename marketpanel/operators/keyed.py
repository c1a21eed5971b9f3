"""Schema enforcement, deduplication and merge logic for keyed tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.sources.schemas import Schema, TableSchema


def conform_to_schema(
    df: DataFrame, schema: TableSchema, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Select and cast columns to match a schema. Defaults fill missing columns, never null values.

    Columns outside the schema are dropped unless listed in `passthrough_cols`.
    """
    return df.selectExpr(*_build_cast_exprs(df, schema, "CAST"), *passthrough_cols)


def conform_input(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Conform external input like `conform_to_schema`, but tolerate cast failures.

    A value that fails to cast becomes null, and the added `malformed` column holds the original
    row as JSON.
    """
    cast_failures = [
        f"`{name}` IS NOT NULL AND TRY_CAST(`{name}` AS {dtype}) IS NULL"
        for name, dtype in schema.columns.items()
        if name in df.columns
    ]
    malformed = f"IF({' OR '.join(['false', *cast_failures])}, to_json(struct(*)), NULL) AS malformed"
    return df.selectExpr(*_build_cast_exprs(df, schema, "TRY_CAST"), malformed).drop(
        *schema.notes
    )


def is_storable(schema: Schema) -> Column:
    """Check that a `conform_input` row has no cast failures and no nulls in required columns."""
    return F.col("malformed").isNull() & is_complete(schema)


def _build_cast_exprs(df: DataFrame, schema: TableSchema, cast: str) -> list[str]:
    input_cols = set(df.columns)

    def get_source_expr(name: str) -> str:
        return f"`{name}`" if name in input_cols else schema.defaults.get(name, "NULL")

    columns = schema.file_columns.items()
    return [
        f"{cast}({get_source_expr(name)} AS {dtype}) AS `{name}`"
        for name, dtype in columns
    ]


def stack(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def is_complete(schema: Schema) -> Column:
    """Check that every required column of a row is non-null."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in schema.required))


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest `order_by` values."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def get_latest_payloads(payloads: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns from the latest payload for each non-null `id`."""
    versions = payloads.filter(F.col("id").isNotNull()).select("id", "seq", *columns)
    return last_per_key(versions, ["id"], ["seq"]).drop("seq")


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Select one row per key with `agg_func`.

    Unlike a window, an aggregate partially deduplicates hot keys before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key]
    selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*key).agg(selected_row.alias("_row")).select(*key, "_row.*")


def get_changed_rows(
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    update_cols: Collection[str] | Mapping[str, str],
    fill_null_cols: Collection[str] = (),
    sequence_by: Sequence[str] = (),
    stamp: str | None = None,
) -> DataFrame:
    """Return the rows that upserting `updates` into `target` would insert or modify.

    Both inputs must have the same columns and one row per key. A row with a new key is inserted
    as is. For a matched key, `update_cols` overwrite the target values, even with null, while
    `fill_null_cols` only replace nulls. If `update_cols` maps names to SQL conditions on `old` and
    `new`, each column is updated only where its condition holds. With `sequence_by`, an update
    applies only if its values in those columns are greater than the target row's. A change to the
    `stamp` column alone is ignored, unless its target value is null.
    """
    conditions = (
        dict(update_cols)
        if isinstance(update_cols, Mapping)
        else dict.fromkeys(update_cols, "true")
    )
    conditions |= {name: f"old.`{name}` IS NULL" for name in fill_null_cols}
    merge_exprs = {
        name: f"IF(_stored IS NULL OR {conditions.get(name, 'false')}, new.`{name}`, old.`{name}`)"
        for name in target.columns
        if name not in key
    }
    compare_cols = [
        name for name in merge_exprs if name in conditions and name != stamp
    ]
    unchanged_checks = [
        f"{merge_exprs[name]} <=> old.`{name}`" for name in compare_cols
    ]
    unchanged_checks += [f"old.`{stamp}` IS NOT NULL"] if stamp else []
    update_condition = f"NOT ({' AND '.join(['true', *unchanged_checks])})"
    if sequence_by:
        new, old = (
            ", ".join(f"{side}.`{name}`" for name in sequence_by)
            for side in ("new", "old")
        )
        update_condition += f" AND struct({new}) > struct({old})"

    existing = target.withColumn("_stored", F.lit(True))
    joined = updates.alias("new").join(existing.alias("old"), list(key), "left")
    select_exprs = (f"{expr} AS `{name}`" for name, expr in merge_exprs.items())
    return joined.filter(f"_stored IS NULL OR {update_condition}").selectExpr(
        *key, *select_exprs
    )
