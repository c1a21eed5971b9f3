"""Join strategies for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from marketpanel.session import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_TASK = 2_000_000
# Only the most frequent keys are salted. Any other key has less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 100_000
# Up to FEW_KEYS keys are broadcast directly. Larger sets use a Bloom filter of 64-bit words.
FEW_KEYS, FILTER_WORDS = 20_000, 1_000_000

_KEYS_PER_WORD = 6
_SLOT_BYTES = 8
# Maximum hash table overhead per row (slots and headers), and the growth factor of its pages.
_ENTRY_BYTES, _PAGE_GROWTH = 112, 2


class KeySet:
    """A set of keys for filtering a table without shuffling the whole table.

    `keys_df` is evaluated more than once, so it should be cheap to compute. Its key column types
    must match those of the filtered table. `count` is its approximate row count, if known.
    """

    def __init__(
        self, keys_df: DataFrame, key: Sequence[str], count: int | None = None
    ) -> None:
        self._key = list(key)
        self._keys = keys_df.select(*key)
        self._filter = None
        count = keys_df.count() if count is None else count
        if count > FEW_KEYS:
            self._filter = _build_bloom_filter(self._keys, count)

    def near(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows by key without a shuffle. The result may include false positives."""
        if self._filter is None:
            return rows.join(F.broadcast(self._keys), self._key, "left_semi").select(
                rows.columns
            )
        return rows.join(*self._filter, "left_semi")

    def having(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        if self._filter is None:
            return self.near(rows)
        return (
            self.near(rows)
            .join(self._keys, self._key, "left_semi")
            .select(rows.columns)
        )

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the set (anti join)."""
        if self._filter is None:
            return rows.join(F.broadcast(self._keys), self._key, "left_anti").select(
                rows.columns
            )
        false_positives = self.near(rows).join(self._keys, self._key, "left_anti")
        return rows.join(*self._filter, "left_anti").unionByName(false_positives)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose unique key is in `keys_df`. Small key sets avoid shuffling `rows`."""
    keys, size_bytes = _materialize_with_size(keys_df.select(*key))
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(keys), list(key), "left_semi")
    candidates = rows.join(*_build_bloom_filter(keys, keys.count()), "left_semi")
    return candidates.join(keys.hint("merge"), list(key), "left_semi")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows with skewed keys to a lookup with one row per key (inner, left or semi join).

    The lookup is broadcast if its estimated size is small enough. Otherwise each hot key is salted
    across as many tasks as it needs, and only the lookup rows for hot keys are replicated.
    """
    lookup, size_bytes = _materialize_with_size(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup), list(key), how)
    return join_salted(rows, lookup, key, how)


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup that grows with `rows`, salting hot keys. See `join_lookup`.

    `rows` is evaluated twice.
    """
    key = list(key)
    skewed_keys = rows.groupBy(*key).count().filter(F.col("count") > ROWS_PER_TASK)
    top_keys = skewed_keys.orderBy(F.desc("count")).limit(HOT_KEYS)
    tasks_per_key = F.ceil(F.col("count") / ROWS_PER_TASK).alias("_tasks")
    hot_keys = F.broadcast(checkpoint(top_keys.select(*key, tasks_per_key)))
    num_salts = F.coalesce("_tasks", F.lit(1))
    # Unlike a random salt, the partition ID is stable across task retries.
    # Unlike a row hash, it also distributes exact duplicates.
    partition_id = F.spark_partition_id()
    # Rows with a null join key never match, so they can go to any partition.
    has_null_key = F.expr(" OR ".join(f"`{name}` IS NULL" for name in key))
    salt = F.when(has_null_key, partition_id).otherwise(partition_id % num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_rows = (
        rows.join(hot_keys, key, "left").withColumn("_salt", salt).drop("_tasks")
    )
    salted_lookup = (
        lookup.join(hot_keys, key, "left").withColumn("_salt", all_salts).drop("_tasks")
    )
    return salted_rows.join(salted_lookup.hint("merge"), [*key, "_salt"], how).drop(
        "_salt"
    )


def _build_bloom_filter(keys: DataFrame, count: int) -> tuple[DataFrame, Column]:
    """Build a Bloom filter as a size-capped broadcast table and the join condition that probes it.

    Each key sets three bits of one word. The false positive rate rises beyond a few million keys.
    """
    key_hash = F.xxhash64(*keys.columns)
    num_words = min(count // _KEYS_PER_WORD + 1, FILTER_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 18) % num_words
    mask = F.lit(0).cast("long")
    for shift in (0, 6, 12):
        bit = F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    bitset = checkpoint(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    unset_bits = F.bitwise_not("_bits").bitwiseAND(mask)
    return F.broadcast(bitset), (F.col("_word") == word_index) & (unset_bits == 0)


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint the rows and return them with an upper bound on their hash table size in bytes."""
    materialized = checkpoint(rows)
    row_structs = materialized.select(F.struct("*").alias("row"))
    entry_bytes = _PAGE_GROWTH * _bytes(F.col("row"), rows.schema) + _ENTRY_BYTES
    return materialized, row_structs.agg(F.sum(entry_bytes)).first()[0] or 0


def _bytes(value: Column, kind: DataType) -> Column:
    """Recursively estimate a value's size in bytes: its fixed slot plus variable-length data."""
    slot_bytes = F.lit(_SLOT_BYTES).cast("long")
    if isinstance(kind, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        data_bytes = sum(
            (_bytes(value[field.name], field.dataType) for field in kind), F.lit(0)
        )
    elif isinstance(kind, ArrayType):
        data_bytes = F.aggregate(
            value, slot_bytes, lambda acc, x: acc + _bytes(x, kind.elementType)
        )
    elif isinstance(kind, MapType):
        data_bytes = _bytes(F.map_keys(value), ArrayType(kind.keyType))
        data_bytes += _bytes(F.map_values(value), ArrayType(kind.valueType))
    else:
        return slot_bytes
    return slot_bytes + F.coalesce(data_bytes, F.lit(0))
