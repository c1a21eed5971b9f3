"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

A signature has m chunks. By the pigeonhole principle, two signatures that differ in fewer than 2m
symbols have a chunk with at most one mismatch. Each chunk is indexed once per possible mismatch
position, so all such pairs share a key. Documents whose keys have the same minimum id form a group.

Pairs are never materialized as rows. They are compared within tiles of two size-bounded blocks,
in two passes:

1. Each document is compared with its own block and the next block in one of its groups. This
   connects even a very large duplicate cluster at linear cost.
2. In groups that still span multiple components, all cross-component pairs are compared.
   Signatures are compared first, and texts are joined only for documents that have a candidate.

Templated pages create hot keys without being near-duplicates. Before the second pass, oversized
groups are therefore pruned of documents with too many unique shingles to match any other.
"""

from __future__ import annotations

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.components import LINK_SCHEMA, connected_components, star_links
from marketpanel.llm.frames import (
    hash_bucket,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from marketpanel.llm.minhash import (
    BOTH_SIDES,
    CHUNK_SYMBOLS,
    SKETCH_SCHEMA,
    SimilarityConfig,
    Tile,
    shingle_sets,
    sketch,
)
from marketpanel.llm.texts import to_list_array, make_sliced_udf
from marketpanel.operators.joins import filter_by_keys, join_lookup
from marketpanel.session import checkpoint_as_table

BLOCK_SHINGLES = 1_000_000

_KEYS_PER_TASK = 1_000_000
# Minimum load per document, in shingles. This also bounds the number of rows per block.
_MIN_LOAD = 1000
# The first pass only needs to connect each cluster, so much smaller blocks are sufficient.
_FIRST_PASS_SPLIT, _FEWEST_SEATS = 20, 12
_TILE_KEYS = ["pivot", "low", "high"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's integer id, `n_shingles`, duplicate `component_id` and `kept` flag.

    The component id is the minimum id in the connected component, and that document is kept. Every
    match is verified on the full shingle sets, and bucket sizes are not capped. A text shorter than
    a shingle counts as one shingle. Texts are never truncated, and the threshold is inclusive.

    Null or empty texts never match. Rows with a null id never match either; they get a null
    component and are kept. Rows sharing an id are treated as one document, which matches if any of
    its texts does. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(F.col(id_col).cast("long"), text_or_empty(text_col)).toDF(
        "id", "text"
    )
    sketch_fn = partial(
        sketch, shingle_words=similarity.shingle_words, chunks=similarity.chunks()
    )
    sketch_expr = make_sliced_udf(sketch_fn, SKETCH_SCHEMA)("text")
    sketches = checkpoint_as_table(with_struct_fields(texts, sketch_expr).drop("text"))

    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    sets = valid_sketches.groupBy("set_key", "n_shingles", "chunks")
    sets = checkpoint_as_table(
        sets.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    canonical_ids = sets.filter("copies > 1").select(
        "set_key", F.col("id").alias("root")
    )
    exact_links = join_lookup(
        valid_sketches.select("set_key", "id"), canonical_ids, ["set_key"]
    )

    members = checkpoint_as_table(_find_candidate_groups(sets, similarity.chunks()))
    assignments = checkpoint_as_table(
        _assign_blocks(members, sets, block_shingles / _FIRST_PASS_SPLIT)
    )
    candidates = filter_by_keys(texts, assignments, ["id"]).distinct()
    candidates = checkpoint_as_table(
        with_struct_fields(candidates, sketch_expr).drop("set_key")
    )
    first_pass = connected_components(
        _verify_candidates(_build_initial_tiles(assignments), candidates, similarity)
    )
    assignments = _with_component(assignments, first_pass)
    members = _prune_members(
        members, assignments, candidates, similarity, block_shingles / _FIRST_PASS_SPLIT
    )
    tiles = _build_remaining_tiles(members, assignments, block_shingles)
    second_pass = _verify_candidates(
        _narrow(tiles, candidates, similarity), candidates, similarity
    )

    components = connected_components(
        first_pass.union(second_pass).union(exact_links.select("id", "root"))
    )
    is_kept = F.col("id").eqNullSafe(F.col("component"))
    result = _with_component(sketches, components).select(
        "id", "n_shingles", "component", is_kept
    )
    return result.toDF(id_col, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the original rows kept by `find_near_duplicates`, deduplicated by id and text."""
    key = unique_column_name(docs, "key")
    status = unique_column_name(docs, "fate")
    keep_flags = find_near_duplicates(docs, similarity, id_col, text_col).select(
        id_col, "kept"
    )
    by_id = keep_flags.toDF(key, "kept").groupBy(key)
    status_expr = F.when(~F.bool_and("kept"), "goes").when(F.count("*") > 1, "repeats")
    flagged = checkpoint_as_table(
        by_id.agg(status_expr.alias(status)).dropna(subset=status)
    )
    joined = join_lookup(
        docs.withColumn(key, F.col(id_col).cast("long")), flagged, [key], "left"
    )
    # Skip the second scan of the texts unless there are duplicate ids.
    if flagged.filter(F.col(status) == "repeats").isEmpty():
        return joined.filter(F.col(status).isNull()).drop(key, status)
    is_unique = F.col(status).isNull() & F.col(key).isNotNull()
    to_dedup = joined.filter((F.col(status) == "repeats") | F.col(key).isNull())
    return (
        joined.filter(is_unique)
        .union(to_dedup.dropDuplicates([key, text_col]))
        .drop(key, status)
    )


def build_index_keys(signatures: DataFrame) -> DataFrame:
    """Return one (`id`, `key`) row per chunk and symbol position, with that symbol masked out."""
    chunks = signatures.select("id", F.posexplode("chunks").alias("number", "chunk"))
    chunk_offset = F.col("number").cast("long") * CHUNK_SYMBOLS
    keys = (
        F.col("chunk").bitwiseAND(~(0xFF << 8 * pos))
        + F.shiftleft(chunk_offset + pos, 8 * CHUNK_SYMBOLS)
        for pos in range(CHUNK_SYMBOLS)
    )
    return chunks.select("id", F.explode(F.array(*keys)).alias("key"))


def _find_candidate_groups(sets: DataFrame, chunks: int) -> DataFrame:
    """Return each `id` that shares an index key, with the key's minimum id as `pivot`."""
    # Size partitions by the generated keys, which are much larger than the input signatures.
    n_partitions = math.ceil(sets.count() * chunks * CHUNK_SYMBOLS / _KEYS_PER_TASK)
    keys = build_index_keys(
        sets.select("id", "chunks").repartition(max(n_partitions, 1), "id")
    )
    aggs = [
        F.min("id").alias("pivot"),
        F.max("id").alias("last"),
        F.count("*").alias("size"),
    ]
    shared_keys = checkpoint_as_table(
        keys.groupBy("key").agg(*aggs).filter("pivot < last")
    )
    # Most shared keys have only two documents, so their min and max ids cover them without a join.
    large_buckets = shared_keys.filter("size > 2").select("key", "pivot")
    min_max_ids = shared_keys.select(
        "pivot", F.explode(F.array("pivot", "last")).alias("id")
    )
    return min_max_ids.union(
        join_lookup(keys, large_buckets, ["key"]).select("pivot", "id")
    ).distinct()


def _assign_blocks(
    members: DataFrame, sets: DataFrame, block_shingles: float
) -> DataFrame:
    """Return each document's `load` and `block` (out of `blocks`) in its minimum-pivot group."""
    loads = sets.groupBy("id").agg(F.sum(F.greatest("n_shingles", F.lit(_MIN_LOAD))))
    doc_groups = (
        members.groupBy("id")
        .agg(F.min("pivot"))
        .join(loads, "id")
        .toDF("id", "home", "load")
    )
    doc_groups = checkpoint_as_table(doc_groups)
    # With too few documents per block, blocks would often be empty and disconnect their neighbours.
    n_blocks = F.ceil(
        F.least(F.sum("load") / block_shingles, F.count("*") / _FEWEST_SEATS)
    )
    blocks = doc_groups.groupBy("home").agg(n_blocks.alias("blocks"))
    joined = join_lookup(
        doc_groups, blocks.filter("blocks > 1"), ["home"], "left"
    ).fillna({"blocks": 1})
    return joined.withColumn("block", hash_bucket(F.col("blocks"), "id"))


def _build_initial_tiles(assignments: DataFrame) -> DataFrame:
    """Build first-pass tiles that pair each block with itself and the previous block."""
    block = F.col("block")
    tile_ids = F.sequence(block, F.least(block + 1, F.col("blocks") - 1))
    exploded = assignments.select("*", F.explode(tile_ids).alias("high"))
    side = F.when(block == F.col("high"), BOTH_SIDES).otherwise(1)
    columns = ["home", F.col("high") - 1, "high", side, "id", "id"]
    return exploded.select(columns).toDF(*_TILE_KEYS, "side", "id", "component")


def _prune_members(
    members: DataFrame,
    assignments: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    max_load: float,
) -> DataFrame:
    """Remove members that provably cannot match any other document in their group.

    Members of all oversized groups are pooled. A text can only match within the pool if at least
    `percent` of its shingles also occur in other pooled texts.
    """
    by_pivot = members.join(assignments.select("id", "component"), "id").groupBy(
        "pivot"
    )
    oversized = by_pivot.agg(F.count_distinct("component").alias("parts"))
    oversized = checkpoint_as_table(
        oversized.filter(F.col("parts") > max_load / _MIN_LOAD)
    )
    if oversized.isEmpty():
        return members
    pooled_ids = join_lookup(members, oversized, ["pivot"]).select("id").distinct()
    pooled_docs = filter_by_keys(candidates, pooled_ids, ["id"])

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        return to_list_array(shingles.view("int64"), offsets)

    shingle = F.explode(make_sliced_udf(extract_shingles, "array<long>")("text")).alias(
        "shingle"
    )
    id_ranges = (
        pooled_docs.select("id", shingle)
        .groupBy("shingle")
        .agg(F.min("id"), F.max("id"))
    )
    unique_counts = (
        id_ranges.toDF("shingle", "id", "last")
        .filter("id = last")
        .groupBy("id")
        .count()
    )
    # For an id with multiple texts, total minus unique shingles is an upper bound on the overlap.
    sizes = pooled_docs.groupBy("id").agg(F.sum("n_shingles"), F.min("n_shingles"))
    stats = (
        sizes.toDF("id", "total", "fewest").join(unique_counts, "id", "left").fillna(0)
    )
    is_isolated = F.expr(
        f"100 * (total - count) < {similarity.percent} * fewest"
    ).alias("alone")
    flagged = checkpoint_as_table(
        members.join(stats.select("id", is_isolated), "id", "left")
    )
    unpooled_counts = (
        flagged.filter("alone IS NULL")
        .groupBy("pivot")
        .agg(F.count("*").alias("outsiders"))
    )
    flagged = join_lookup(flagged, unpooled_counts, ["pivot"], "left")
    return flagged.filter("outsiders > 0 OR NOT alone").select("pivot", "id")


def _build_remaining_tiles(
    members: DataFrame, assignments: DataFrame, block_shingles: int
) -> DataFrame:
    """In each unresolved group, pair every block outside the largest component with all blocks."""
    block_key = F.struct("home", "block").alias("seat")
    members = checkpoint_as_table(
        members.join(assignments.select("id", "load", "component", block_key), "id")
    )
    component_stats = members.groupBy("pivot", "component").agg(
        F.sum("load").alias("load"),
        F.min("seat").alias("first"),
        F.max("seat").alias("last"),
    )
    group_stats = component_stats.groupBy("pivot").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil((F.sum("load") - F.max("load")) / block_shingles).alias("outer"),
        F.ceil(F.max("load") / block_shingles).alias("inner"),
        (F.min("first") == F.max("last")).alias("all_met"),
    )
    unresolved = join_lookup(
        members, group_stats.filter("outer > 0 AND NOT all_met"), ["pivot"]
    )
    n_outer = F.col("outer")
    n_inner = F.col("inner")
    in_largest = F.col("component") == F.col("largest")
    block = F.when(in_largest, n_outer + hash_bucket(n_inner, "id")).otherwise(
        hash_bucket(n_outer, "id")
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    paired = unresolved.select(
        "*", block.alias("own"), F.explode(other_blocks).alias("other")
    )
    own, other = F.col("own"), F.col("other")
    side = F.when(own == other, BOTH_SIDES).when(own < other, 1).otherwise(2)
    columns = [
        "pivot",
        F.least(own, other),
        F.greatest(own, other),
        side,
        "id",
        "component",
    ]
    return paired.select(columns).toDF(*_TILE_KEYS, "side", "id", "component")


def _narrow(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter each tile to rows whose signature is close to that of a row in another component."""
    columns = tiles.columns

    def filter_tile(rows: pa.Table) -> pa.Table:
        return Tile(rows, similarity).rows_with_candidates().select(columns)

    with_signatures = tiles.join(candidates.drop("text"), "id")
    return with_signatures.groupBy(_TILE_KEYS).applyInArrow(
        filter_tile, tiles.schema.toNullable()
    )


def _verify_candidates(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each tile's candidate pairs and return links connecting the matched components."""

    def verify_tile(rows: pa.Table) -> pa.Table:
        tile = Tile(rows, similarity)
        tile.link()
        return star_links(tile.components, tile.roots)

    return (
        tiles.join(candidates, "id")
        .groupBy(_TILE_KEYS)
        .applyInArrow(verify_tile, LINK_SCHEMA)
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    component = F.coalesce("root", "id")
    return rows.join(components.toDF("id", "root"), "id", "left").withColumn(
        "component", component
    )
