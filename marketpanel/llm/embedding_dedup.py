"""Exact near-duplicate detection for embeddings by cosine similarity, using dual cover tree traversal.

The top levels of the tree are built in Spark. Each oversized cell is split into balls of half its
radius around a few sampled centres. Uncovered points stay on the same level, grouped into bundles
by nearest centre for the next round, until every cell fits in a task. Each task then builds the
remaining levels, down to individual vectors.

At every step, cell pairs whose covering radii rule out a match are pruned. Each remaining pair
runs one dual traversal, over only the vectors close enough to the other cell to match. The
traversal returns a match count and one edge per vector instead of materializing all matching pairs.

The result is exact, but the cost is data-dependent: low when vectors cluster, and up to an all-pairs
comparison per group (as matrix products) when they are spread uniformly in a high-dimensional space.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm import cover_tree
from marketpanel.llm.components import connected_components
from marketpanel.llm.cover_tree import DISTANCE_TOLERANCE, DualTraversal, chord_distance
from marketpanel.llm.frames import hash_bucket, let, with_struct_fields
from marketpanel.llm.texts import flatten_list_array
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table

CELL_POINTS = 8192

_MAX_BRANCHES = 16
_POINT_COLUMNS = ["cell", "key", "id", "weight", "vector"]


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float,
    group_col: str | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cell_points: int = CELL_POINTS,
) -> DataFrame:
    """Return the integer id, `n_links`, `component_id` and `kept` flag for each input row.

    Two rows are linked if they have the same group and dimension and their cosine similarity, in
    double precision, is at least `min_cosine`. `component_id` is the smallest id in the connected
    component, and that row is kept. Identical vectors are deduplicated first, however many there are.

    A row has no links if its group or id is null, or its vector is null, empty, all zeros or
    contains a null or non-finite value. A row with a null id has a null component and is kept.
    Duplicate rows link to each other, and rows with the same id share a component. Other columns
    are ignored, and empty input produces empty output.
    """
    keyed = _add_cell_and_key(vectors, group_col, id_col, vector_col)
    by_vector = keyed.filter("key IS NOT NULL").groupBy("cell", "key", "vector")
    points = checkpoint_as_table(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("weight"))
    )
    partitioned, pairs = _partition_into_cells(
        points.select(_POINT_COLUMNS), chord_distance(min_cosine), cell_points
    )
    matches = checkpoint_as_table(_link_cell_pairs(partitioned, pairs, min_cosine))

    exact_duplicates = points.filter("weight > 1").select(
        "key", "id", F.col("weight") - 1
    )
    counts = (
        matches.select("key", "node", "links")
        .union(exact_duplicates)
        .groupBy("key", "node")
    )
    link_counts = join_lookup(
        keyed.select("id", "key"), counts.agg(F.sum("links")), ["key"], "left"
    )
    link_counts = checkpoint_as_table(
        link_counts.drop("key").toDF("id", "first", "n_links")
    )
    edges = matches.select("node", "root").union(link_counts.select("id", "first"))
    components = connected_components(edges.filter("node != root")).toDF("id", "root")
    return link_counts.join(components, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _add_cell_and_key(
    vectors: DataFrame, group_col: str | None, id_col: str, vector_col: str
) -> DataFrame:
    """Add the top-level `cell` and a 128-bit hash `key` of cell and vector (null for invalid rows)."""
    is_float32 = vectors.select(vector_col).dtypes[0][1] == "array<float>"
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col)
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
        (F.col(group_col) if group_col else F.lit("")).cast("string").alias("group"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    cell = F.concat(F.array_size("vector").cast("string"), F.lit(":"), "group")
    is_valid = (
        is_finite
        & F.exists("vector", lambda x: x != 0)
        & cell.isNotNull()
        & F.isnotnull("id")
    )
    key = F.concat_ws(" ", F.xxhash64(cell, "vector"), F.xxhash64("vector", cell))
    return df.select(
        "id", "vector", cell.alias("cell"), F.when(is_valid, key).alias("key")
    )


def _partition_into_cells(
    points: DataFrame, max_distance: float, cell_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the points partitioned into size-bounded cells, and the candidate cell pairs (`a`, `b`)."""
    cells = checkpoint_as_table(points.groupBy("cell").count()).withColumn(
        "radius", F.lit(2.0)
    )
    root_ball = _ball_struct(F.lit(None).cast("array<double>"), F.lit(2.0))
    pairs = cells.select(root_ball.alias("a"), root_ball.alias("b"))
    leaf_parts = []
    while not (oversized := cells.filter(F.col("count") > cell_points)).isEmpty():
        branches = F.least(
            F.ceil(1.5 * F.col("count") / cell_points), F.lit(_MAX_BRANCHES)
        )
        split_plan = oversized.select("cell", branches.alias("branches"), "radius")
        joined = join_lookup(
            points.select(_POINT_COLUMNS), split_plan, ["cell"], "left"
        )
        leaf_parts.append(joined.filter("branches IS NULL"))
        points, cells = _split(joined.filter("branches IS NOT NULL"), cell_points)
        pairs = checkpoint_as_table(_refine_cell_pairs(pairs, cells, max_distance))
    partitioned = reduce(
        DataFrame.union, (part.select(_POINT_COLUMNS) for part in [*leaf_parts, points])
    )
    return partitioned, pairs


def _split(points: DataFrame, cell_points: int) -> tuple[DataFrame, DataFrame]:
    """Assign each point to its nearest centre's half-radius ball, or to its bundle if outside the ball.

    Returns the reassigned points and the new cells with their sizes and radii. A ball too small
    for its own task is merged into the bundle, where it becomes a node of the bundle's tree.
    """
    child = F.concat_ws(
        "/", hash_bucket(F.col("branches"), "cell", "key"), "cell"
    ).alias("child")
    sampled = points.groupBy("cell", child).agg(
        F.min_by("vector", F.xxhash64("key", "cell"))
    )
    sampled = sampled.toDF("cell", "child", "vector")
    centres = checkpoint_as_table(
        sampled.select("cell", "child", _l2_normalize("vector").alias("centre"))
    )
    candidates = centres.groupBy("cell").agg(
        F.collect_list(F.struct("child", "centre"))
    )

    def find_nearest_centre(point: Column) -> Column:
        def sort_key(candidate: Column) -> Column:
            distance = _euclidean_distance(point, candidate["centre"]).alias("apart")
            tie_break = F.xxhash64("key", candidate["child"]).alias("tie_break")
            return F.struct(distance, tie_break, candidate["child"].alias("cell"))

        return F.array_min(F.transform("options", sort_key))

    with_candidates = join_lookup(points, candidates.toDF("cell", "options"), ["cell"])
    assigned = with_struct_fields(
        with_candidates, let(_l2_normalize("vector"), find_nearest_centre)
    )
    in_ball = (F.col("apart") <= F.col("radius") / 2).alias("inside")
    assigned = checkpoint_as_table(assigned.select(*_POINT_COLUMNS, "apart", in_ball))
    is_large_ball = (F.count_if("inside") > cell_points / _MAX_BRANCHES).alias(
        "worthwhile"
    )
    assigned = join_lookup(
        assigned, assigned.groupBy("cell").agg(is_large_ball), ["cell"]
    )
    prefix = F.when(F.col("inside") & F.col("worthwhile"), "ball ").otherwise("bundle ")
    assigned = assigned.withColumns(
        {"child": F.col("cell"), "cell": F.concat(prefix, "cell")}
    )
    aggregations = [F.count("*").alias("count"), F.max("apart").alias("radius")]
    cell_stats = assigned.groupBy("child", "cell").agg(*aggregations)
    cells = cell_stats.join(centres.withColumnRenamed("cell", "parent"), "child").drop(
        "child"
    )
    return assigned, checkpoint_as_table(cells)


def _refine_cell_pairs(
    pairs: DataFrame, cells: DataFrame, max_distance: float
) -> DataFrame:
    """Replace each split cell with its children, and prune pairs more than `max_distance` apart."""
    children = cells.select(
        "parent", _ball_struct(F.col("centre"), F.col("radius")).alias("child")
    )
    pairs = pairs.withColumn("same", F.col("a.cell") == F.col("b.cell"))
    for side in ("a", "b"):
        joined = pairs.withColumn("parent", F.col(f"{side}.cell")).join(
            children, "parent", "left"
        )
        pairs = joined.withColumn(side, F.coalesce("child", side)).drop(
            "parent", "child"
        )
    gap = (
        _euclidean_distance(F.col("a.centre"), F.col("b.centre"))
        - F.col("a.radius")
        - F.col("b.radius")
    )
    unique_pairs = pairs.filter("NOT same OR a.cell <= b.cell").drop("same")
    return unique_pairs.filter(
        F.coalesce(gap, F.lit(0.0)) <= max_distance + DISTANCE_TOLERANCE
    )


def _ball_struct(centre: Column, radius: Column) -> Column:
    return F.struct("cell", centre.alias("centre"), radius.alias("radius"))


def _l2_normalize(vector_col: str) -> Column:
    def divide(values: Column, divisor: Column) -> Column:
        return let(divisor, lambda d: F.transform(values, lambda x: x / d))

    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col)).cast(
        "double"
    )
    return let(
        divide(F.col(vector_col), max_abs),
        lambda scaled: divide(scaled, _l2_norm(scaled)),
    )


def _l2_norm(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))


def _euclidean_distance(a: Column, b: Column) -> Column:
    return _l2_norm(F.zip_with(a, b, lambda x, y: x - y))


def _link_cell_pairs(
    points: DataFrame, pairs: DataFrame, min_cosine: float
) -> DataFrame:
    """Return each matched point's `key`, `links` count and (`node`, `root`) edge, per cell pair."""

    def traverse_pair(cell_pair: tuple, table: pa.Table) -> pa.Table:
        # Sort so that tree construction is deterministic across task retries.
        table = table.sort_by("key")
        sides = [
            table.filter(pc.equal(table["cell"], cell))
            for cell in dict.fromkeys(cell_pair)
        ]
        link_counts = roots = np.zeros(len(table), np.int64)
        if all(map(len, sides)):
            orders, trees = zip(
                *(cover_tree.build(_to_unit_matrix(side)) for side in sides)
            )
            table = pa.concat_tables(
                side.take(order) for side, order in zip(sides, orders)
            )
            traversal = DualTraversal(
                trees[0], trees[-1], table["weight"].to_numpy(), min_cosine
            )
            link_counts = traversal.links
            roots = traversal.roots
        columns = [table["key"], link_counts, table["id"], table["id"].take(roots)]
        return pa.table(columns, ["key", "links", "node", "root"]).filter(
            link_counts > 0
        )

    by_pair = _select_candidate_points(
        points, pairs, chord_distance(min_cosine)
    ).groupBy("a", "b")
    return by_pair.applyInArrow(
        traverse_pair, "key string, links long, node long, root long"
    )


def _select_candidate_points(
    points: DataFrame, pairs: DataFrame, max_distance: float
) -> DataFrame:
    """Join points to their cell's pairs, keeping those close enough to the other cell to match."""
    sides = (
        F.struct(f"{side}.cell", F.col(other).alias("other"))
        for side, other in ("ab", "ba")
    )
    cell_ids = (F.col(f"{side}.cell").alias(side) for side in "ab")
    pair_sides = pairs.select(*cell_ids, F.inline(F.array_distinct(F.array(*sides))))
    limit = F.col("other.radius") + max_distance + DISTANCE_TOLERANCE
    # Beyond 90 degrees, the bound prunes too few points to justify computing their distances.
    skip_pruning = (F.col("a") == F.col("b")) | (limit >= chord_distance(0))
    is_candidate = skip_pruning | (
        _euclidean_distance(_l2_normalize("vector"), F.col("other.centre")) <= limit
    )
    return points.join(pair_sides, "cell").filter(is_candidate).drop("other")


def _to_unit_matrix(table: pa.Table) -> np.ndarray:
    values, _ = flatten_list_array(table["vector"].combine_chunks())
    return cover_tree.unit_vectors(values.to_numpy().reshape(len(table), -1))
