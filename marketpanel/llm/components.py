"""Connected components of an undirected graph with integer node ids."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.arrays import union_sets
from marketpanel.llm.frames import hash_bucket
from marketpanel.operators.joins import join_lookup
from marketpanel.session import checkpoint_as_table

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each `node` to its `root`, the smallest id in its component. Roots have no output row.

    Edges, given as `node` and `root` in either order, are hash-partitioned into buckets of about
    `links_per_task` rows, and each bucket is contracted to stars. Between rounds, pointer jumping
    redirects each edge to the smallest root of its root, so paths shorten geometrically.
    Contraction leaves each node at most one outgoing edge per bucket, which avoids task skew from
    high-degree nodes.
    """
    edges = checkpoint_as_table(edges.select("node", "root"))
    bucket_cols = ["node", "root"]
    while True:
        num_buckets = max(math.ceil(edges.count() / links_per_task), 1)
        stars = checkpoint_as_table(
            _contract_to_stars(edges, hash_bucket(num_buckets, *bucket_cols))
        )
        if num_buckets == 1 or _are_stars_disjoint(stars):
            return stars
        min_roots = stars.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined = join_lookup(stars, min_roots, ["root"], "left")
        edges = joined.select(
            "node", F.coalesce("above", "root").alias("root")
        ).distinct()
        edges = checkpoint_as_table(edges)
        bucket_cols = ["node"]


def star_links(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    """Return an edge from each `ids[i]` to `ids[roots[i]]`, excluding self-loops."""
    is_leaf = ids != ids[roots]
    return pa.table({"node": ids[is_leaf], "root": ids[roots[is_leaf]]})


def _contract_to_stars(edges: DataFrame, bucket: Column) -> DataFrame:
    def to_stars(table: pa.Table) -> pa.Table:
        endpoints = np.concatenate([table["node"].to_numpy(), table["root"].to_numpy()])
        ids, endpoints = np.unique(endpoints, return_inverse=True)
        roots = np.arange(len(ids))
        union_sets(roots, *np.split(endpoints, 2))
        return star_links(ids, roots)

    return (
        edges.withColumn("group", bucket)
        .groupBy("group")
        .applyInArrow(to_stars, LINK_SCHEMA)
    )


def _are_stars_disjoint(stars: DataFrame) -> bool:
    """Return whether each leaf has exactly one edge and no root is a leaf of another star."""
    leaves = stars.select("node", F.lit(1).alias("links"), F.lit(0).alias("is_root"))
    endpoints = leaves.union(stars.select("root", F.lit(0), F.lit(1)))
    role_counts = endpoints.groupBy("node").agg(
        (F.sum("links") + F.max("is_root")).alias("roles")
    )
    return role_counts.filter("roles > 1").isEmpty()
