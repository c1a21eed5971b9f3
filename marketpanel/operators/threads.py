"""Resolve and aggregate comment reply trees of any depth and width."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpanel.operators.joins import join_lookup
from marketpanel.operators.keyed import get_latest_payloads, stack
from marketpanel.session import checkpoint, checkpoint_as_table

# Broadcast up to this many unresolved comments to avoid shuffling the ancestor side of the join.
BROADCAST_POINTERS = 200_000


def roll_up_threads(comments: DataFrame) -> DataFrame:
    """Aggregate reply count, depth, total score and distinct authors for each root comment's tree.

    A root is a top-level comment, or an `orphaned` one whose parent has not landed.
    """
    nodes = checkpoint(
        get_latest_payloads(comments, "parent_id", "submission_id", "score", "author")
    )
    totals = (
        find_roots(nodes)
        .join(nodes, "id")
        .groupBy("root_id")
        .agg(
            (F.count("*") - 1).alias("replies"),
            F.max("steps").alias("levels"),
            F.sum(F.coalesce("score", F.lit(0))).alias("total_score"),
            F.count_distinct("author").alias("authors"),
        )
    )
    roots = nodes.select(
        F.col("id").alias("root_id"),
        "submission_id",
        F.col("parent_id").isNotNull().alias("orphaned"),
    )
    return roots.join(totals, "root_id")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's `root_id` and depth (`steps`), excluding nodes in or below a cycle.

    Uses pointer jumping: each iteration points every unresolved node at its ancestor's ancestor,
    so a chain of n replies takes about log2(n) iterations. If an iteration resolves no nodes, only
    cycles remain.
    """
    parents = nodes.select(
        F.col("id").alias("parent_id"), F.lit(True).alias("has_parent")
    )
    is_root = F.col("has_parent").isNull()
    pointers = join_lookup(
        nodes.select("id", "parent_id"), parents, ["parent_id"], "left"
    ).select(
        "id",
        F.when(is_root, F.col("id")).otherwise(F.col("parent_id")).alias("ancestor"),
        (~is_root).cast("bigint").alias("steps"),
        is_root.alias("settled"),
    )
    resolved: list[DataFrame] = []
    while True:
        pointers = checkpoint_as_table(pointers)
        resolved_count, total = pointers.agg(
            F.count_if("settled"), F.count("*")
        ).first()
        resolved.append(pointers.filter("settled"))
        if resolved_count in (0, total):
            return stack(resolved).select(
                "id", F.col("ancestor").alias("root_id"), "steps"
            )
        unresolved = pointers.filter(~F.col("settled"))
        pointers = _advance_ancestor_pointers(
            unresolved, stack([*resolved, unresolved]), total - resolved_count
        )


def _advance_ancestor_pointers(
    unresolved: DataFrame, all_pointers: DataFrame, count: int
) -> DataFrame:
    """Advance each of the `count` unresolved pointers to its ancestor's ancestor."""
    pending = unresolved.drop("settled")
    ancestors = all_pointers.toDF("ancestor", "next", "more", "settled")
    if count <= BROADCAST_POINTERS:
        joined = ancestors.join(F.broadcast(pending), "ancestor").hint("rebalance")
    else:
        referenced = ancestors.join(
            pending.select("ancestor").distinct(), "ancestor", "left_semi"
        )
        joined = join_lookup(pending, referenced, ["ancestor"])
    return joined.selectExpr(
        "id", "next AS ancestor", "steps + more AS steps", "settled"
    )
