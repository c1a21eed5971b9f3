"""Merkle manifests: a root digest for a dataset and a compact inclusion proof for each row.

Each group of rows (e.g. a source) has its own tree, and a top-level tree combines the groups'
subroots. A node's digest is the SHA-256 of its children's digests, all in lowercase hex.

The trees are evaluated by time-forward processing. A node's label is (time, tree, index), which
determines its parent's label. A bottom-up pass over the queue sends digests to parents. A top-down
pass sends each node its proof suffix: the steps from that node to the root. Regardless of group
size, a task never holds more of a group than one node's children.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpanel.llm.frames import with_struct_fields
from marketpanel.llm.label_queue import LabelQueue
from marketpanel.operators.joins import join_salted
from marketpanel.operators.ranking import with_running_totals
from marketpanel.session import checkpoint_as_table

# A node's time is its height, offset by _SUBROOTS in the top-level tree. No tree reaches 64 levels.
_LEAVES, _SUBROOTS, _ROOT = 0, 64, 128

_MANIFEST_SCHEMA = (
    "label struct<time: int, tree: string, index: long>, "
    "leaves array<struct<id: long, digest: string>>, subroot string, root string, "
    "suffix array<struct<before: string, after: string>>, lone boolean"
)


@dataclass(frozen=True)
class TreeLayout:
    """Merkle tree configuration: hashed fields, grouping and ordering columns, and fanout."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_col: str = "source"
    id_col: str = "doc_id"
    fanout: int = 16

    def __post_init__(self) -> None:
        if self.fanout < 2:
            raise ValueError("fanout must be at least 2")


def leaf_digest(fields: Sequence[str]) -> Column:
    """Hash the fields, encoding each as '<UTF-8 byte length>:<value>', or '-' if null."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        length = F.octet_length(value).cast("string")
        return F.coalesce(F.concat(length, F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(docs: DataFrame, layout: TreeLayout = TreeLayout()) -> DataFrame:
    """Build a manifest with one row per set of sibling `leaves` and their shared proof `suffix`.

    The result is a plain table to store alongside the data for `build_proofs` and `verify`. Within
    a group, leaves are sorted by integer id. Nodes are combined in batches of `fanout` until one
    remains; a final partial batch is combined too, even if it has only one node. Subroots are
    sorted by group name in byte order.

    Null groups and ids sort first. Rows sharing an id are ordered by digest, and duplicate rows
    each get a leaf. Null and empty fields hash differently, and texts are never truncated.
    Other columns are ignored. Empty input produces an empty manifest with no root.
    """
    tree = F.coalesce(
        F.concat(F.lit("="), F.col(layout.group_col).cast("string")), F.lit("")
    )
    leaves = docs.select(tree.alias("tree"), *_leaf_columns(layout, "digest"))
    sender = _node_label(_LEAVES, F.col("tree"), F.monotonically_increasing_id())
    leaves = checkpoint_as_table(leaves.withColumn("sender", sender))

    up_queue = LabelQueue()
    down_queue = LabelQueue(latest_first=True)
    levels = {}
    up_queue.push(
        _build_parent_messages(
            _assign_node_indices(leaves, "id", "digest"), _LEAVES, layout.fanout
        )
    )
    for time, messages in up_queue:
        if time == _ROOT:
            down_queue.push(_build_root_message(messages))
        elif time == _SUBROOTS:
            subroots = messages.select(F.lit("").alias("tree"), "child.*")
            up_queue.push(
                _build_parent_messages(
                    _assign_node_indices(subroots, "sender.tree"), time, layout.fanout
                )
            )
        else:
            levels[time] = _group_by_parent(messages)
            up_queue.push(
                _build_parent_messages(
                    _hash_parents(levels[time], layout.fanout), time, layout.fanout
                )
            )

    manifest = docs.sparkSession.createDataFrame([], _MANIFEST_SCHEMA)
    for time, messages in down_queue:
        nodes = levels[time].join(messages.hint("merge"), "label")
        if time == _LEAVES + 1:
            manifest = checkpoint_as_table(_to_manifest_rows(nodes))
        else:
            down_queue.push(_build_child_messages(nodes, time))
    return manifest


def build_proofs(manifest: DataFrame, layout: TreeLayout = TreeLayout()) -> DataFrame:
    """Return one row per leaf with its id, `leaf` digest, `subroot`, `root` and `proof`.

    A proof has one step per level, holding the sibling digests `before` and `after` the path.
    """
    leaves = manifest.select("*", F.posexplode("leaves").alias("slot", "own"))
    return leaves.select(F.col("own.id").alias(layout.id_col), *_proof_columns())


def verify(
    docs: DataFrame, manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Verify each row, returning the `build_proofs` columns plus `folded_root` and `verified`.

    Each row is matched to a manifest leaf by digest, falling back to the first leaf with its id.
    It is verified if its digest and that leaf's proof reproduce the root. Rows with an unknown id,
    and modified rows with a null id, get null digests and fail verification. Duplicate rows share
    a proof. Empty input produces empty output. Use `audit` to detect deleted or duplicated rows.
    """
    row_digests = checkpoint_as_table(docs.select(*_leaf_columns(layout, "claimed")))
    leaves = manifest.select("label", F.posexplode("leaves").alias("slot", "own"))

    def build_leaf_lookup(field: str, key_col: str) -> DataFrame:
        first_leaf = F.min(F.struct("label", "slot")).alias(f"by_{field}")
        return leaves.groupBy(F.col("own")[field].alias(key_col)).agg(first_leaf)

    matched = join_salted(
        row_digests, build_leaf_lookup("digest", "claimed"), ["claimed"], "left"
    )
    matched = join_salted(matched, build_leaf_lookup("id", "id"), ["id"], "left")
    matched = matched.select(
        "id", "claimed", F.coalesce("by_digest", "by_id").alias("place")
    )
    matched = checkpoint_as_table(matched.select("id", "claimed", "place.*"))
    # Proofs are much wider than digests, so build them only after the last shuffle.
    proofs = join_salted(matched, manifest, ["label"], "left")
    proofs = proofs.select("id", "claimed", *_proof_columns())
    computed_root = F.struct(
        root_from_proof(F.col("claimed"), F.col("proof")).alias("folded_root")
    )
    is_verified = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    result = with_struct_fields(proofs, computed_root).withColumn(
        "verified", is_verified
    )
    return result.drop("claimed").withColumnRenamed("id", layout.id_col)


def audit(
    docs: DataFrame, manifest: DataFrame, layout: TreeLayout = TreeLayout()
) -> DataFrame:
    """Return the ids whose rows differ from the manifest; empty if the rows reproduce its root.

    Per id, `missing` counts leaves with no matching row and `surplus` counts rows with no matching
    leaf. `change` is 'altered' if both are nonzero, otherwise 'removed' or 'added'. Each duplicate
    row needs its own leaf, and null ids are grouped together. Either table may be empty.
    """
    leaves = manifest.select(F.inline("leaves")).withColumn("balance", F.lit(-1))
    rows = docs.select(*_leaf_columns(layout, "digest"), F.lit(1).alias("balance"))
    balances = (
        leaves.union(rows)
        .groupBy("id", "digest")
        .agg(F.sum("balance").alias("balance"))
    )
    missing, surplus = (
        F.sum(F.greatest(sign * F.col("balance"), F.lit(0))) for sign in (-1, 1)
    )
    change = (
        F.when(surplus == 0, "removed").when(missing == 0, "added").otherwise("altered")
    )
    by_id = balances.filter("balance != 0").groupBy(F.col("id").alias(layout.id_col))
    return by_id.agg(
        change.alias("change"), missing.alias("missing"), surplus.alias("surplus")
    )


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf digest and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Hash all sibling digests in a proof, ordered from leaf to root and left to right."""
    siblings = F.transform(proof, lambda step: F.concat(step.before, step.after))
    return F.sha2(F.array_join(siblings, ""), 256)


def _leaf_columns(layout: TreeLayout, digest_col: str) -> list[Column]:
    return [
        F.col(layout.id_col).cast("long").alias("id"),
        leaf_digest(layout.fields).alias(digest_col),
    ]


def _node_label(time: int, tree: Column, index: Column) -> Column:
    return F.struct(F.lit(time).alias("time"), tree.alias("tree"), index.alias("index"))


def _assign_node_indices(nodes: DataFrame, *order_cols: str) -> DataFrame:
    """Add each bottom-level node's `index` within its tree and the `width` of that level."""
    keyed = nodes.withColumn("order", F.struct(*order_cols, "sender"))
    ranked = with_running_totals(keyed, ["tree"], ["order"], F.lit(1))
    return ranked.withColumns({"index": F.col("running") - 1, "width": F.col("total")})


def _build_parent_messages(nodes: DataFrame, time: int, fanout: int) -> DataFrame:
    """Route each node's digest to its parent, deferring a tree's root to the next phase.

    Bottom-level nodes always get a parent. If a tree has only one, its digest is passed through.
    """
    label = _node_label(time + 1, F.col("tree"), F.expr(f"index div {fanout}"))
    if time not in (_LEAVES, _SUBROOTS):
        next_phase = _node_label(
            _SUBROOTS if time < _SUBROOTS else _ROOT, F.col("tree"), F.col("index")
        )
        label = F.when(F.col("width") > 1, label).otherwise(next_phase)
    child = F.struct("index", "id", "digest", "sender")
    return nodes.select(label.alias("label"), "width", child.alias("child"))


def _group_by_parent(messages: DataFrame) -> DataFrame:
    """Collect each parent's sorted `children` and the width of the child level (`below`)."""
    children = F.sort_array(F.collect_list("child")).alias("children")
    parents = messages.groupBy("label").agg(children, F.max("width").alias("below"))
    return parents.withColumn("lone", F.col("below") == 1)


def _hash_parents(parents: DataFrame, fanout: int) -> DataFrame:
    child_digests = F.array_join("children.digest", "")
    return parents.select(
        "label.tree",
        "label.index",
        F.expr(f"(below + {fanout - 1}) div {fanout}").alias("width"),
        F.lit(None).cast("long").alias("id"),
        F.when(F.col("lone"), child_digests)
        .otherwise(F.sha2(child_digests, 256))
        .alias("digest"),
        F.col("label").alias("sender"),
    )


def _build_root_message(message: DataFrame) -> DataFrame:
    """Build the message that starts the top-down pass. The root's proof suffix is empty."""
    return message.select(
        F.col("child.sender").alias("label"),
        F.lit(None).cast("string").alias("subroot"),
        F.col("child.digest").alias("root"),
        F.array().cast("array<struct<before: string, after: string>>").alias("suffix"),
    )


def _build_child_messages(nodes: DataFrame, time: int) -> DataFrame:
    subroot = F.col("child.digest" if time == _SUBROOTS + 1 else "subroot")
    return nodes.select("*", F.posexplode("children").alias("slot", "child")).select(
        F.col("child.sender").alias("label"),
        subroot.alias("subroot"),
        "root",
        _extend_proof_suffix(F.col("children.digest")).alias("suffix"),
    )


def _to_manifest_rows(nodes: DataFrame) -> DataFrame:
    leaves = F.transform("children", lambda child: child.dropFields("index", "sender"))
    return nodes.select(
        "label", leaves.alias("leaves"), "subroot", "root", "suffix", "lone"
    )


def _extend_proof_suffix(digests: Column) -> Column:
    """Build the proof for the child at `slot` by prepending its siblings to the parent `suffix`."""
    before = F.array_join(F.slice(digests, 1, F.col("slot")), "").alias("before")
    after = F.array_join(
        F.slice(digests, F.col("slot") + 2, F.size(digests)), ""
    ).alias("after")
    extended_suffix = F.array_prepend("suffix", F.struct(before, after))
    return F.when(F.col("lone"), F.col("suffix")).otherwise(extended_suffix)


def _proof_columns() -> list[Column | str]:
    digests = F.col("leaves.digest")
    leaf = F.get(digests, F.col("slot")).alias("leaf")
    return [leaf, "subroot", "root", _extend_proof_suffix(digests).alias("proof")]
