"""All documents in these tests are synthetic, including the altered ones."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from marketpanel.llm import merkle
from marketpanel.llm.label_queue import LabelQueue
from marketpanel.llm.merkle import TreeLayout
from marketpanel.session import run_concurrently
from tests.helpers import values
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return sha256_hex(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
    )


def reference_tree(digests: list[str], fanout: int) -> tuple[str, list[list]]:
    """Return the Merkle root and the inclusion proof for each leaf digest."""
    if len(digests) == 1:
        return digests[0], [[]]
    sibling_groups = [digests[i : i + fanout] for i in range(0, len(digests), fanout)]
    root, parent_proofs = reference_tree(
        [sha256_hex(*siblings) for siblings in sibling_groups], fanout
    )
    return root, [
        [("".join(siblings[:i]), "".join(siblings[i + 1 :])), *parent_proof]
        for siblings, parent_proof in zip(sibling_groups, parent_proofs)
        for i in range(len(siblings))
    ]


def reference_proofs(rows, fanout: int = 16) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""
    rows_by_source = {}
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    ):
        rows_by_source.setdefault(
            (row[1] is not None, (row[1] or "").encode()), []
        ).append(row)
    groups = [rows_by_source[key] for key in sorted(rows_by_source)]
    subtrees = [reference_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (row[0], leaf_of(row), subroot, root, leaf_proof + subroot_proof)
        for group, (subroot, leaf_proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, leaf_proofs)
    ]


def reference_root_from_proof(digest: str, proof) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256_hex(left_siblings, digest, right_siblings)
    return digest


def make_corpus(source_sizes: dict) -> list[tuple]:
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    ids = random.Random(1).sample(range(-50, 10**6), len(sources))
    return [
        (doc_id, source, "en", 4, f"Text {doc_id}")
        for doc_id, source in zip(ids, sources)
    ]


def assert_manifest_matches_reference(spark, rows, fanout):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "tree",
        "id",
        "digest",
        "label",
        "root",
    )
    layout = TreeLayout(fanout=fanout)
    actual = merkle.build_proofs(
        merkle.build_manifest(docs_df, layout), layout
    ).collect()
    actual = [(*row[:4], list(map(tuple, row.proof))) for row in actual]
    assert sorted(actual, key=repr) == sorted(reference_proofs(rows, fanout), key=repr)


def test_proofs_match_recursive_reference(spark):
    cases = [
        ({"a": 1}, 16),
        ({"a": 17}, 16),
        ({"a": 1, "b": 1}, 16),
        ({None: 16, "": 257, "é": 1, "z": 2, "😀": 3, "￿": 32}, 16),
        ({f"s{i}": i + 1 for i in range(10)}, 3),
    ]
    checks = [
        lambda c=case: assert_manifest_matches_reference(spark, make_corpus(c[0]), c[1])
        for case in cases
    ]
    run_concurrently(spark, *checks)


def test_manifest_handles_nulls_ties_duplicates_and_long_texts(spark):
    rows = [
        (n % 5, "a", None, None, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "é " * 2_000_000])
    ]
    rows += [
        (None, "a", "en", 1, "x"),
        (None, None, None, None, None),
        *[(3, "a", "", 0, "")] * 40,
    ]
    assert_manifest_matches_reference(spark, rows, 16)


def test_verify_rejects_altered_and_unknown_rows_against_saved_manifest(
    spark, tmp_path
):
    rows = [
        *make_corpus({"a": 40, "b": 1}),
        (7, "a", "en", 1, "x"),
        (7, "a", "en", 1, "y"),
    ]
    rows.append((None, "a", "en", 1, "x"))
    merkle.build_manifest(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{tmp_path}/manifest"
    )
    manifest_df = spark.read.parquet(f"{tmp_path}/manifest")
    expected = reference_proofs(rows)
    altered_rows = [
        (*row[:field_index], value, *row[field_index + 1 :])
        for row, (field_index, value) in zip(
            rows, [(1, "b"), (2, None), (3, 5), (4, "text")]
        )
    ]
    unknown_rows = [(10**9, "a", "en", 1, "x"), (None, "a", "en", 1, "other")]
    input_df = spark.createDataFrame(
        [*rows, rows[0], *altered_rows, *unknown_rows], DOCUMENTS_SCHEMA
    )
    results = merkle.verify(
        with_conflicting_columns(input_df, "claimed", "proof"), manifest_df
    ).collect()

    verified_leaves = sorted(row.leaf for row in results if row.verified)
    assert verified_leaves == sorted(map(leaf_of, [*rows, rows[0]]))
    proof_by_id = {doc_id: proof for doc_id, *_, proof in expected}
    altered_roots = {
        row[0]: reference_root_from_proof(leaf_of(row), proof_by_id[row[0]])
        for row in altered_rows
    }
    assert {row.doc_id: row.folded_root for row in results if not row.verified} == {
        **altered_roots,
        10**9: None,
        None: None,
    }


def test_audit_detects_removed_added_altered_and_duplicated_rows(spark):
    def make_row(doc_id, text="t", source="a"):
        return doc_id, source, None, None, text

    def make_df(*rows):
        return with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "id", "digest", "balance"
        )

    original_df = make_df(
        make_row(1),
        make_row(2),
        make_row(3, None),
        make_row(4),
        make_row(4),
        make_row(5),
        make_row(6),
        make_row(None),
    )
    updated_df = make_df(
        make_row(1),
        make_row(3, ""),
        make_row(4),
        make_row(5),
        make_row(5),
        make_row(6, source=None),
        make_row(7),
    )
    manifest_df = merkle.build_manifest(original_df)
    assert merkle.audit(original_df, manifest_df).collect() == []
    assert {
        diff[0]: diff[1:] for diff in merkle.audit(updated_df, manifest_df).collect()
    } == {
        2: ("removed", 1, 0),
        3: ("altered", 1, 1),
        4: ("removed", 1, 0),
        5: ("added", 0, 1),
        6: ("altered", 1, 1),
        7: ("added", 0, 1),
        None: ("removed", 1, 0),
    }
    assert (
        sum(diff.missing for diff in merkle.audit(make_df(), manifest_df).collect())
        == 8
    )
    assert (
        sum(
            diff.surplus
            for diff in merkle.audit(updated_df, manifest_df.limit(0)).collect()
        )
        == 7
    )


def test_empty_input_yields_empty_manifest_that_verifies_no_rows(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    manifest_df = merkle.build_manifest(empty_df)
    assert (
        merkle.build_proofs(manifest_df).collect()
        == merkle.verify(empty_df, manifest_df).collect()
        == []
    )
    unmatched_df = merkle.verify(
        spark.createDataFrame(make_corpus({"a": 1}), DOCUMENTS_SCHEMA), manifest_df
    )
    assert values(unmatched_df, "root", "verified") == [(None, False)]
    with pytest.raises(ValueError):
        TreeLayout(fanout=1)


def test_label_queue_yields_batches_in_time_order_across_pushes(spark):
    def make_messages(*times):
        times_df = spark.range(1).select(F.explode(F.lit(list(times))).alias("time"))
        return times_df.select(F.struct("time").alias("label"))

    queue, batch_counts = LabelQueue(), []
    queue.push(make_messages(10, 2, 10))
    for time, batch_df in queue:
        batch_counts.append((time, batch_df.count()))
        if time == 2:
            queue.push(make_messages(3, 10))
    assert batch_counts == [(2, 1), (3, 1), (10, 3)]
