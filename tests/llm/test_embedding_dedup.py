import numpy as np
import pytest

from marketpanel.llm import cover_tree
from marketpanel.llm.cover_tree import DualTraversal, unit_vectors
from marketpanel.llm.embedding_dedup import find_embedding_duplicates
from tests.llm.corpus import reference_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_vectors(rng, count, dimensions):
    """Generate clusters with zero to high variance, so that many pairs lie near the threshold."""
    centres = unit_vectors(rng.normal(size=(6, dimensions)))
    cluster_ids = rng.integers(0, 6, count)
    noise_scale = np.array([0, 0.02, 0.2, 0.3, 0.6, 9])[cluster_ids, None] / np.sqrt(
        dimensions
    )
    return centres[cluster_ids] + noise_scale * rng.normal(size=(count, dimensions))


@pytest.mark.parametrize("dimensions", [2, 3, 8, 64])
def test_dual_traversal_matches_brute_force(dimensions):
    rng = np.random.default_rng(dimensions)
    points = unit_vectors(make_clustered_vectors(rng, 3000, dimensions))
    left, right = (cover_tree.build(subset)[1] for subset in np.split(points, [1800]))
    weights = rng.integers(1, 9, 3000)
    self_matches = left.points @ left.points.T >= 0.93
    cross_matches = left.points @ right.points.T >= 0.93
    np.fill_diagonal(self_matches, False)
    self_traversal = DualTraversal(left, left, weights[:1800], 0.93)
    assert (self_traversal.links == self_matches @ weights[:1800]).all()
    roots = reference_connected_components(
        range(1800), np.argwhere(self_matches).tolist()
    )
    assert self_traversal.roots.tolist() == list(roots.values())
    expected = np.concatenate(
        [cross_matches @ weights[1800:], weights[:1800] @ cross_matches]
    )
    assert (DualTraversal(left, right, weights, 0.93).links == expected).all()


def test_nodes_cover_their_points_and_bounds_prune_most_pairs():
    _, tree = cover_tree.build(
        unit_vectors(np.random.default_rng(1).normal(size=(4000, 2)))
    )
    for node, radius in enumerate(tree.radius):
        distances = np.linalg.norm(
            tree.points[tree.members(node)] - tree.centre(node), axis=1
        )
        assert distances.max() <= radius + 1e-7
    assert (
        DualTraversal(tree, tree, np.ones(4000, int), 0.99).cosines_computed
        < 4000**2 / 10
    )


@pytest.mark.parametrize("dimensions", [3, 64])
def test_radii_halve_at_every_level_and_leaf_size_is_bounded(dimensions):
    _, tree = cover_tree.build(
        unit_vectors(make_clustered_vectors(np.random.default_rng(3), 3000, dimensions))
    )
    level_radius = 2 ** np.ceil(np.log2(tree.radius[tree.parent[1:]]))
    assert (tree.radius[1:] <= level_radius / 2 + 1e-7).all()
    has_distinct_points = tree.radius > cover_tree.DISTANCE_TOLERANCE
    assert tree.size[tree.is_leaf & has_distinct_points].max() <= cover_tree.LEAF_POINTS


@pytest.mark.parametrize(("clusters", "size"), [(80, 50), (400, 10)])
def test_radius_bounds_prune_comparisons_for_small_clusters(clusters, size):
    rng = np.random.default_rng(4)
    points = np.repeat(rng.normal(size=(clusters, 64)), size, axis=0)
    _, tree = cover_tree.build(unit_vectors(rng.permutation(rng.normal(points, 0.05))))
    traversal = DualTraversal(tree, tree, np.ones(4000, int), 0.93)
    assert (traversal.links == size - 1).all() and len(set(traversal.roots)) == clusters
    assert traversal.cosines_computed < 0.05 * 4000 * 3999 / 2


@pytest.mark.parametrize("cell_points", [150, 4096])
def test_link_counts_and_components_match_brute_force(spark, cell_points):
    rng = np.random.default_rng(2)
    vectors = make_clustered_vectors(rng, 900, 8) * rng.choice(
        [1, 1, 2, 1e-200, 1e200], (900, 1)
    )
    labels = rng.choice([0, 0, 0, 0, 1, 2], 900)
    normalized = unit_vectors(vectors)
    adjacency = (
        (normalized @ normalized.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(900, dtype=bool)
    )
    roots = reference_connected_components(range(900), np.argwhere(adjacency).tolist())
    vectors_df = spark.createDataFrame(
        zip(range(900), vectors.tolist(), labels.tolist()), VECTORS_SCHEMA
    )
    result_df = find_embedding_duplicates(
        vectors_df.coalesce(3), 0.93, "label", cell_points=cell_points
    )
    assert sorted(result_df.collect()) == [
        (i, adjacency[i].sum(), root, i == root) for i, root in roots.items()
    ]


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [0.0, 2.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "id", "cell", "vector", "kept"
    )
    actual = find_embedding_duplicates(vectors_df, 0.0, "label").collect()
    expected_remaining = [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (None, 0, None, True),
    ]
    assert (
        sorted(actual, key=lambda row: 99 if row[0] is None else row[0])
        == expected_singletons + expected_remaining
    )
