"""Cover trees (Beygelzimer et al., 2006) over unit vectors, with dual-tree traversal.

Points are stored in tree order: each node covers a contiguous range whose first point is its
centre. Nodes with the same start are nested, outermost first, and the innermost is a leaf.

The root is a ball of radius 2, and each level covers its parent with balls of at most half the
parent level's radius. Every ball is a node, even if it contains a single point.
"""

from __future__ import annotations

import math

import numpy as np

from marketpanel.llm.arrays import (
    range_mask,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    union_sets,
)

LEAF_POINTS = 32
# Safety margin for distance bounds. Pairs this close to the threshold are compared directly.
DISTANCE_TOLERANCE = 1e-6

_BLOCK_ROWS = 256


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows of any magnitude in double precision."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def chord_distance(cosine: float) -> float:
    """Convert a cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, 0))


def build(points: np.ndarray) -> tuple[np.ndarray, CoverTree]:
    """Build a cover tree and return the point indices in tree order, along with the tree."""
    order, nodes = [], []

    def add_subtree(members: np.ndarray, scale: float) -> None:
        radius = _distances(points[members[1:]], points[members[0]]).max(initial=0)
        nodes.append((len(order), len(members), radius))
        if len(members) <= LEAF_POINTS or radius <= DISTANCE_TOLERANCE:
            order.extend(members)
            return
        while radius <= scale / 2:
            scale /= 2
        for child in _split_into_children(points[members], scale / 2):
            add_subtree(members[child], scale / 2)

    add_subtree(np.arange(len(points)), 2.0)
    return np.array(order), CoverTree(points[order], *map(np.array, zip(*nodes)))


class CoverTree:
    """Nodes in preorder, each with its `start` and `size` in `points` and its covering `radius`."""

    def __init__(
        self,
        points: np.ndarray,
        start: np.ndarray,
        size: np.ndarray,
        radius: np.ndarray,
    ) -> None:
        self.points = points
        self.start = start
        self.size = size
        self.radius = radius
        self.is_leaf = np.append(start[1:] != start[:-1], True)
        self.parent = np.full(len(start), -1)
        ancestors = []
        ends = (start + size).tolist()
        for node, node_start in enumerate(start.tolist()):
            while ancestors and ends[ancestors[-1]] <= node_start:
                ancestors.pop()
            self.parent[node] = ancestors[-1] if ancestors else -1
            ancestors.append(node)

    def centre(self, node: int) -> np.ndarray:
        return self.points[self.start[node]]

    def members(self, node: int) -> np.ndarray:
        return np.arange(self.start[node], self.start[node] + self.size[node])


class _Balls:
    """A tree's nodes, followed by its points as zero-radius children of their leaves."""

    def __init__(self, tree: CoverTree, shift: int) -> None:
        num_points = len(tree.points)
        leaves = np.flatnonzero(tree.is_leaf)
        start = np.append(tree.start, np.arange(num_points))
        self.centre = tree.points[start]
        self.start = start + shift
        self.size = np.append(tree.size, np.ones(num_points, np.int64))
        self.radius = np.append(tree.radius, np.zeros(num_points))
        self.is_inner = np.append(~tree.is_leaf, np.zeros(num_points, bool))
        parent = np.append(tree.parent, np.repeat(leaves, tree.size[leaves]))
        self._by_parent = np.argsort(parent, kind="stable")
        self._first = np.searchsorted(
            parent[self._by_parent], np.arange(len(parent) + 1)
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        starts = self._first[nodes]
        return self._by_parent[concat_ranges(starts, self._first[nodes + 1] - starts)]


class DualTraversal:
    """Cosine similarity join between two trees, or within one, aggregating matches incrementally.

    Points are indexed across the first tree and then the second, unless this is a self-join.
    `links` sums the `weights` of each point's neighbours, and `roots` identifies each point's
    connected component.

    Both trees are traversed level by level. Each node of the second is compared with the candidate
    nodes of the first that its ancestors left unresolved, and one matrix product bounds all pairs
    of their children. `cosines_computed` includes comparisons between centres.
    """

    def __init__(
        self, a: CoverTree, b: CoverTree, weights: np.ndarray, min_cosine: float
    ) -> None:
        self.a = _Balls(a, 0)
        self.b = self.a if a is b else _Balls(b, len(a.points))
        self.weights = weights
        self.min_cosine = min_cosine
        self.reach = chord_distance(min_cosine)
        self.links = np.zeros(len(weights), np.int64)
        self.roots = np.arange(len(weights))
        self.cosines_computed, self._wholly_linked = 0, []
        root = np.zeros(1, np.int64)
        pending = self._visit(root, root)
        while pending:
            candidates, node = pending.pop()
            children = self.b.children(np.array([node]))
            pending += self._visit(
                self._down_to(candidates, self.b.radius[node] / 2), children
            )
        if self._wholly_linked:
            self._link_all(*map(np.concatenate, zip(*self._wholly_linked)))

    def _down_to(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        while (
            should_expand := self.a.is_inner[nodes]
            & (self.a.radius[nodes] > max_radius)
        ).any():
            nodes = np.append(
                nodes[~should_expand], self.a.children(nodes[should_expand])
            )
        return nodes

    def _visit(
        self, candidates: np.ndarray, nodes: np.ndarray
    ) -> list[tuple[np.ndarray, int]]:
        """Prune or accept pairs by distance bounds and return each node's unresolved candidates."""
        is_point, pending = self.b.size[nodes] == 1, []
        for points in _split_into_blocks(nodes[is_point]):
            self._meet_points(candidates, points)
        for balls in _split_into_blocks(nodes[~is_point]):
            pending += self._meet_balls(candidates, balls)
        return pending

    def _meet_balls(
        self, candidates: np.ndarray, balls: np.ndarray
    ) -> list[tuple[np.ndarray, int]]:
        a, b, queries = self.a, self.b, balls[:, None]
        dist = np.sqrt(np.maximum(2 - 2 * self._cosines(candidates, balls).T, 0))
        radius_sum = a.radius[candidates] + b.radius[queries]
        # In a self-join, count each pair once, from its higher-indexed point.
        may_match = a.start[candidates] < b.start[queries] + b.size[queries]
        may_match &= dist - radius_sum <= self.reach + DISTANCE_TOLERANCE
        precedes = a.start[candidates] + a.size[candidates] <= b.start[queries]
        all_match = (dist + radius_sum < self.reach - DISTANCE_TOLERANCE) & (
            precedes | (candidates == queries)
        )
        rows, columns = np.nonzero(all_match)
        self._wholly_linked.append((candidates[columns], balls[rows]))
        return [
            (candidates[row], ball)
            for ball, row in zip(balls, may_match & ~all_match)
            if row.any()
        ]

    def _meet_points(self, candidates: np.ndarray, points: np.ndarray) -> None:
        a, point_ids = self.a, self.b.start[points]
        while len(candidates := candidates[a.start[candidates] < point_ids.max()]):
            cosines = self._cosines(candidates, points)
            is_point = a.size[candidates] == 1
            min_dist = np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), 0))
            may_match = (
                min_dist - a.radius[candidates] <= self.reach + DISTANCE_TOLERANCE
            )
            rows, columns = np.nonzero(cosines[may_match & is_point] >= self.min_cosine)
            x = a.start[candidates[may_match & is_point]][rows]
            y = point_ids[columns]
            x, y = x[x < y], y[x < y]
            np.add.at(self.links, x, self.weights[y])
            np.add.at(self.links, y, self.weights[x])
            union_sets(self.roots, x, y)
            candidates = a.children(candidates[may_match & ~is_point])

    def _cosines(self, candidates: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        self.cosines_computed += len(candidates) * len(nodes)
        return self.a.centre[candidates] @ self.b.centre[nodes].T

    def _link_all(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link all point pairs across each left and right node, which may be the same node."""
        num_points = len(self.weights)
        prefix_sums = lengths_to_offsets(self.weights)
        starts = np.stack([self.a.start[left], self.b.start[right]])
        ends = starts + [self.a.size[left], self.b.size[right]]
        is_self = starts[0] == starts[1]
        deltas = np.zeros(num_points + 1, np.int64)
        neighbour_weights = (prefix_sums[ends] - prefix_sums[starts])[::-1] * [
            ~is_self,
            np.ones_like(is_self),
        ]
        np.add.at(deltas, starts, neighbour_weights)
        np.subtract.at(deltas, ends, neighbour_weights)
        self.links += deltas[:-1].cumsum()
        self.links -= self.weights * range_mask(
            num_points, starts[0, is_self], ends[0, is_self]
        )
        successors = np.flatnonzero(
            range_mask(num_points, starts.ravel() + 1, ends.ravel())
        )
        union_sets(
            self.roots,
            np.append(successors - 1, starts[0]),
            np.append(successors, starts[1]),
        )


def _split_into_blocks(nodes: np.ndarray) -> list[np.ndarray]:
    return [
        nodes[start : start + _BLOCK_ROWS]
        for start in range(0, len(nodes), _BLOCK_ROWS)
    ]


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (points @ centre), 0))


def _split_into_children(points: np.ndarray, scale: float) -> list[np.ndarray]:
    """Partition the points into balls of radius `scale` with centres more than `scale` apart.

    The first point is always the first centre, which preserves the nesting invariant.
    """
    assignments = np.full(len(points), -1)
    min_cosine = 1 - scale**2 / 2
    while len(unassigned := np.flatnonzero(assignments < 0)):
        batch = unassigned[:_BLOCK_ROWS]
        for centre, in_range in zip(
            batch, points[batch] @ points[unassigned].T >= min_cosine
        ):
            if assignments[centre] < 0:
                covered = np.append(unassigned[in_range], centre)
                assignments[covered[assignments[covered] < 0]] = centre
    order = np.argsort(assignments, kind="stable")
    return np.split(order, run_offsets(assignments[order])[1:-1])
