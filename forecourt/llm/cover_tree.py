"""Cover trees of unit vectors (Beygelzimer, Kakade and Langford, ICML 2006) and dual-tree traversal."""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from forecourt.llm.batches import lengths_to_offsets, padded_matrix, runs

# Margin added to distance bounds, well above the rounding error of a distance on the unit sphere.
DISTANCE_TOLERANCE = 1e-6
_NODES_PER_BATCH = 128


def cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, 0))


def normalise_vectors(vectors: pa.ChunkedArray) -> np.ndarray:
    """L2-normalise one or more finite, non-zero vectors of equal dimension, in double precision."""
    matrix = padded_matrix(vectors, len(vectors[0]))
    # Scale by the largest component first to avoid overflow and underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centre and the distance to it."""
    nearest_indices = np.concatenate(
        [(points[batch] @ centres.T).argmax(axis=1) for batch in _parts(len(points))]
    )
    return nearest_indices, np.linalg.norm(points - centres[nearest_indices], axis=1)


class CoverTree(NamedTuple):
    """An array-backed cover tree in which node i covers `points[start[i]:start[i] + size[i]]`.

    The first of those points is the node's centre, and `reach[i]` is its covering radius. Roots are stored
    first. A node's `fan_out` children are numbered consecutively from `first_child`. The first child shares
    its parent's centre, and a single-point node is its own child. `payload` has one row per point.
    """

    points: np.ndarray
    payload: np.ndarray
    start: np.ndarray
    size: np.ndarray
    reach: np.ndarray
    first_child: np.ndarray
    fan_out: np.ndarray

    @classmethod
    def build(
        cls,
        points: np.ndarray,
        payload: np.ndarray,
        root_sizes: list[int] | None = None,
    ) -> "CoverTree":
        """Build the tree breadth-first, covering each node with balls of half its radius.

        Child centres are more than that half radius apart. If given, `root_sizes` splits the points into
        consecutive groups of those sizes, each with its own root.
        """
        order, root_sizes = np.arange(len(points)), root_sizes or [len(points)]
        nodes = [
            (start, size, 2.0)
            for start, size in zip(lengths_to_offsets(root_sizes).tolist(), root_sizes)
        ]
        node_metadata = []
        while len(node_metadata) < len(nodes):
            start, size, radius = nodes[len(node_metadata)]
            if size == 1:
                node_metadata.append((0.0, len(node_metadata), 1))
                continue
            members = order[start : start + size]
            covering_radius = np.linalg.norm(
                points[members] - points[members[0]], axis=1
            ).max()
            # Skip levels at which the node would have only one child.
            radius /= 2
            while radius >= max(covering_radius, DISTANCE_TOLERANCE):
                radius /= 2
            centres = (
                greedy_cover(points[members], radius)
                if radius >= DISTANCE_TOLERANCE
                else np.arange(size)
            )
            members[:] = members[np.lexsort([centres != np.arange(size), centres])]
            _, starts, sizes = np.unique(
                np.sort(centres), return_index=True, return_counts=True
            )
            node_metadata.append((covering_radius, len(nodes), len(starts)))
            nodes.extend(
                (start + offset, count, radius)
                for offset, count in zip(starts.tolist(), sizes.tolist())
            )
        starts, sizes, _ = zip(*nodes)
        return cls(
            points[order],
            payload[order],
            *map(np.array, (starts, sizes, *zip(*node_metadata))),
        )

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return runs(self.first_child[nodes], self.fan_out[nodes])

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the point indices of the given nodes, concatenated in node order."""
        return runs(self.start[nodes], self.size[nodes])


def find_linked_nodes(
    left: CoverTree,
    right: CoverTree,
    threshold: float,
    root_mask: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield node pairs that together cover exactly the point pairs with cosine similarity of at least `threshold`.

    Both trees are traversed together. A node pair is pruned if its balls are too far apart, and linked in
    bulk if they are close enough. Single points are compared directly by cosine similarity. For trees with
    multiple roots, `root_mask` selects the root pairs to search.
    """
    max_distance = cosine_to_distance(threshold)
    search_mask = np.array([[True]]) if root_mask is None else root_mask
    left_nodes, right_nodes = map(np.arange, search_mask.shape)
    stack = [
        (left_nodes[batch], right_nodes, search_mask[batch])
        for batch in _parts(len(left_nodes))
    ]
    while stack:
        left_nodes, right_nodes, search_mask = stack.pop()
        cosines = (
            left.points[left.start[left_nodes]]
            @ right.points[right.start[right_nodes]].T
        )
        if left is right:
            cosines[left.start[left_nodes, None] == right.start[right_nodes]] = 1
        distances = np.sqrt(np.maximum(2 - 2 * cosines, 0))
        radius_sums = left.reach[left_nodes, None] + (
            right.reach[right_nodes] + DISTANCE_TOLERANCE
        )
        is_point_pair = (left.size[left_nodes, None] == 1) & (
            right.size[right_nodes] == 1
        )
        is_linked = search_mask & np.where(
            is_point_pair, cosines >= threshold, distances + radius_sums <= max_distance
        )
        rows, columns = np.nonzero(is_linked)
        yield left_nodes[rows], right_nodes[columns]

        search_mask = (
            search_mask
            & ~is_linked
            & ~is_point_pair
            & (distances - radius_sums <= max_distance)
        )
        rows = np.flatnonzero(search_mask.any(axis=1))
        children = left.children(left_nodes[rows])
        parents = np.repeat(rows, left.fan_out[left_nodes[rows]])
        for batch in _parts(len(children)):
            child_mask = search_mask[parents[batch]]
            columns = np.flatnonzero(child_mask.any(axis=0))
            child_mask = child_mask[
                :, np.repeat(columns, right.fan_out[right_nodes[columns]])
            ]
            stack.append(
                (children[batch], right.children(right_nodes[columns]), child_mask)
            )


def greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Assign each point to a centre within `radius`, selecting centres greedily in input order."""
    min_cosine = 1 - radius**2 / 2
    centres = np.full(len(points), -1)
    while len(uncovered := np.flatnonzero(centres < 0)):
        candidates = uncovered[:_NODES_PER_BATCH]
        cosines = points[uncovered] @ points[candidates].T
        is_selected = np.ones(len(candidates), bool)
        for index in range(len(candidates)):
            if is_selected[index]:
                is_selected[index + 1 :] &= cosines[index, index + 1 :] < min_cosine
        selected = candidates[is_selected]
        cosines = cosines[:, is_selected]
        centres[uncovered] = np.where(
            cosines.max(axis=1) >= min_cosine, selected[cosines.argmax(axis=1)], -1
        )
        centres[selected] = selected
    return centres


def _parts(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _NODES_PER_BATCH)
        for start in range(0, count, _NODES_PER_BATCH)
    )
