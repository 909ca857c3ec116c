"""Brute-force reference implementation of node degrees and connected components."""

import numpy as np


def get_degrees_and_components(adjacency: np.ndarray) -> list[tuple[int, int]]:
    """Return (degree without self-loops, lowest index in its component) per node of a symmetric adjacency matrix."""
    neighbors = adjacency | np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(neighbors))
    while not np.array_equal(
        next_labels := np.where(neighbors, labels, len(neighbors)).min(axis=1), labels
    ):
        labels = next_labels
    return list(zip((neighbors.sum(axis=1) - 1).tolist(), labels.tolist()))
