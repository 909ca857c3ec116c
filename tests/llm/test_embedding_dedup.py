import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.cover_tree import CoverTree, cosine_to_distance, find_linked_nodes
from forecourt.llm.cover_trunk import traverse_trunk
from forecourt.llm.embedding_dedup import find_near_duplicates, plan_tiles
from tests.llm.corpus import sort_rows, with_clashing_columns
from tests.llm.graphs import get_degrees_and_components


def make_vectors_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>, label int"
    )


def generate_unit_vectors(seed: int) -> np.ndarray:
    """Generate unit vectors: random points, a tight cluster, a threshold-wide cluster, exact duplicates and a chain."""
    rng = np.random.default_rng(seed)
    axes = np.eye(8)
    angles = np.arange(12)[:, None] * 0.3
    points = np.vstack(
        [
            rng.normal(size=(250, 8)),
            axes[0] + rng.normal(0, 0.01, (300, 8)),
            axes[1] + rng.normal(0, 0.12, (150, 8)),
            np.tile(axes[1], (40, 1)),
            np.cos(angles) * axes[2] + np.sin(angles) * axes[3],
        ]
    )
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


def build_cover_tree(points: np.ndarray) -> CoverTree:
    return CoverTree.build(points, np.arange(len(points)))


def test_cover_tree_satisfies_nesting_separation_and_covering_invariants():
    tree = build_cover_tree(np.unique(generate_unit_vectors(1), axis=0))
    for node in np.flatnonzero(tree.size > 1):
        children = tree.children([node])
        radius = 2 ** np.ceil(np.log2(tree.reach[node])) / 2
        centres = tree.points[tree.start[children]]
        distances = np.linalg.norm(centres[:, None] - centres, axis=2)[
            np.triu_indices(len(centres), 1)
        ]
        assert tree.members(children).tolist() == tree.members([node]).tolist()
        assert tree.reach[children].max() <= radius < distances.min()


def test_traversal_finds_each_similar_pair_once_using_few_node_pairs():
    left = build_cover_tree(generate_unit_vectors(2))
    right = build_cover_tree(generate_unit_vectors(3))
    match_counts = np.zeros((len(left.points), len(right.points)), int)
    node_pairs = 0
    for left_nodes, right_nodes in find_linked_nodes(left, right, 0.93):
        for left_node, right_node in zip(left_nodes, right_nodes):
            match_counts[
                np.ix_(left.members([left_node]), right.members([right_node]))
            ] += 1
            node_pairs += 1
    assert (
        match_counts == (left.points @ right.points.T >= 0.93)
    ).all() and node_pairs < match_counts.sum() / 5


@pytest.mark.parametrize("tree_size", [40, 2048])
def test_matches_brute_force_across_tree_sizes(spark, nothing_is_small, tree_size):
    points = generate_unit_vectors(4)
    rng = np.random.default_rng(5)
    labels = rng.choice(3, len(points), p=[0.8, 0.17, 0.03])
    expected = get_degrees_and_components(
        (points @ points.T >= 0.93) & (labels[:, None] == labels)
    )
    scaled = points * rng.choice([0.5, 1, 3], (len(points), 1))
    vectors_df = make_vectors_df(
        spark, zip(range(len(points)), scaled.tolist(), labels.tolist())
    )
    assert sort_rows(
        find_near_duplicates(vectors_df, tree_size=tree_size)
    ) == sort_rows(
        (vec_id, degree, component_id, component_id == vec_id)
        for vec_id, (degree, component_id) in enumerate(expected)
    )


def test_tight_clusters_are_resolved_from_summaries(spark):
    rng = np.random.default_rng(6)
    clustered = np.repeat(rng.normal(size=(200, 64)), 160, axis=0) + rng.normal(
        0, 0.05, (32_000, 64)
    )
    vectors_df = spark.createDataFrame(
        pa.table({"node": np.arange(len(clustered)), "vector": list(clustered)})
    )
    points_df = spark.range(len(clustered)).selectExpr(
        "id AS node", "1L AS copies", "'all' AS root"
    )
    trunk = traverse_trunk(
        points_df, vectors_df, cosine_to_distance(0.93), tree_size=2048
    )
    members_df, _ = plan_tiles(trunk, block_size=8192)
    assert trunk.pairs.count() <= 5 and members_df.count() < len(clustered) / 10


def test_links_parallel_vectors_exceeding_tree_size_and_neighbour_at_threshold(spark):
    rows = [(vec_id, [vec_id + 1.0, 0.0], 1) for vec_id in range(100)] + [
        (100, [3.0, 4.0], 1)
    ]
    result_df = find_near_duplicates(
        make_vectors_df(spark, rows), threshold=0.6, tree_size=4
    )
    assert sort_rows(result_df) == sort_rows(
        (vec_id, 100, 0, vec_id == 0) for vec_id in range(101)
    )


def test_handles_edge_case_rows_and_exact_threshold(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ] * 2
    isolated = (
        [(vector, 1) for vector in invalid]
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 2), ([1.0, 0.0, 0.0], 1)]
    )
    rows = [(vec_id, *row) for vec_id, row in enumerate(isolated)]
    rows += [
        (20, [1e300, 0.0], 1),
        (21, [3.0, 4.0], 1),
        (21, [3.0, 4.0], 1),
        (None, [0.0, 1e-300], 1),
    ]
    linked = [
        (20, 2, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
        (None, 2, 20, False),
    ]
    result_df = find_near_duplicates(
        with_clashing_columns(make_vectors_df(spark, rows)), threshold=0.6
    )
    assert sort_rows(result_df) == sort_rows(
        [(vec_id, 0, vec_id, True) for vec_id in range(len(isolated))] + linked
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_vectors_df(spark, [])).count() == 0
