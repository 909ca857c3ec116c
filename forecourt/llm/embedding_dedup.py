"""Exact near-duplicate detection for embeddings, using dual-tree traversal of a distributed cover tree.

Each label has a tree whose radii halve at each level. `cover_trunk` traverses the upper levels in
DataFrames. Leaves that remain in an unresolved pair are packed into blocks in tree order. Two blocks
containing such a pair form a tile, which receives one copy of only the leaves it needs and continues
the traversal below them. Nodes that lie entirely within the threshold are linked in bulk, so the cost
of a dense cluster is linear in its size. Unclustered vectors allow little pruning, in which case the
search degrades to an all-pairs comparison of evenly sized blocks.

Edge cases: a vector that is null, empty or zero, contains a null or non-finite element, or has a null
label gets no links and forms its own component. Vectors of different dimensions are never linked. The
threshold is inclusive, and identical vectors always meet it. Duplicate rows are retained and linked
to each other. A row with a null id is never `kept` and never supplies a component id. Empty input
gives an empty result. Other columns are ignored.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.batches import runs
from forecourt.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    find_linked_nodes,
    normalise_vectors,
)
from forecourt.llm.cover_trunk import TrunkTraversal, traverse_trunk
from forecourt.llm.frames import is_finite, with_running_total
from forecourt.llm.links import (
    LINK_COUNT_SCHEMA,
    cluster_nodes,
    assign_node_ids,
    build_link_counts,
)
from forecourt.workspace import (
    materialize,
    get_shuffle_partitions,
    prepare_lookup_for_join,
)

_TREES_PER_BLOCK = 4
_TILE_KEY = ("root", "low", "high")


def find_near_duplicates(
    vectors: DataFrame, threshold: float = 0.93, tree_size: int = 2048
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows with the same label and cosine similarity of at least `threshold`.

    Returns, per input row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (the smallest
    id in its connected component) and `kept` (whether it has that id). A task holds at most about
    `8 * tree_size` vectors.
    """
    prepared_df = assign_node_ids(_prepare_vectors(vectors))
    points = materialize(
        prepared_df.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint", "root")
        .agg(
            F.min("node").alias("node"),
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
        )
    )
    node_vectors = prepared_df.select("node", "vector")
    trunk = traverse_trunk(
        points, node_vectors, cosine_to_distance(threshold), tree_size
    )
    link_counts = [
        *trunk.tallies,
        _traverse_tiles(trunk, node_vectors, threshold, tree_size),
    ]
    clusters = cluster_nodes(points, reduce(DataFrame.unionByName, link_counts))

    component_id = F.coalesce("leader", "vec_id")
    return prepared_df.join(clusters, "fingerprint", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


def plan_tiles(trunk: TrunkTraversal, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the points each tile needs and the leaf pairs it must search.

    A tile is keyed by `root` and its `low` and `high` blocks. A `leaf` is identified by its offset, the number
    of points before it. A leaf that spans multiple blocks distributes its points among them by hash.
    """
    leaf_offsets = with_running_total(
        trunk.leaves, "root", ["branch"], F.col("size")
    ).withColumnRenamed("before", "leaf")
    leaves = materialize(leaf_offsets)
    blocks_expr = (
        f"explode(sequence(leaf DIV {block_size}, (leaf + size - 1) DIV {block_size}))"
    )
    left_leaves = leaves.selectExpr(
        "branch AS one", "root", "leaf AS own", f"{blocks_expr} AS own_block"
    )
    right_leaves = leaves.selectExpr(
        "branch AS other", "leaf AS theirs", f"{blocks_expr} AS their_block"
    )
    # Block numbers increase with leaf offsets, so the lower leaf of a pair is in the lower block.
    leaf_pairs = materialize(
        trunk.pairs.join(left_leaves, "one")
        .join(right_leaves, "other")
        .filter("one != other OR own_block <= their_block")
        .selectExpr(
            "root",
            "least(own_block, their_block) AS low",
            "greatest(own_block, their_block) AS high",
            "least(own, theirs) AS low_leaf",
            "greatest(own, theirs) AS high_leaf",
        )
    )
    required_leaves = leaf_pairs.selectExpr(
        *_TILE_KEY, "stack(2, low_leaf, low, high_leaf, high) AS (leaf, block)"
    ).distinct()
    tile_points = (
        trunk.places.join(leaves.drop("root"), "branch")
        .withColumn(
            "block", F.expr(f"(leaf + pmod(xxhash64(node), size)) DIV {block_size}")
        )
        .join(prepare_lookup_for_join(required_leaves), ["root", "leaf", "block"])
    )
    return tile_points.select(*_TILE_KEY, "block", "leaf", "node", "copies"), leaf_pairs


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return each row's `vector`, its tree's `root`, and a `fingerprint` of both (null if the row cannot be linked)."""
    # Upcast floats to double only inside the tasks, which halves storage and shuffle size.
    vector_type = (
        "array<float>"
        if vectors.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    can_link = (
        F.col("label").isNotNull()
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda x: x != 0)
    )
    hash_halves = [
        F.xxhash64(F.lit(half), "root", "vector").alias(half)
        for half in ("high", "low")
    ]
    return (
        vectors.select(
            F.col("vec_id").cast("long"),
            "label",
            F.col("embedding").cast(vector_type).alias("vector"),
        )
        .withColumn(
            "root", F.to_json(F.struct("label", F.size("vector").alias("size")))
        )
        .select(
            "vec_id",
            "root",
            "vector",
            F.when(can_link, F.struct(*hash_halves)).alias("fingerprint"),
        )
    )


def _traverse_tiles(
    trunk: TrunkTraversal, vectors: DataFrame, threshold: float, tree_size: int
) -> DataFrame:
    def traverse_tile(tile_points: pa.Table, leaf_pairs: pa.Table) -> pa.Table:
        blocks = sorted({leaf_pairs[side][0].as_py() for side in ("low", "high")})
        block_tables = [
            tile_points.filter(pc.equal(tile_points["block"], block))
            for block in blocks
        ]
        if not all(map(len, block_tables)):
            return pa.schema(
                dict.fromkeys(("node", "links", "hub"), pa.int64())
            ).empty_table()
        trees = [_build_trees(block_table, tree_size) for block_table in block_tables]
        (left, left_leaves), (right, right_leaves) = trees[0], trees[-1]
        root_mask = _root_search_mask(leaf_pairs, left_leaves, right_leaves)
        return pa.table(
            _count_tree_links(
                left,
                right,
                threshold,
                root_mask | root_mask.T if left is right else root_mask,
            )
        )

    tile_points, leaf_pairs = plan_tiles(trunk, _TREES_PER_BLOCK * tree_size)
    # Tiles are expensive to process relative to their size, so AQE must not coalesce these partitions.
    tile_points, leaf_pairs = (
        df.toDF(*df.columns)
        .repartition(get_shuffle_partitions(df), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        for df in (
            vectors.join(prepare_lookup_for_join(tile_points), "node"),
            leaf_pairs,
        )
    )
    return tile_points.cogroup(leaf_pairs).applyInArrow(
        traverse_tile, LINK_COUNT_SCHEMA
    )


def _build_trees(block_table: pa.Table, tree_size: int) -> tuple[CoverTree, np.ndarray]:
    """Return the subtrees below a block's leaves and the leaf of each root. Large leaves get multiple roots."""
    block_table = block_table.sort_by([("leaf", "ascending"), ("node", "ascending")])
    leaves = block_table["leaf"].to_numpy()
    root_starts = np.flatnonzero(
        runs(0, np.unique(leaves, return_counts=True)[1]) % tree_size == 0
    )
    payload = np.column_stack(
        [block_table["node"].to_numpy(), block_table["copies"].to_numpy()]
    )
    root_sizes = np.diff(root_starts, append=len(leaves)).tolist()
    return (
        CoverTree.build(normalise_vectors(block_table["vector"]), payload, root_sizes),
        leaves[root_starts],
    )


def _root_search_mask(
    leaf_pairs: pa.Table, left_leaves: np.ndarray, right_leaves: np.ndarray
) -> np.ndarray:
    """Build a boolean mask of the root pairs whose leaves are paired in `leaf_pairs`."""
    low, high = (leaf_pairs[side].to_numpy() for side in ("low_leaf", "high_leaf"))
    row_leaves = np.union1d(low, left_leaves)
    column_leaves = np.union1d(high, right_leaves)
    leaf_mask = np.zeros((len(row_leaves), len(column_leaves)), bool)
    leaf_mask[row_leaves.searchsorted(low), column_leaves.searchsorted(high)] = True
    return leaf_mask[
        np.ix_(
            row_leaves.searchsorted(left_leaves),
            column_leaves.searchsorted(right_leaves),
        )
    ]


def _count_tree_links(
    left: CoverTree, right: CoverTree, threshold: float, root_mask: np.ndarray
) -> pa.RecordBatch:
    """Count the links between two trees.

    A self-traversal yields every pair in both orders, plus self-matches for roots searched against themselves.
    """
    left_nodes, right_nodes = map(
        np.concatenate, zip(*find_linked_nodes(left, right, threshold, root_mask))
    )
    left_ids, left_counts, left_members, left_centres = _collect_side_links(
        left, left_nodes, right, right_nodes
    )
    if left is right:
        endpoints = np.append(left_members, left.start[left_nodes]), np.append(
            left_centres, left.start[right_nodes]
        )
        has_self_match = np.repeat(root_mask.diagonal(), left.size[: len(root_mask)])
        return build_link_counts(
            left_ids, left_counts - left.payload[:, 1] * has_self_match, *endpoints
        )
    right_ids, right_counts, right_members, right_centres = _collect_side_links(
        right, right_nodes, left, left_nodes
    )
    sources = np.concatenate(
        [left_members, left.start[left_nodes], right_members + len(left_ids)]
    )
    targets = np.concatenate(
        [
            left_centres,
            right.start[right_nodes] + len(left_ids),
            right_centres + len(left_ids),
        ]
    )
    return build_link_counts(
        np.append(left_ids, right_ids),
        np.append(left_counts, right_counts),
        sources,
        targets,
    )


def _collect_side_links(
    tree: CoverTree,
    linked_nodes: np.ndarray,
    other_tree: CoverTree,
    other_nodes: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return one tree's point ids and link counts, plus the member and centre indices of its linked nodes."""
    cumulative_copies = np.append(0, other_tree.payload[:, 1].cumsum())
    subtree_copies = (
        cumulative_copies[other_tree.start + other_tree.size]
        - cumulative_copies[other_tree.start]
    )
    links_per_node = np.bincount(linked_nodes, subtree_copies[other_nodes])
    nodes = np.flatnonzero(links_per_node)
    members = tree.members(nodes)
    sizes = tree.size[nodes]
    link_counts = np.bincount(
        members, np.repeat(links_per_node[nodes], sizes), len(tree.points)
    ).astype(np.int64)
    return tree.payload[:, 0], link_counts, members, np.repeat(tree.start[nodes], sizes)
