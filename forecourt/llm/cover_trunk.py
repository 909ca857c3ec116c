"""Dual-tree traversal of the upper levels (the trunk) of cover trees, stored in DataFrames.

A branch with too many points for one task is covered by balls of half its radius. Their centres are
selected greedily from a bounded sample of its points and are more than that half radius apart. Each
point is assigned to the nearest centre that covers it; uncovered points stay for the next sample.
Each iteration expands branch pairs into child pairs. Pairs are evaluated using only centres and covering
radii, so no vectors are shuffled for a pair that is pruned or linked in bulk.

A branch whose sampled points rarely cover each other would have about as many children as points, so it
is left unsplit and tiling divides it into even blocks. Sampling affects only the cost, never the result.
"""

import itertools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    greedy_cover,
    nearest,
    normalise_vectors,
)
from forecourt.llm.frames import lane, l2_norm
from forecourt.workspace import (
    materialize,
    get_shuffle_partitions,
    prepare_lookup_for_join,
)

_DIAMETER = 2.0
_POINTS_PER_SAMPLE = 32
_FEWEST_DRAWS, _MOST_DRAWS = 256, 2048
_MIN_COVERED_FRACTION = 1 / 8
_POINTS_PER_SALT = 8192


class TrunkTraversal(NamedTuple):
    """Result of traversing the upper levels: the links found so far and the pairs still to search."""

    places: DataFrame
    """The final `branch` assignment of each point, with its `node` and `copies`."""
    leaves: DataFrame
    """The `root`, `branch` and `size` of each branch in an unresolved pair."""
    pairs: DataFrame
    """Unresolved branch pairs (`one`, `other`), with each unordered pair listed once."""
    tallies: list[DataFrame]
    """Link counts for the branch pairs that were linked in bulk."""


def traverse_trunk(
    points: DataFrame, vectors: DataFrame, max_distance: float, tree_size: int
) -> TrunkTraversal:
    """Traverse each `root`'s tree against itself to search for point pairs within `max_distance`.

    `points` has `node`, `copies` and `root`, and `vectors` maps each `node` to its `vector`. A branch is split
    while it has more than `tree_size` points and is in an unresolved pair.
    """
    assignments = points.selectExpr(
        "node", "copies", "root", "root AS branch", f"double({_DIAMETER}) AS distance"
    )
    branches = materialize(
        _summarise_branches(assignments).withColumn(
            "centre", F.lit(None).cast("array<double>")
        )
    )
    pairs = branches.selectExpr("branch AS one", "branch AS other")
    link_counts = []
    frontier = branches
    for iteration in itertools.count():
        oversized_branches = _filter_unresolved_branches(frontier, pairs).filter(
            (F.col("size") > tree_size) & (F.col("reach") > 4 * DISTANCE_TOLERANCE)
        )
        centres = materialize(
            _choose_centres(assignments, vectors, oversized_branches, iteration)
        )
        if centres.isEmpty():
            return TrunkTraversal(
                assignments,
                _filter_unresolved_branches(branches, pairs).select(
                    "root", "branch", "size"
                ),
                pairs,
                link_counts,
            )
        branches_to_split = branches.join(
            centres.selectExpr("parent AS branch"), "branch", "left_semi"
        )
        assignments = materialize(
            _assign_to_children(assignments, vectors, branches_to_split, centres)
        )
        all_centres = branches.select("branch", "centre").union(
            centres.select("branch", "centre")
        )
        branches = materialize(
            _summarise_branches(assignments, "parent", "clearance").join(
                all_centres, "branch"
            )
        )
        frontier = branches.join(centres.select("parent"), "parent", "left_semi")

        child_pairs = materialize(_find_child_pairs(pairs, branches, max_distance))
        link_counts.append(
            _bulk_link_counts(assignments, child_pairs.filter("is_linked"))
        )
        pairs = child_pairs.filter("NOT is_linked").selectExpr(
            "one.branch AS one", "other.branch AS other"
        )


def _summarise_branches(assignments: DataFrame, *extra_group_cols: str) -> DataFrame:
    return assignments.groupBy("root", "branch", *extra_group_cols).agg(
        F.count("*").alias("size"),
        F.sum("copies").alias("copies"),
        F.min("node").alias("hub"),
        F.max("distance").alias("reach"),
        F.min_by("node", "distance").alias("innermost"),
    )


def _filter_unresolved_branches(branches: DataFrame, pairs: DataFrame) -> DataFrame:
    return branches.join(
        pairs.selectExpr("explode(array(one, other)) AS branch").distinct(),
        "branch",
        "left_semi",
    )


def _choose_centres(
    assignments: DataFrame,
    vectors: DataFrame,
    oversized_branches: DataFrame,
    iteration: int,
) -> DataFrame:
    """Select child centres for the oversized branches, returning `parent`, `branch`, `centre` and `radius`."""

    def select_branch_centres(sample: pa.Table) -> pa.Table:
        # Sort the parent's centre first to preserve the cover tree's nesting invariant.
        sample = sample.sort_by([("distance", "ascending"), ("node", "ascending")])
        unit_vectors = normalise_vectors(sample["vector"])
        parent = sample["branch"][0].as_py()
        radius = 2 ** np.ceil(np.log2(sample["reach"][0].as_py())) / 2
        centre_indices = np.unique(greedy_cover(unit_vectors, radius))
        children = pa.table(
            {
                "parent": [parent] * len(centre_indices),
                "branch": [f"{parent}/{iteration}.{index}" for index in centre_indices],
                "centre": list(unit_vectors[centre_indices]),
                "radius": np.full(len(centre_indices), radius),
            }
        )
        return (
            children
            if len(centre_indices) <= len(unit_vectors) * (1 - _MIN_COVERED_FRACTION)
            else children.slice(0, 0)
        )

    sample_size = F.least(
        F.greatest(F.col("size") / _POINTS_PER_SAMPLE, F.lit(_FEWEST_DRAWS)),
        F.lit(_MOST_DRAWS),
    )
    is_sampled = (
        F.pmod(F.xxhash64("node", F.lit(iteration)), "size") < sample_size
    ) | F.expr("node = innermost")
    sampled_points = assignments.join(
        prepare_lookup_for_join(
            oversized_branches.select("branch", "size", "reach", "innermost")
        ),
        "branch",
    ).filter(is_sampled)
    return (
        vectors.join(
            prepare_lookup_for_join(
                sampled_points.select("node", "branch", "reach", "distance")
            ),
            "node",
        )
        .groupBy("branch")
        .applyInArrow(
            select_branch_centres,
            "parent string, branch string, centre array<double>, radius double",
        )
    )


def _assign_to_children(
    assignments: DataFrame,
    vectors: DataFrame,
    branches_to_split: DataFrame,
    centres: DataFrame,
) -> DataFrame:
    """Reassign points to the nearest child that covers them, recording the previous branch as `parent`.

    Uncovered points keep their branch. Their `clearance` is the child radius, a lower bound on the distance to any new centre.
    """

    def assign_nearest_child(points: pa.Table, children: pa.Table) -> pa.Table:
        if not len(points):
            return pa.schema(
                {"node": pa.int64(), "child": pa.string(), "gap": pa.float64()}
            ).empty_table()
        nearest_indices, distances = nearest(
            normalise_vectors(points["vector"]), normalise_vectors(children["centre"])
        )
        nearest_children = pa.table(
            {
                "node": points["node"],
                "child": children["child"].take(nearest_indices),
                "gap": distances,
            }
        )
        return nearest_children.filter(distances <= children["radius"][0].as_py())

    salt_counts = prepare_lookup_for_join(
        branches_to_split.select(
            "branch",
            F.ceil(F.col("size") / _POINTS_PER_SALT).cast("int").alias("lanes"),
        )
    )
    salted_points = assignments.join(salt_counts, "branch").select(
        "branch", lane(F.col("lanes"), "node").alias("lane"), "node"
    )
    child_centres = centres.selectExpr(
        "parent AS branch", "branch AS child", "centre", "radius"
    ).join(salt_counts, "branch")
    reassignments = (
        vectors.join(prepare_lookup_for_join(salted_points), "node")
        .groupBy("branch", "lane")
        .cogroup(
            child_centres.withColumn(
                "lane", F.expr("explode(sequence(0, lanes - 1))")
            ).groupBy("branch", "lane")
        )
        .applyInArrow(assign_nearest_child, "node long, child string, gap double")
    )
    radii = prepare_lookup_for_join(
        centres.selectExpr("parent AS branch", "radius").distinct()
    )
    return (
        assignments.join(radii, "branch", "left")
        .join(reassignments, "node", "left")
        .select(
            "node",
            "copies",
            "root",
            F.col("branch").alias("parent"),
            F.coalesce("child", "branch").alias("branch"),
            F.coalesce("gap", "distance").alias("distance"),
            F.when(F.col("child").isNull(), F.col("radius")).alias("clearance"),
        )
    )


def _find_child_pairs(
    pairs: DataFrame, branches: DataFrame, max_distance: float
) -> DataFrame:
    """Return the child pairs that may contain a link, flagging those whose points are all linked."""
    child = F.struct("branch", "copies", "hub", "reach", "clearance", "centre").alias(
        "child"
    )
    children = branches.select("parent", child)

    def expand_side(pairs: DataFrame, side: str) -> DataFrame:
        expanded = pairs.join(children, F.col(side) == F.col("parent")).withColumn(
            side, F.col("child")
        )
        return expanded.select("one", "other", "are_siblings")

    left_expanded = expand_side(
        pairs.withColumn("are_siblings", F.col("one") == F.col("other")), "one"
    )
    # Uncovered points keep the parent's branch id, which sorts before the new children and so is `one` in their pairs.
    clearance = F.when(
        F.expr("are_siblings AND one.branch != other.branch"), F.col("one.clearance")
    )
    centre_distance = F.col("gap")
    radius_sum = F.col("one.reach") + F.col("other.reach")
    min_distance = F.greatest(
        centre_distance - radius_sum, clearance - F.col("other.reach"), F.lit(0.0)
    )
    return (
        expand_side(
            left_expanded.repartition(
                get_shuffle_partitions(pairs), F.col("one.branch")
            ),
            "other",
        )
        .filter("NOT are_siblings OR one.branch <= other.branch")
        # A root has no centre, so its `gap` is null and neither prunes nor links a pair.
        .withColumn(
            "gap", l2_norm(F.zip_with("one.centre", "other.centre", lambda x, y: x - y))
        )
        .filter(min_distance - DISTANCE_TOLERANCE <= max_distance)
        .select(
            *(
                F.col(side).dropFields("centre").alias(side)
                for side in ("one", "other")
            ),
            F.coalesce(
                centre_distance + radius_sum + DISTANCE_TOLERANCE <= max_distance,
                F.lit(False),
            ).alias("is_linked"),
        )
    )


def _bulk_link_counts(assignments: DataFrame, linked_pairs: DataFrame) -> DataFrame:
    symmetric_pairs = linked_pairs.select("one", "other").union(
        linked_pairs.filter("one.branch != other.branch").select("other", "one")
    )
    neighbour_counts = symmetric_pairs.groupBy("one.branch", "one.hub").agg(
        F.sum("other.copies").alias("partners"),
        F.bool_or(F.expr("one.branch = other.branch")).alias("counts_itself"),
    )
    link_count = F.col("partners") - F.when(
        F.col("counts_itself"), F.col("copies")
    ).otherwise(0)
    point_link_counts = assignments.join(
        prepare_lookup_for_join(neighbour_counts), "branch"
    ).select("node", link_count.alias("links"), "hub")
    return point_link_counts.unionByName(
        linked_pairs.selectExpr("one.hub AS node", "0L AS links", "other.hub AS hub")
    )
