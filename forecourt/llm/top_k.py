"""Exact top-k inner product search using a Voronoi kNN join (Lu, Shen, Chen and Ooi, VLDB 2012).

An extra dimension maps all vectors onto a sphere, reducing maximum inner product search to nearest
neighbour search. Queries and candidates are assigned to the cell of their nearest pivot. Per-cell
statistics bound the distance to a query's k-th neighbour, and the triangle inequality prunes the
candidates shuffled to each group of query cells. Pivots are sampled, which affects performance but
not results. If the vectors have no cluster structure, nothing can be pruned and the join becomes
a cross join of evenly sized blocks.

Edge cases: rows with a null id, a null vector, or a null or non-finite component are dropped.
Shorter vectors, including empty ones, are zero-padded. Ties are broken by the smaller id.
Duplicate ids keep only their highest score, and a query never matches its own id. If there are
fewer than k candidates, all are returned. An empty input gives an empty result. Other columns
are ignored.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from forecourt.llm.batches import padded_matrix
from forecourt.llm.frames import is_finite, lane, l2_norm, repartition_if_small
from forecourt.workspace import materialize, get_shuffle_partitions

# Well above the floating-point error of a distance on the unit sphere.
_DISTANCE_TOLERANCE = 1e-6
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto the unit sphere so that a higher query-candidate inner product means a smaller distance."""

    width: int
    longest: float

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = padded_matrix(vectors, self.width + 1)
        if is_query:
            norms = np.linalg.norm(points, axis=1, keepdims=True)
            return points / np.where(norms > 0, norms, 1)
        points /= self.longest or 1
        points[:, -1] = np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))
        return points


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    num_pivots: int = 512,
    rows_per_task: int = 1 << 15,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. Integer vectors give exact integer scores, clipped to the
    range of a long; others give doubles. A task processes about `rows_per_task` rows of each input at a time.
    """
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    is_integral = all(
        isinstance(df.schema[1].dataType.elementType, IntegralType)
        for df in (queries, candidates)
    )
    match_schema = (
        f"query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    )
    stat_exprs = [
        F.max(F.size("embedding")).alias("width"),
        F.max(l2_norm("embedding")).alias("longest"),
    ]
    query_stats = queries.agg(*stat_exprs).first()
    candidate_stats = candidates.agg(*stat_exprs).first()
    if query_stats.width is None or candidate_stats.width is None:
        return _rank_top_k(queries.sparkSession.createDataFrame([], match_schema), k)

    sphere = _SphereTransform(
        max(query_stats.width, candidate_stats.width), candidate_stats.longest
    )
    # Doubles sum integers exactly up to 2^53; larger scores need extended precision.
    dtype = (
        np.longdouble
        if is_integral and query_stats.longest * candidate_stats.longest >= 2**52
        else np.float64
    )

    def search_tile(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
        query_ids, vec_ids, scores = _top_k_in_tile(
            query_tile, candidate_tile, k, sphere.width, dtype
        )
        if is_integral:
            scores = np.clip(scores, dtype(-(2**63)), dtype(2**63 - 1)).astype(np.int64)
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    query_tiles, candidate_tiles = _replicate_to_tiles(
        queries, candidates, sphere, k, num_pivots, rows_per_task
    )
    tile_key = ("group", "block", "slice")
    num_partitions = get_shuffle_partitions(queries)
    left, right = (
        df.repartition(num_partitions, *tile_key).groupBy(*tile_key)
        for df in (query_tiles, candidate_tiles)
    )
    return _rank_top_k(left.cogroup(right).applyInArrow(search_tile, match_schema), k)


def distance_lower_bounds(
    pivot_distances: np.ndarray,
    query_cells: pd.DataFrame,
    neighbours: pd.DataFrame,
    k: int,
) -> np.ndarray:
    """Return, per query cell and candidate cell, the candidate-to-pivot distance below which candidates are pruned.

    `pivot_distances` is a pairwise matrix. `query_cells` has `cell` and `radius`. `neighbours` has the `cell`
    and `distance` of some distinct candidates; a bound requires k + 1 of them, as one may be a self-match.
    """
    to_pivots = pivot_distances[query_cells.cell]
    radius = query_cells.radius.to_numpy()[:, None]
    if len(neighbours) <= k:
        return np.full(to_pivots.shape, -np.inf)
    upper_bounds = (
        radius + to_pivots[:, neighbours.cell] + neighbours.distance.to_numpy()
    )
    return (
        to_pivots
        - radius
        - np.partition(upper_bounds, k, axis=1)[:, [k]]
        - _DISTANCE_TOLERANCE
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    return df.where(F.col("vec_id").isNotNull() & F.forall("embedding", is_finite))


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _assign_cells(
    df: DataFrame, sphere: _SphereTransform, pivots: np.ndarray, is_query: bool
) -> DataFrame:
    @F.arrow_udf("cell long, distance double")
    def nearest_pivot(vectors: pa.Array) -> pa.Array:
        batch_size = _SCORES_PER_BATCH // len(pivots) + 1
        chunks = []
        for start in range(0, len(vectors), batch_size):
            distances = _pairwise_distances(
                sphere.lift(vectors[start : start + batch_size], is_query), pivots
            )
            chunks.append(
                pa.StructArray.from_arrays(
                    [distances.argmin(1), distances.min(1)], ["cell", "distance"]
                )
            )
        return pa.concat_arrays(chunks)

    assigned = repartition_if_small(df).withColumn("place", nearest_pivot("embedding"))
    return materialize(assigned.select("vec_id", "embedding", "place.*"))


def _replicate_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    sphere: _SphereTransform,
    k: int,
    num_pivots: int,
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate query and candidate rows to every tile that needs them.

    A tile pairs a block of a group's queries with a slice of its candidates. The size of all collected
    and broadcast data is bounded by `num_pivots` and `k`.
    """

    def sample_pivots(df: DataFrame, is_query: bool) -> np.ndarray:
        # Prefilter by hash bucket so that only a small multiple of the sample size is sorted.
        num_ids = df.select(F.approx_count_distinct("vec_id")).first()[0]
        sample = (
            df.where(lane(num_ids, "vec_id") < num_pivots + 50)
            .orderBy(F.hash("vec_id"))
            .limit(math.ceil(num_pivots / 2))
        )
        return sphere.lift(sample.toArrow()["embedding"], is_query)

    def collect_cell_stats(df: DataFrame) -> pd.DataFrame:
        stats = df.groupBy("cell").agg(
            F.count("*").alias("rows"), F.max("distance").alias("radius")
        )
        return stats.toArrow().sort_by("cell").to_pandas()

    pivots = np.vstack([sample_pivots(queries, True), sample_pivots(candidates, False)])
    queries, candidates = _assign_cells(queries, sphere, pivots, True), _assign_cells(
        candidates, sphere, pivots, False
    )
    query_cells = collect_cell_stats(queries)
    cells = collect_cell_stats(candidates)
    pivot_distances = _pairwise_distances(pivots, pivots)
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance", "vec_id"))
    neighbours = (
        candidates.drop("embedding")
        .withColumn("place", rank)
        .where(F.col("place") <= k + 1)
    )
    lower_bounds = distance_lower_bounds(
        pivot_distances,
        query_cells,
        neighbours.toArrow().to_pandas().drop_duplicates("vec_id"),
        k,
    )

    # Use smaller tiles for small inputs so that there is one per partition.
    num_splits = math.sqrt(get_shuffle_partitions(queries))
    block_rows, slice_rows = (
        min(rows_per_task, math.ceil(side.rows.sum() / num_splits))
        for side in (query_cells, cells)
    )
    query_pivot_distances = pivot_distances[np.ix_(query_cells.cell, query_cells.cell)]
    query_cells["group"] = _group_cells(
        query_pivot_distances, query_cells.rows, block_rows
    )
    routes = (
        pd.DataFrame(lower_bounds)
        .groupby(query_cells.group)
        .min()
        .rename_axis(columns="cell")
        .stack()
    )
    routes = (
        routes.reset_index(name="floor")
        .merge(cells, on="cell")
        .query("floor <= radius")
    )
    num_blocks = -(-query_cells.groupby("group").rows.sum() // block_rows)
    num_slices = -(-routes.groupby("group").rows.sum() // slice_rows)

    def broadcast_plan(plan: pd.DataFrame) -> DataFrame:
        plan = plan.drop(columns=["rows", "radius"]).reset_index(drop=True)
        plan = plan.assign(
            blocks=plan.group.map(num_blocks), slices=plan.group.map(num_slices)
        )
        return F.broadcast(queries.sparkSession.createDataFrame(pa.table(plan)))

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        bucket = lane(F.col(f"{hashed_axis}s"), "vec_id").alias(hashed_axis)
        replica = F.explode(
            F.sequence(F.lit(0), F.col(f"{replicated_axis}s").cast("int") - 1)
        ).alias(replicated_axis)
        return df.select("vec_id", "embedding", "group", bucket, replica)

    eligible = candidates.join(broadcast_plan(routes), "cell").where(
        "distance >= floor"
    )
    return assign_tiles(
        queries.join(broadcast_plan(query_cells), "cell"), "block", "slice"
    ), assign_tiles(eligible, "slice", "block")


def _group_cells(
    pivot_distances: np.ndarray, sizes: pd.Series, max_rows: int
) -> np.ndarray:
    """Greedily group the cells nearest to each seed cell, up to `max_rows`. An oversized cell gets its own group."""
    groups = np.full(len(sizes), -1)
    while len(unassigned := np.flatnonzero(groups < 0)):
        nearest = unassigned[
            pivot_distances[unassigned[0], unassigned].argsort(kind="stable")
        ]
        num_cells = np.count_nonzero(sizes.to_numpy()[nearest].cumsum() <= max_rows)
        groups[nearest[: max(num_cells, 1)]] = groups.max() + 1
    return groups


def _top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int, width: int, dtype: type
) -> list[np.ndarray]:
    candidates = candidates.sort_by("vec_id")
    ids, first_indices = np.unique(candidates["vec_id"].to_numpy(), return_index=True)
    vectors = padded_matrix(candidates["embedding"], width, dtype)
    k = min(k, len(ids))
    matches = [(ids[:0], ids[:0], np.empty(0, dtype))]
    for batch in queries.to_batches(_SCORES_PER_BATCH // len(vectors) + 1) if k else ():
        query_ids = batch["vec_id"].to_numpy()
        scores = padded_matrix(batch["embedding"], width, dtype) @ vectors.T
        if len(ids) < len(vectors):
            scores = np.maximum.reduceat(scores, first_indices, axis=1)
        is_self_match = query_ids[:, None] == ids
        scores[is_self_match] = -np.inf
        kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
        above = scores > kth_score
        tied = scores == kth_score
        tied &= tied.cumsum(axis=1, dtype=np.int32) <= k - above.sum(
            axis=1, keepdims=True
        )
        rows, columns = np.nonzero((above | tied) & ~is_self_match)
        matches.append((query_ids[rows], ids[columns], scores[rows, columns]))
    return list(map(np.concatenate, zip(*matches)))


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    max_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return max_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
