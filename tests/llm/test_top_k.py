import numpy as np
import pandas as pd
import pytest

from forecourt.llm.top_k import distance_lower_bounds, top_inner_products
from tests.llm.corpus import sort_rows, with_clashing_columns


def make_vectors_df(spark, rows, element_type: str = "long"):
    return spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )


def brute_force_top_k(matrix: np.ndarray, query_stride: int, k: int) -> list[tuple]:
    results = []
    for query_id in range(0, len(matrix), query_stride):
        ranked = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate((matrix @ matrix[query_id]).tolist())
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def clustered(rng: np.random.Generator) -> np.ndarray:
    centroids = rng.normal(size=(12, 6))
    centroids *= 300 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (
        centroids[rng.integers(12, size=1200)] + rng.normal(0, 4, (1200, 6))
    ).astype(int)


def crowded(rng: np.random.Generator) -> np.ndarray:
    """Generate vectors with many tied scores: a third are identical, some are zero and one has a very large norm."""
    matrix = rng.integers(-2, 3, (900, 8))
    matrix[::3], matrix[::49], matrix[5] = 2, 0, 1000
    return matrix


@pytest.mark.parametrize(
    ("make", "pivots", "rows_per_task"),
    [(clustered, 96, 20), (crowded, 8, 25), (crowded, 512, 9999)],
)
def test_top_k_matches_brute_force(spark, make, pivots, rows_per_task):
    matrix = make(np.random.default_rng(10))
    df = make_vectors_df(spark, enumerate(matrix.tolist()))
    result_df = top_inner_products(
        df.where("vec_id % 7 = 0"), df, 5, pivots, rows_per_task
    )
    assert sort_rows(result_df) == sort_rows(brute_force_top_k(matrix, 7, 5))


def test_lower_bounds_prune_interior_of_distant_cell():
    pivot_distances = np.array([[0, 1.5], [1.5, 0]])
    queries = pd.DataFrame({"cell": [0], "radius": [0.1]})
    candidates = pd.DataFrame({"cell": [0, 0, 1], "distance": [0.1, 0.2, 0.0]})
    assert distance_lower_bounds(pivot_distances, queries, candidates, k=1)[
        0
    ] == pytest.approx([-0.4, 1.1], abs=1e-5)
    assert np.isneginf(
        distance_lower_bounds(pivot_distances, queries, candidates, k=3)
    ).all()


def test_handles_edge_case_rows_and_empty_inputs(spark):
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [float("nan"), 1.0]),
        (9, [float("inf"), 1.0]),
        (None, [9.0, 9.0]),
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.5]),
        (3, []),
        (4, [-1.0, 0.0]),
        (4, [0.0, 0.25]),
    ]
    df = with_clashing_columns(
        make_vectors_df(spark, valid_rows + invalid_rows, "double")
    )
    result_df = top_inner_products(
        df.where("vec_id IS NULL OR vec_id NOT BETWEEN 2 AND 4"), df
    )
    assert sort_rows(result_df) == [(1, 1, 2, 0.5), (1, 2, 4, 0.5), (1, 3, 3, 0.0)]
    assert (
        top_inner_products(df.limit(0), df).count()
        == top_inner_products(df, df.limit(0)).count()
        == 0
    )


def test_integer_scores_stay_exact_beyond_double_precision(spark):
    df = make_vectors_df(
        spark, [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**40), 0])]
    )
    result_df = top_inner_products(df.where("vec_id = 0"), df)
    assert sort_rows(result_df) == [
        (0, 1, 2, 2**60 + 2),
        (0, 2, 1, 2**60 + 1),
        (0, 3, 3, -(2**63)),
    ]
