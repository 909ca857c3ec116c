"""Estimate each request's price from the k nearest listings of its series, by age and mileage.

The search is exact and avoids joining a request to every listing in its series. Listings are
aggregated into nested grids. For each request, the search starts at the series' coarsest cells,
computes a radius guaranteed to contain enough listings, and descends only into cells that intersect
it. Grids are refined until no cell exceeds `points_per_cell`, so the work per request is logarithmic
in the size of the series.

The grids use `u` = weighted age + mileage and `v` = weighted age - mileage. This turns Manhattan
distance into Chebyshev distance, max(|du|, |dv|), for which a cell's bounding box gives tight bounds.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import age_years
from forecourt.functions.numbers import round_half_up
from forecourt.operators.requests import REQUEST_COLUMNS
from forecourt.workspace import materialize

# Cell widths are powers of two, so that the grids nest exactly in floating point.
_MAX_CELL_WIDTH = 8.0
_REFINEMENT_FACTOR = 4
_DISTANCE_UNIT = 1e-6


def estimate_knn_prices(
    requests: DataFrame,
    catalog: DataFrame,
    clean_df: DataFrame,
    k: int = 20,
    age_weight: float = 3,
    points_per_cell: int = 256,
    requests_per_task: int = 10_000,
) -> DataFrame:
    """Return each distinct request's neighbour count, radius and price estimate from its `k` nearest listings.

    The distance is `age_weight` * |difference in age| + |difference in mileage|, rounded to six decimals.
    Ties are included. `points_per_cell` only trades grid depth against the size of the final join. Each task
    sorts the cells and listings of at most about `requests_per_task` requests, so more requests increase
    the number of tasks rather than their size.
    """
    age = round_half_up(age_years("select_partition_month", "select_regdate"), 2)
    queries = materialize(
        requests.select(REQUEST_COLUMNS)
        .distinct()
        .join(catalog, F.col("select_model_id") == F.col("id_che300"))
        .select(
            *REQUEST_COLUMNS,
            "series",
            "model_price",
            age.alias("age"),
            F.monotonically_increasing_id().alias("ask"),
        )
    )
    points = materialize(
        clean_df.dropna(subset="series")
        .groupBy("series", "user_years", "mile")
        .agg(F.count("*").alias("listings"), F.sum("quotes_p").alias("retention"))
        .withColumns(
            _rotate_coordinates(F.col("user_years") * age_weight, F.col("mile"))
        )
    )

    query_cols = ["ask", "series", "age", "select_mile", "u", "v"]
    cell = F.lit(0)
    coordinates = _rotate_coordinates(F.col("age") * age_weight, F.col("select_mile"))
    num_partitions = max(
        queries.sparkSession.sparkContext.defaultParallelism,
        math.ceil(queries.count() / requests_per_task),
    )
    frontier = queries.repartition(num_partitions, "ask").withColumns(
        {"cell": cell, **coordinates}
    )
    for cell, grid in _build_nested_grids(points, points_per_cell):
        frontier = _filter_candidate_cells(
            frontier.join(grid, ["series", "cell"]), k, num_partitions
        ).selectExpr(*query_cols, "child AS cell")

    distance = F.abs(F.col("user_years") - F.col("age")) * age_weight + F.abs(
        F.col("mile") - F.col("select_mile")
    )
    candidates = frontier.join(
        points.withColumn("cell", cell).drop("u", "v"), ["series", "cell"]
    )
    distances_df = candidates.select(
        "ask", "listings", "retention", (F.rint(distance * 1e6) / 1e6).alias("distance")
    )
    neighbour_stats = (
        _with_radius(distances_df, "distance", k, num_partitions)
        .filter("distance <= radius")
        .groupBy("ask")
        .agg(
            F.sum("listings").alias("neighbours"),
            F.max("distance").alias("radius"),
            (F.sum("retention") / F.sum("listings")).alias("retention"),
        )
    )
    return queries.join(neighbour_stats, "ask", "left").selectExpr(
        *REQUEST_COLUMNS,
        "coalesce(neighbours, 0) AS neighbours",
        "radius",
        "model_price * retention AS estimate",
    )


def _rotate_coordinates(weighted_age: Column, mileage: Column) -> dict[str, Column]:
    return {"u": weighted_age + mileage, "v": weighted_age - mileage}


def _build_nested_grids(
    points: DataFrame, points_per_cell: int
) -> Iterator[tuple[Column, DataFrame]]:
    """Yield (cell ID expression, grid) pairs, coarsest first. A grid maps each `child` cell to its parent `cell`."""
    parent, width = F.lit(0), _MAX_CELL_WIDTH
    while True:
        child = F.shiftleft(F.floor(F.col("u") / width), 32) + F.floor(
            F.col("v") / width
        )
        bbox_exprs = [
            agg_fn(axis).alias(f"{axis}_{agg_fn.__name__}")
            for axis in "uv"
            for agg_fn in (F.min, F.max)
        ]
        cells = points.groupBy("series", parent.alias("cell"), child.alias("child"))
        grid = materialize(
            cells.agg(
                F.sum("listings").alias("listings"),
                F.count("*").alias("points"),
                *bbox_exprs,
            )
        )
        yield child, grid
        if (
            width < _DISTANCE_UNIT
            or grid.filter(F.col("points") > points_per_cell).isEmpty()
        ):
            return
        parent, width = child, width / _REFINEMENT_FACTOR


def _filter_candidate_cells(cells: DataFrame, k: int, num_partitions: int) -> DataFrame:
    """Keep the cells that may contain one of a request's nearest neighbours, allowing for distance rounding."""
    distance_bounds = cells.withColumns(
        {
            "nearest": F.expr("greatest(u_min - u, u - u_max, v_min - v, v - v_max)"),
            "farthest": F.expr("greatest(u_max - u, u - u_min, v_max - v, v - v_min)"),
        }
    )
    search_radius = F.col("radius") * (1 + 1e-12) + 2 * _DISTANCE_UNIT
    return _with_radius(distance_bounds, "farthest", k, num_partitions).filter(
        F.col("nearest") <= search_radius
    )


def _with_radius(
    df: DataFrame, distance_col: str, k: int, num_partitions: int
) -> DataFrame:
    """Add `radius`: each request's smallest `distance_col` value that covers `k` listings, or infinity if none."""
    distance_window = Window.partitionBy("ask").orderBy(distance_col)
    running_count = F.sum("listings").over(
        distance_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned_df = df.repartition(num_partitions, "ask")
    radius_df = partitioned_df.withColumn(
        "radius",
        F.when(running_count >= k, F.col(distance_col)).otherwise(float("inf")),
    )
    return radius_df.withColumn(
        "radius", F.min("radius").over(Window.partitionBy("ask"))
    )
