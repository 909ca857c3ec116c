"""Market segmentation: k-means clustering of series by price, depreciation and annual mileage.

A single run often converges to a poor local optimum, so many randomly initialised runs execute in parallel. Each
iteration is one Spark aggregation over all series that updates every run. Only centroids and costs are collected.
"""

import json
from itertools import count, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from forecourt.workspace import materialize

FEATURES = ("log_price", "yearly_loss", "yearly_mile")
# Every run gets this many Lloyd iterations. After that, each iteration prunes the higher-cost half of the runs.
_TRIAL_ITERATIONS = 5
# A standard deviation this small is floating-point error in the sums, so the feature is treated as constant.
_MIN_STDDEV = 1e-12

Centroids = list[list[float]]


def compute_series_features(clean: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute the three clustering features for each series with at least `min_rows` listings."""
    return (
        clean.filter("series IS NOT NULL AND model_price > 0")
        .groupBy("series")
        .agg(
            F.count("*").alias("listings"),
            F.avg(F.ln("model_price")).alias("log_price"),
            (F.sum(-F.ln("quotes_p")) / F.sum("user_years")).alias("yearly_loss"),
            (F.sum("mile") / F.sum("user_years")).alias("yearly_mile"),
        )
        .filter(F.col("listings") >= min_rows)
        .drop("listings")
    )


def segment_series(
    features: DataFrame, num_segments: int = 4, seed: int = 0, num_runs: int = 64
) -> DataFrame:
    """Add `segment`, numbered by ascending price, from the lowest-cost k-means run on the standardised features."""
    features = materialize(features)
    feature_stats = features.select(
        [F.struct(F.avg(name), F.stddev_pop(name)) for name in FEATURES]
    ).first()
    scaled_features = (
        (F.col(name) - mean) / stddev if (stddev or 0) > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    points = features.withColumn("point", F.array(*scaled_features))

    runs: list[Centroids] = [[] for _ in range(num_runs)]
    for step in count():
        updated_runs = _run_kmeans_step(
            points, runs, num_segments, F.lit(f"{seed} {step}")
        )
        if not updated_runs or _has_converged(runs, updated_runs):
            break
        runs = (
            updated_runs
            if step < num_segments + _TRIAL_ITERATIONS
            else updated_runs[: (len(updated_runs) + 1) // 2]
        )
    return _assign_nearest_centroid(
        points.withColumn("centres", _centroids_literal(runs)[0])
    ).select(*features.columns, "segment")


def _run_kmeans_step(
    points: DataFrame, runs: list[Centroids], num_segments: int, seed: Column
) -> list[Centroids]:
    """Return the updated centroids of each run, with the runs sorted by ascending cost."""
    # Taking the minimum sampling key selects a point with probability proportional to its cost, as in k-means++.
    uniform = (
        F.shiftrightunsigned(F.xxhash64(seed, "start", "series"), 11) + 1
    ) / 2.0**53
    weight = F.coalesce("cost", F.lit(1.0))
    sampling_key = F.when(weight > _MIN_STDDEV**2, -F.ln(uniform) / weight)
    clusters = (
        _assign_nearest_centroid(
            points.select(
                "series",
                "point",
                F.posexplode(_centroids_literal(runs)).alias("start", "centres"),
            )
        )
        .groupBy("start", "segment")
        .agg(
            F.sum(weight).alias("cost"),
            F.array(
                *(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES)))
            ).alias("mean"),
            F.array(
                *(
                    F.min_by(F.col("point")[axis], sampling_key)
                    for axis in range(len(FEATURES))
                )
            ).alias("drawn"),
            F.min(sampling_key).alias("lot"),
        )
        .collect()
    )
    by_run = [
        list(rows)
        for _, rows in groupby(
            sorted(clusters, key=itemgetter("start")), itemgetter("start")
        )
    ]
    scored_runs = (
        (
            sum(row.cost for row in rows),
            _update_centroids(runs[rows[0].start], rows, num_segments),
        )
        for rows in by_run
    )
    return [centroids for _, centroids in sorted(scored_runs)]


def _update_centroids(
    centroids: Centroids, clusters: list[Row], num_segments: int
) -> Centroids:
    """Add a sampled centroid if the run has too few (initially or after a cluster empties), else use cluster means."""
    candidates = [(row.lot, row.drawn) for row in clusters if row.lot is not None]
    nonempty_centroids = [centroids[row.segment - 1] for row in clusters if row.segment]
    if len(nonempty_centroids) < num_segments and candidates:
        return sorted([*nonempty_centroids, min(candidates)[1]])
    return sorted(row.mean for row in clusters)


def _has_converged(runs: list[Centroids], updated_runs: list[Centroids]) -> bool:
    return (
        len(runs) == 1
        and len(runs[0]) == len(updated_runs[0])
        and np.allclose(runs, updated_runs, rtol=0, atol=1e-9)
    )


def _centroids_literal(runs: list[Centroids]) -> Column:
    return F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")


def _assign_nearest_centroid(points: DataFrame) -> DataFrame:
    """Add the `segment` of the nearest centroid in `centres`, and the squared distance to it as `cost`."""
    squared_distance = " + ".join(
        f"pow(point[{axis}] - centre[{axis}], 2)" for axis in range(len(FEATURES))
    )
    return (
        points.withColumn(
            "costs", F.expr(f"transform(centres, centre -> {squared_distance})")
        )
        .withColumn("cost", F.array_min("costs"))
        .withColumn("segment", F.array_position("costs", F.col("cost")).cast("int"))
    )
