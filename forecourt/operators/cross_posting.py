"""Entity resolution for ads that list the same physical car on several sites.

Two ads match if they have the same vehicle key, are on different sites, and are within tolerance on
both mileage and first-seen time. Each connected component of the match graph is one car.

Generating every edge would be quadratic for a heavily advertised vehicle, so only enough edges to
preserve connectivity are built. Ads are assigned to a grid whose cells span one tolerance on each
axis; the ads of one vehicle, site and cell form a *block* (the `patch` column). Edges only connect
blocks in the same or adjacent cells. An ad keeps two edges to each such block: to the ad nearest in
mileage among those within the time tolerance, and to the ad nearest in time among those within the
mileage tolerance. These are the endpoints of the interval that the ad matches along the block's near
boundary, and overlapping intervals are connected through their endpoints.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import epoch_micros
from forecourt.operators.ads import AD_KEY
from forecourt.operators.components import connected_components
from forecourt.workspace import materialize

VEHICLE_KEY = ["id_che300", "regdate", "color", "location"]
_BLOCK_KEY = [*VEHICLE_KEY, "car_platform", "mile_cell", "time_cell"]
# Stride of the row-major cell index. Longer grid rows overlap, which only adds candidates.
_GRID_ROW_STRIDE = 1 << 16


def group_cross_posts(
    clean_df: DataFrame,
    mile_tolerance: float = 0.100001,
    time_tolerance: timedelta = timedelta(hours=336),
) -> DataFrame:
    """Return each ad with a complete key, plus its car's ad count and the site and mileage of the earliest ad."""
    tolerances = {
        "mile": mile_tolerance,
        "time": time_tolerance // timedelta(microseconds=1),
    }
    distinct_ads = (
        clean_df.dropna(subset=AD_KEY)
        .groupBy(*AD_KEY)
        .agg(F.min("update_time").alias("first_seen"))
    )
    ads = _assign_grid_cells(
        materialize(_assign_node_ids(_assign_grid_cells(distinct_ads, tolerances))),
        tolerances,
    )
    components = connected_components(_build_sparse_edges(ads, tolerances))
    cars = materialize(
        ads.join(components, "node")
        .groupBy("component")
        .agg(
            F.min(F.struct("first_seen", "mile", "car_platform")).alias("lead"),
            F.count("*").alias("car_ads"),
        )
        .selectExpr(
            "component",
            "lead.car_platform AS lead_platform",
            "lead.mile AS lead_mile",
            "car_ads",
        )
    )
    return ads.join(components.join(cars, "component"), "node", "left").selectExpr(
        *AD_KEY,
        "first_seen",
        "coalesce(lead_platform, car_platform) AS lead_platform",
        "coalesce(lead_mile, mile) AS lead_mile",
        "coalesce(car_ads, 1) AS car_ads",
    )


def _assign_grid_cells(ads: DataFrame, tolerances: dict[str, float]) -> DataFrame:
    ads_with_time = ads.withColumn("time", epoch_micros("first_seen"))
    return ads_with_time.withColumns(
        {
            f"{axis}_cell": F.floor(F.col(axis) / width)
            for axis, width in tolerances.items()
        }
    )


def _assign_node_ids(ads: DataFrame) -> DataFrame:
    """Assign each ad a `node` ID and a block ID (`patch`), so later steps shuffle IDs instead of full keys."""
    nodes = ads.repartition(*_BLOCK_KEY).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return nodes.select(
        *AD_KEY,
        "first_seen",
        "node",
        F.min("node").over(Window.partitionBy(*_BLOCK_KEY)).alias("patch"),
    )


def _find_adjacent_blocks(ads: DataFrame) -> DataFrame:
    """Pair each block with other sites' blocks in the same or adjacent cells, including their cell offsets.

    With a vehicle's blocks in row-major order, a cell's 3x3 neighbourhood is three short index ranges.
    The window holds one row per site and cell regardless of the ad count, and no block is shuffled twice.
    """
    cell_window = Window.partitionBy(*VEHICLE_KEY).orderBy("cell")
    block = F.struct("patch", "car_platform", "mile_cell", "time_cell")
    neighbour_lists = (
        F.collect_list(block).over(
            cell_window.rangeBetween(row_offset - 1, row_offset + 1)
        )
        for row_offset in (-_GRID_ROW_STRIDE, 0, _GRID_ROW_STRIDE)
    )
    return (
        ads.filter("node = patch")
        .select(*_BLOCK_KEY, "patch")
        .repartition(*VEHICLE_KEY)
        .withColumn("cell", F.col("mile_cell") * _GRID_ROW_STRIDE + F.col("time_cell"))
        .withColumn("around", F.concat(*neighbour_lists))
        .withColumn("other", F.explode("around"))
        .filter("car_platform != other.car_platform")
        .selectExpr(
            "patch",
            "other.patch AS other_patch",
            "other.mile_cell - mile_cell AS mile_step",
            "other.time_cell - time_cell AS time_step",
        )
        .filter("abs(mile_step) <= 1 AND abs(time_step) <= 1")
    )


def _build_sparse_edges(ads: DataFrame, tolerances: dict[str, float]) -> DataFrame:
    """Build at most two edges per ad and adjacent block, using one sorted sweep along each axis.

    In a sweep, one block supplies the probes (`seeking`) and the other the candidates (`offering`).
    Axes are flipped to increase towards the candidates, and each probe is shifted forward by the
    tolerance, so it matches candidates whose coordinates do not exceed its own on either axis.
    On an axis where both blocks share a cell, all coordinates are 0.
    """
    candidate = F.struct(
        F.lit(False).alias("seeks"),
        F.col("other_patch").alias("seeking"),
        F.col("patch").alias("offering"),
        *((-F.col(f"{axis}_step") * F.col(axis)).alias(axis) for axis in tolerances),
    )
    probe = F.struct(
        F.lit(True).alias("seeks"),
        F.col("patch").alias("seeking"),
        F.col("other_patch").alias("offering"),
        *(
            (
                F.col(f"{axis}_step") * F.col(axis) + F.abs(f"{axis}_step") * tolerance
            ).alias(axis)
            for axis, tolerance in tolerances.items()
        ),
    )
    sweep_df = ads.join(_find_adjacent_blocks(ads), "patch").select(
        "node", F.inline(F.array(candidate, probe))
    )

    for sweep_axis, other_axis in (("mile", "time"), ("time", "mile")):
        sweep_window = Window.partitionBy("seeking", "offering").orderBy(
            sweep_axis, "seeks"
        )
        candidate_key = F.when(
            ~F.col("seeks"), F.struct(other_axis, sweep_axis, "node")
        )
        nearest = F.min(candidate_key).over(
            sweep_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        sweep_df = sweep_df.withColumn(f"nearest_{other_axis}", nearest)
    targets = (
        F.when(
            F.col(f"nearest_{axis}.{axis}") <= F.col(axis),
            F.col(f"nearest_{axis}.node"),
        )
        for axis in tolerances
    )
    target = F.explode(F.array_distinct(F.array(*targets))).alias("target")
    return (
        sweep_df.filter("seeks").select(F.col("node").alias("source"), target).dropna()
    )
