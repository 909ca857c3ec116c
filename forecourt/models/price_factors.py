"""Estimate like-for-like price premiums by province and listing platform.

Log retention is the sum of three fixed effects: *peer group* (trim and age in whole years), province
and platform. Provinces and platforms, together called *levels*, have a ridge penalty of 1.
The high-cardinality peer group effects are never estimated: demeaning within each group eliminates
them exactly, leaving one equation per level.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.workspace import materialize, prepare_lookup_for_join

ATTRIBUTES = ("province", "car_platform")
_PEER_GROUP_KEY = ["id_che300", "whole_years"]
_LEVEL_KEY = ["attribute", "attribute_value"]


def price_factors(listings: DataFrame, max_direct_levels: int = 512) -> DataFrame:
    """Return the listing count and `price_factor` per province and platform. Each attribute's factors multiply to 1.

    Expects cleaned listings. Up to `max_direct_levels` levels, the normal equations are aggregated in one pass
    and solved directly. Above that, a matrix-free conjugate gradient solver finds the same solution.
    """
    cells = materialize(
        listings.dropna(subset=["id_che300", *ATTRIBUTES])
        .groupBy("id_che300", F.floor("user_years").alias("whole_years"), *ATTRIBUTES)
        .agg(F.count("*").alias("listings"), F.avg(F.ln("quotes_p")).alias("value"))
    )
    levels = (
        _explode_levels(cells)
        .groupBy(*_LEVEL_KEY)
        .agg(F.sum("listings").alias("listings"))
    )
    collected_levels = (
        levels.orderBy(*_LEVEL_KEY).limit(max_direct_levels + 1).toPandas()
    )
    if len(collected_levels) <= max_direct_levels:
        solution = collected_levels.assign(
            effect=_solve_directly(cells, collected_levels)
        )
        effects = listings.sparkSession.createDataFrame(
            solution, f"{levels.schema.toDDL()}, effect double"
        )
    else:
        effects = levels.join(_solve_conjugate_gradient(cells), _LEVEL_KEY)
    return effects.select(
        *_LEVEL_KEY, "listings", F.exp("effect").alias("price_factor")
    )


def _explode_levels(cells: DataFrame) -> DataFrame:
    """Unpivot each cell into two rows, one for its province and one for its platform."""
    return cells.unpivot(["listings", "value"], list(ATTRIBUTES), *_LEVEL_KEY)


def _solve_directly(cells: DataFrame, levels: pd.DataFrame) -> np.ndarray:
    """Solve for the effects on the driver. The caller must limit the level count, which also bounds cells per peer group."""
    num_levels = len(levels)
    fields = [*ATTRIBUTES, "listings", "value"]
    cell_list = F.collect_list(F.struct(*fields)).alias("cells")
    groups = (
        cells.groupBy(*_PEER_GROUP_KEY)
        .agg(cell_list)
        .select(*(f"cells.{name}" for name in fields))
    )
    partial_sums = groups.mapInPandas(
        partial(_partial_normal_equations, levels), "entry int, amount double"
    )
    equations = np.zeros((num_levels, num_levels + 1))
    for flat_index, total in partial_sums.groupBy("entry").sum("amount").collect():
        equations.flat[flat_index] = total
    return np.linalg.solve(
        equations[:, :num_levels] + np.eye(num_levels), equations[:, num_levels]
    )


def _partial_normal_equations(
    levels: pd.DataFrame, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield one partition's contribution to the normal equations, with the right-hand side as the last matrix column."""
    num_levels = len(levels)
    level_lookup = {
        name: pd.Series(part.index, part["attribute_value"])
        for name, part in levels.groupby("attribute")
    }
    equations = np.zeros((num_levels, num_levels + 1))
    for groups in batches:
        group_ids = np.repeat(np.arange(len(groups)), groups["listings"].map(len))
        count, value = (
            np.concatenate(groups[name].to_numpy()) for name in ("listings", "value")
        )
        level_ids = [
            level_lookup[name].loc[np.concatenate(groups[name].to_numpy())].to_numpy()
            for name in ATTRIBUTES
        ]
        group_size = np.bincount(group_ids, count)
        centred = (
            value - (np.bincount(group_ids, count * value) / group_size)[group_ids]
        )
        level_counts = np.zeros((len(groups), num_levels))
        for level in level_ids:
            np.add.at(level_counts, (group_ids, level), count)
            np.add.at(equations, (level, num_levels), count * centred)
            for other_level in level_ids:
                np.add.at(equations, (level, other_level), count)
        equations[:, :num_levels] -= (level_counts.T / group_size) @ level_counts
    flat_indices = np.flatnonzero(equations)
    yield pd.DataFrame({"entry": flat_indices, "amount": equations.flat[flat_indices]})


def _centred_sums(cells: DataFrame) -> DataFrame:
    """Subtract the peer group mean from `value` and sum per level, weighted by listing count."""
    means = cells.groupBy(*_PEER_GROUP_KEY).agg(
        (F.sum(F.expr("listings * value")) / F.sum("listings")).alias("mean")
    )
    centred = cells.join(prepare_lookup_for_join(means), _PEER_GROUP_KEY).withColumn(
        "value", F.expr("value - mean")
    )
    return (
        _explode_levels(centred)
        .groupBy(*_LEVEL_KEY)
        .agg(
            F.sum(F.expr("listings * value")).alias("total"),
            (F.sum("listings") + 1).alias("scale"),
        )
    )


def _solve_conjugate_gradient(cells: DataFrame, tolerance: float = 1e-11) -> DataFrame:
    """Solve for the effects by conjugate gradient, preconditioned by level size, keeping all vectors in DataFrames."""
    state = materialize(
        _centred_sums(cells).selectExpr(
            *_LEVEL_KEY,
            "0D AS effect",
            "total AS residual",
            "total / scale AS direction",
        )
    )
    initial_norm_sq = norm_sq = state.selectExpr("sum(residual * direction)").first()[0]
    while norm_sq > tolerance**2 * initial_norm_sq:
        cell_deltas = cells.withColumn("value", F.lit(0.0))
        for name in ATTRIBUTES:
            directions = state.where(F.col("attribute") == name).select(
                F.col("attribute_value").alias(name), "direction"
            )
            cell_deltas = (
                cell_deltas.join(directions, name)
                .withColumn("value", F.expr("value + direction"))
                .drop("direction")
            )
        state = materialize(
            state.join(_centred_sums(cell_deltas), _LEVEL_KEY).withColumn(
                "image", F.expr("total + direction")
            )
        )
        step_size = norm_sq / state.selectExpr("sum(direction * image)").first()[0]
        residual = F.col("residual") - F.col("image") * step_size
        prev_norm_sq = norm_sq
        norm_sq = state.select(F.sum(residual * residual / F.col("scale"))).first()[0]
        state = state.select(
            *_LEVEL_KEY,
            (F.col("effect") + F.col("direction") * step_size).alias("effect"),
            residual.alias("residual"),
            (
                residual / F.col("scale")
                + F.col("direction") * (norm_sq / prev_norm_sq)
            ).alias("direction"),
        )
    return state.select(*_LEVEL_KEY, "effect")
