"""Per-series Huber regression, robust to outliers such as mistyped prices and damaged cars.

The fit starts from least squares and takes damped Newton steps. Each step is one pass with partial
aggregation, regardless of series size, and converged series are filtered out. A step blends the exact
Hessian with that of iteratively reweighted least squares (IRLS), which is slow but never increases the
loss. The exact Hessian is favoured while the loss decreases; otherwise the step is retried with pure IRLS.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import clamp
from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.workspace import materialize

HUBER_DELTA = 0.05

# Coefficients apply to features centred on the series means, which keeps the equations well conditioned.
# `line` holds the next coefficients to try. `loss` is the lowest so far; the IRLS fallback `safe_line` never exceeds it.
_STATE_COLUMN_TYPES = {
    "series": "string",
    "listings": "bigint",
    "centre_age": "double",
    "centre_mile": "double",
    "line": "array<double>",
    "safe_line": "array<double>",
    "loss": "double",
    "caution": "double",
    "settled": "boolean",
}


def fit_robust_lines(clean_df: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a linear regression of retention on age and mileage per series, minimizing total Huber loss."""
    points = materialize(
        collapse(
            clean_df.dropna(subset="series"), "series", "user_years", "mile", "quotes_p"
        )
    )
    states = [
        materialize(_fit_least_squares(points).where(F.col("listings") >= min_rows))
    ]
    materialized_count = None
    while (
        pending_count := (pending := states[-1].where("NOT settled"))
        .select(F.sum("listings"))
        .first()[0]
    ):
        materialized_count = materialized_count or pending_count
        if pending_count <= materialized_count / 2:
            points = materialize(points.join(pending, "series", "left_semi"))
            materialized_count = pending_count
        schema = ", ".join(map(" ".join, _STATE_COLUMN_TYPES.items()))
        states.append(
            materialize(
                _step_sums(points, pending).mapInPandas(_update_fit_states, schema)
            )
        )
    return (
        reduce(DataFrame.unionByName, states)
        .where("settled")
        .selectExpr(
            "series",
            "listings",
            "line[0] - line[1] * centre_age - line[2] * centre_mile AS intercept",
            "line[1] AS age_slope",
            "line[2] AS mile_slope",
            "loss",
        )
    )


def _weighted_sum(term: Column) -> Column:
    return F.sum(term * F.col(WEIGHT_COLUMN))


def _fit_least_squares(points: DataFrame) -> DataFrame:
    """Compute each series' initial state. A small ridge penalty keeps slopes finite if age and mileage are collinear."""
    values = {"a": F.col("user_years"), "m": F.col("mile"), "r": F.col("quotes_p")}
    means = {
        name: _weighted_sum(value) / F.sum(WEIGHT_COLUMN)
        for name, value in values.items()
    }
    covariances = (
        (
            _weighted_sum(values[x] * values[y]) / F.sum(WEIGHT_COLUMN)
            - means[x] * means[y]
            + 1e-6 * (x == y)
        ).alias(x + y)
        for x, y in ("aa", "am", "mm", "ar", "mr")
    )
    coefs_expr = "array(r, (ar * mm - mr * am) / (aa * mm - am * am), (mr * aa - ar * am) / (aa * mm - am * am))"
    return (
        points.groupBy("series")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("listings"),
            *(mean.alias(name) for name, mean in means.items()),
            *covariances,
        )
        .selectExpr(
            "series",
            "listings",
            "a",
            "m",
            coefs_expr,
            coefs_expr,
            "double('inf')",
            "1D",
            "false",
        )
        .toDF(*_STATE_COLUMN_TYPES)
    )


def _step_sums(points: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the loss, negative gradient (`pull`), and exact (`true`) and IRLS (`safe`) Hessians at each series' `line`."""
    design = [
        F.lit(1.0),
        F.col("user_years") - F.col("centre_age"),
        F.col("mile") - F.col("centre_mile"),
    ]
    residual = F.col("residual")
    clipped_residual = clamp(residual, -HUBER_DELTA, HUBER_DELTA)
    weights = {
        "true": (F.abs(residual) <= HUBER_DELTA).cast("double"),
        "safe": HUBER_DELTA / F.greatest(F.abs(residual), F.lit(HUBER_DELTA)),
    }
    sums = (
        points.join(states, "series")
        .withColumn(
            "residual",
            F.col("quotes_p") - sum(F.col("line")[i] * x for i, x in enumerate(design)),
        )
        .groupBy("series")
        .agg(
            _weighted_sum(clipped_residual * (residual - clipped_residual / 2)).alias(
                "tried_loss"
            ),
            F.array(*(_weighted_sum(clipped_residual * x) for x in design)).alias(
                "pull"
            ),
            *(
                F.array(
                    *(
                        _weighted_sum(weight * x * y)
                        for i, x in enumerate(design)
                        for y in design[i:]
                    )
                ).alias(name)
                for name, weight in weights.items()
            ),
        )
    )
    return sums.join(states, "series")


def _update_fit_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for sums in batches:
        coefs, fallback_coefs, neg_gradient, hessian, irls_hessian = (
            np.stack(sums[name])
            for name in ("line", "safe_line", "pull", "true", "safe")
        )
        accepted = (
            (sums["tried_loss"] < sums["loss"]) | (sums["caution"] == 1)
        ).to_numpy()
        damping = np.where(accepted, sums["caution"] / 20, 1)
        irls_step = _solve(irls_hessian, neg_gradient)
        converged = accepted & (
            (irls_step * neg_gradient).sum(axis=1)
            <= 1e-13 * sums["tried_loss"].to_numpy() + 1e-20
        )
        step = (
            _solve(hessian + damping[:, None] * (irls_hessian - hessian), neg_gradient)
            * ~converged[:, None]
        )
        yield sums.assign(
            line=list(np.where(accepted[:, None], coefs + step, fallback_coefs)),
            safe_line=list(coefs + irls_step),
            loss=np.where(accepted, sums["tried_loss"], sums["loss"]),
            caution=damping,
            settled=converged,
        )[list(_STATE_COLUMN_TYPES)]


def _solve(upper_triangles: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
    matrices = upper_triangles[:, [[0, 1, 2], [1, 3, 4], [2, 4, 5]]]
    return (np.linalg.pinv(matrices, 1e-12, hermitian=True) @ neg_gradient[..., None])[
        ..., 0
    ]
