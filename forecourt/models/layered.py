"""Additive regression for high-cardinality categorical attributes, fitted in layers from coarse to fine.

Each layer fits the residuals of the previous layers with one ridge regression per attribute level.
Rare levels therefore shrink towards the previous layers' prediction, and unseen levels fall back to
it. Each layer takes one pass with partial aggregation and is saved as a table joined at scoring time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import clamp

_LAYER_DDL = "attribute string, level string, line struct<shift: double, x_slope: double, y_slope: double>"


@dataclass(frozen=True)
class Layer:
    """A layer with an intercept per attribute level and, if `sloped`, slopes for the features `x` and `y`.

    Attributes in a layer are fitted separately to the same residuals, so they should be nearly independent.
    A layer without attributes fits a single regression over all rows.
    """

    name: str
    attributes: tuple[str, ...]
    prior_rows: float
    """Regularization strength: the estimate for a level with this many rows is shrunk by about half."""
    sloped: bool = False
    max_residual: float = float("inf")
    """Residuals are clipped to this magnitude to limit the influence of data entry errors."""


@dataclass(frozen=True)
class LayeredModel:
    """Additive model stored in `folder`. Inputs need the layer attributes and non-null, roughly unit-scale `x` and `y`."""

    folder: str
    layers: Sequence[Layer]

    def fit(self, df: DataFrame, target: Column) -> None:
        """Fit and save all layers."""
        scored = df.withColumn("score", F.lit(0.0))
        for layer in self.layers:
            residual = clamp(
                target - F.col("score"), -layer.max_residual, layer.max_residual
            )
            coefficients = _fit_layer(scored.withColumn("r", residual), layer)
            coefficients.write.parquet(f"{self.folder}/{layer.name}", mode="overwrite")
            scored = self._apply(scored, layer)

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the stored model's estimate of the target."""
        return reduce(self._apply, self.layers, df.withColumn("score", F.lit(0.0)))

    def levels(
        self, spark: SparkSession, layer: Layer, attribute: str = ""
    ) -> DataFrame:
        """Read the stored coefficients (`line`) for each `level` of an attribute."""
        coefficients = spark.read.schema(_LAYER_DDL).parquet(
            f"{self.folder}/{layer.name}"
        )
        return coefficients.filter(F.col("attribute") == attribute).drop("attribute")

    def _apply(self, df: DataFrame, layer: Layer) -> DataFrame:
        if not layer.attributes:
            return _add_linear_term(
                df.withColumn(
                    "line", self.levels(df.sparkSession, layer).select("line").scalar()
                )
            )
        for attribute in layer.attributes:
            levels = self.levels(df.sparkSession, layer, attribute)
            df = _add_linear_term(
                df.join(
                    levels, F.expr(f"CAST({attribute} AS string) <=> level"), "left"
                )
            )
        return df


def _add_linear_term(df: DataFrame) -> DataFrame:
    score = F.expr(
        "score + coalesce(line.shift + line.x_slope * x + line.y_slope * y, 0)"
    )
    return df.withColumn("score", score).drop("level", "line")


def _fit_layer(df: DataFrame, layer: Layer) -> DataFrame:
    """Fit a ridge regression of `r` on an intercept, `x` and `y` per level, in closed form from aggregated sums.

    The penalty equals `prior_rows` pseudo-observations at the origin, plus `prior_rows` on each feature's sum of squares.
    """
    pairs = [f"'{name}', CAST({name} AS string)" for name in layer.attributes] or [
        "'', ''"
    ]
    features = ("x", "y") if layer.sloped else ("0D AS x", "0D AS y")
    stacked = df.selectExpr(
        f"stack({len(pairs)}, {', '.join(pairs)}) AS (attribute, level)", *features, "r"
    )

    smoothed_count = F.count("*") + layer.prior_rows
    means = ((F.sum(a) / smoothed_count).alias(f"mean_{a}") for a in "xyr")
    cross_products = (
        (
            F.sum(F.col(a) * F.col(b))
            - F.sum(a) * F.sum(b) / smoothed_count
            + (layer.prior_rows if a == b else 0)
        ).alias(a + b)
        for a, b in ("xx", "xy", "yy", "xr", "yr")
    )
    return (
        stacked.groupBy("attribute", "level")
        .agg(*means, *cross_products)
        .withColumn("x_slope", F.expr("(xr * yy - yr * xy) / (xx * yy - xy * xy)"))
        .withColumn("y_slope", F.expr("(yr * xx - xr * xy) / (xx * yy - xy * xy)"))
        .withColumn("shift", F.expr("mean_r - x_slope * mean_x - y_slope * mean_y"))
        .selectExpr("attribute", "level", "struct(shift, x_slope, y_slope) AS line")
    )
