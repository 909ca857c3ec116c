"""Sale price model trained on the dealer's past sales.

Purchase cost reflects a car's actual condition, while the supplied auction price reflects the market.
The baseline is the cost, falling back to the auction price if the cost is missing or implausible. The
model learns adjustments for the gap between the two, the odometer reading, the grade and the series.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import clamp
from forecourt.models.layered import Layer, LayeredModel
from forecourt.schemas import KM_PER_MILEAGE_UNIT, YUAN_PER_PRICE_UNIT
from forecourt.workspace import prepare_lookup_for_join

_LAYERS = (
    Layer("basis", ("basis",), prior_rows=0.1, sloped=True, max_residual=1),
    Layer("grade", ("graded_basis",), prior_rows=5, sloped=True, max_residual=0.3),
    Layer("series", ("series",), prior_rows=10, max_residual=0.2),
    Layer("refined", ("graded_basis",), prior_rows=20, sloped=True, max_residual=0.15),
)
# Thresholds on |ln(auction price / cost)|: the first marks disagreement, the second a data entry error in the cost.
_DISAGREEMENT_THRESHOLD = 0.5
_OUTLIER_THRESHOLD = 4


def with_car_details(
    deals: DataFrame, inventory: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add `odometer` (in units of 10,000 km) and `series` to each valued car."""
    reading = (F.max("kilometre") / KM_PER_MILEAGE_UNIT).alias("odometer")
    odometers = inventory.filter("kilometre > 0").groupBy("car_id").agg(reading)
    series = catalog.selectExpr("id_che300 AS select_model_id", "series")
    return deals.join(prepare_lookup_for_join(odometers), "car_id", "left").join(
        series, "select_model_id", "left"
    )


def _with_features(cars: DataFrame) -> DataFrame:
    auction_price = F.col("pm_price") * YUAN_PER_PRICE_UNIT
    log_ratio = F.ln(F.try_divide(auction_price, "cost"))
    gap = F.when(F.abs(log_ratio) < _OUTLIER_THRESHOLD, log_ratio)
    basis = (
        F.when(F.abs(gap) < _DISAGREEMENT_THRESHOLD, "both")
        .when(gap.isNotNull(), "cost")
        .otherwise("auction")
    )
    return cars.withColumns(
        {
            "start": F.when(gap.isNotNull(), F.col("cost")).otherwise(auction_price),
            "basis": basis,
            "graded_basis": F.concat_ws(" ", basis, F.upper(F.trim("detection_level"))),
            "x": F.zeroifnull(
                clamp(gap, -_DISAGREEMENT_THRESHOLD, _DISAGREEMENT_THRESHOLD) * 10
            ),
            "y": F.zeroifnull(
                clamp((F.col("odometer") - F.col("select_mile")) / 3, -3, 3)
            ),
        }
    )


@dataclass(frozen=True)
class DealPriceModel:
    """Sale price model stored in `folder`. Expects rows from `with_car_details` with a positive `pm_price`."""

    folder: str

    def fit(self, deals: DataFrame) -> None:
        """Train on sales, which must have a positive `deal_price`, and save the model."""
        LayeredModel(self.folder, _LAYERS).fit(
            _with_features(deals), F.ln(F.col("deal_price") / F.col("start"))
        )

    def predict(self, cars: DataFrame) -> DataFrame:
        """Add `predicted`, the expected sale price in yuan. The actual `deal_price` is not read."""
        scored = LayeredModel(self.folder, _LAYERS).score(_with_features(cars))
        return scored.select(
            *cars.columns, (F.col("start") * F.exp("score")).alias("predicted")
        )
