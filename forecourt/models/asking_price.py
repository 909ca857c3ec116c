"""Market-wide asking price model with calibrated prediction intervals.

Log retention is modelled as a market-wide linear function of age and mileage, with per-series
corrections and offsets for month, province, platform, colour and trim.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import epoch_micros, month_of
from forecourt.models.layered import Layer, LayeredModel
from forecourt.models.scoring import (
    AUCTION_FACTOR,
    PriceModel,
    add_trim_details,
    expand_by_province,
    is_scorable,
    price_columns,
    request_age,
)
from forecourt.workspace import materialize, repartition_if_small

_CONTEXT_LAYER = Layer(
    "setting",
    ("month", "province", "car_platform", "color"),
    prior_rows=10,
    max_residual=0.25,
)
_LAYERS = (
    Layer("market", (), prior_rows=0.01, sloped=True),
    Layer("series", ("series",), prior_rows=3, sloped=True, max_residual=0.6),
    _CONTEXT_LAYER,
    Layer("trim", ("id_che300",), prior_rows=10, max_residual=0.2),
)
# Sentinel level that never appears in listings, so it adds no offset.
_UNSPECIFIED_LEVEL = "(no particular)"


def _log_retention() -> Column:
    return F.ln(F.col("quotes") / F.col("model_price"))


def _with_features(listings: DataFrame) -> DataFrame:
    """Add the model features, centring age at 4 years and mileage at 70,000 km."""
    features = {"x": (F.col("user_years") - 4) / 2, "y": (F.col("mile") - 7) / 10}
    return listings.withColumns(
        {**features, "month": month_of("update_time").cast("string")}
    )


@dataclass(frozen=True)
class AskingPriceModel:
    """Asking price model stored in `folder`. Every prediction reads the stored tables."""

    folder: str

    def fit(self, listings: DataFrame) -> None:
        """Train on cleaned listings and save the model."""
        attributes = [name for layer in _LAYERS for name in layer.attributes]
        train_df = _with_features(listings).select(
            *attributes, "x", "y", _log_retention().alias("target")
        )
        self._layers.fit(materialize(repartition_if_small(train_df)), F.col("target"))

    def fit_with_ranges(
        self, df: DataFrame, coverage: float = 0.8, holdout_fraction: float = 0.15
    ) -> None:
        """Train on earlier cleaned listings and calibrate prediction intervals on the latest `holdout_fraction`.

        Unlike training errors, errors on a time-based holdout capture market drift.
        If all listings share one timestamp, they are used for both training and calibration.
        """
        time = epoch_micros("update_time")
        min_time, cutoff = df.select(
            F.min(time), F.percentile_approx(time, 1 - holdout_fraction)
        ).first()
        train_df, holdout_df = (
            (df, df)
            if min_time == cutoff
            else (df.filter(time < cutoff), df.filter(time >= cutoff))
        )
        self.fit(train_df)
        quantiles = F.percentile_approx(
            _log_retention() - F.col("score"), [(1 - coverage) / 2, (1 + coverage) / 2]
        )
        margins = self._score(holdout_df).select(
            quantiles[0].alias("below"), quantiles[1].alias("above")
        )
        margins.fillna(0).write.parquet(f"{self.folder}/margins", mode="overwrite")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted`, the expected asking price. Actual asking prices are not read."""
        predicted = F.col("model_price") * F.exp("score")
        return self._score(listings).select(
            *listings.columns, predicted.alias("predicted")
        )

    def predict_ranges(self, listings: DataFrame) -> DataFrame:
        """Add `predicted` and the prediction interval bounds `low` and `high`. Call `fit_with_ranges` first."""
        margins = listings.sparkSession.read.parquet(f"{self.folder}/margins").first()
        bounds = [F.col("predicted") * math.exp(margin) for margin in margins]
        return self.predict(listings).withColumns(
            {"low": F.least(*bounds), "high": F.greatest(*bounds)}
        )

    def price_model(
        self,
        catalog: DataFrame,
        provinces: DataFrame,
        auction_factor: float = AUCTION_FACTOR,
    ) -> PriceModel:
        """Build a price model covering each distinct `province` in `provinces`, without platform or colour effects.

        Trims, series and provinces unseen in training fall back to the broader market estimate.
        """
        levels = self._layers.levels(catalog.sparkSession, _CONTEXT_LAYER, "province")
        offsets = (
            provinces.select("province")
            .distinct()
            .join(levels, F.col("province") == F.col("level"), "left")
            .select("province", F.zeroifnull("line.shift").alias("shift"))
        )
        offset_lookup = materialize(
            expand_by_province(catalog.selectExpr("id_che300 AS priced_trim"), offsets)
        )

        def score_requests(requests: DataFrame) -> DataFrame:
            as_listings = add_trim_details(requests, catalog).withColumns(
                {
                    "id_che300": F.col("select_model_id"),
                    "priced_trim": F.when(is_scorable(), F.col("select_model_id")),
                    "update_time": F.col("select_partition_month"),
                    "user_years": request_age(),
                    "mile": F.col("select_mile"),
                    **dict.fromkeys(
                        ["province", "car_platform", "color"], F.lit(_UNSPECIFIED_LEVEL)
                    ),
                }
            )
            scored = (
                self._score(as_listings)
                .drop("province")
                .join(offset_lookup, "priced_trim", "left")
            )
            retention = F.exp(F.col("score") + F.col("shift"))
            return scored.select(
                *requests.columns, *price_columns(retention, auction_factor)
            )

        return score_requests

    @property
    def _layers(self) -> LayeredModel:
        return LayeredModel(self.folder, _LAYERS)

    def _score(self, listings: DataFrame) -> DataFrame:
        """Score listings, clamping each month to the training period."""
        months = self._layers.levels(listings.sparkSession, _CONTEXT_LAYER, "month")
        min_month, max_month = months.select(F.min("level"), F.max("level")).first()
        clamped_month = F.greatest(F.lit(min_month), F.least(F.lit(max_month), "month"))
        return self._layers.score(
            _with_features(listings).withColumn("month", clamped_month)
        )
