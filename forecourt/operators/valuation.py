"""Build the published valuation tables from requests and a price model.

`fb` is the predicted listing price and `pm` the predicted auction price, both per province.
`fb_price` and `pm_price` are their means.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import price_mean
from forecourt.models.scoring import TRIM_DETAILS, PriceModel
from forecourt.operators.copies import collapse, copies
from forecourt.operators.joins import join_null_safe
from forecourt.operators.requests import (
    PLANNED_MILEAGE_PER_YEAR,
    REQUEST_COLUMNS,
    DEFAULT_FORECAST,
    ForecastDates,
    expand_anchored_horizon,
    get_weighted_config,
    estimate_mileage,
    build_planned_requests,
    parse_requests,
    build_valuation_requests,
)
from forecourt.schemas import (
    CAR_LEDGER,
    CAR_VALUATION,
    YUAN_PER_PRICE_UNIT,
    SchemaError,
)
from forecourt.workspace import is_broadcastable, materialize

QUOTE_KEY = [*TRIM_DETAILS, "select_regdate", "select_partition_month"]
_REQUEST_KEY = [*REQUEST_COLUMNS, *TRIM_DETAILS]
_PROVINCE_KEY = ["select_model_id", *TRIM_DETAILS, "province"]


@dataclass(frozen=True)
class Corrections:
    """Optional corrections to the published method. All are off by default because they change published prices."""

    known_dates_only: bool = False
    """Exclude placeholder and null dates when computing a trim's modal registration date."""
    keep_odometer: bool = False
    """Use a positive odometer reading instead of the mileage estimated from age."""
    skip_null_prices: bool = False
    """Exclude provinces with a null price from the mean instead of propagating the null."""


NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections(
    known_dates_only=True, keep_odometer=True, skip_null_prices=True
)


def build_weighted_requests(
    inventory: DataFrame,
    config: DataFrame,
    run_date: date,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Build weighted valuation requests, so duplicate configuration rows do not cause join fan-out."""
    return build_valuation_requests(
        inventory,
        get_weighted_config(config),
        run_date,
        corrections.known_dates_only,
        corrections.keep_odometer,
    )


def predict(requests: DataFrame, model: PriceModel) -> DataFrame:
    """Return weighted predictions, scoring each distinct request once regardless of how many cars share it."""
    distinct_requests = collapse(requests, *REQUEST_COLUMNS)
    predictions = model(distinct_requests)
    if missing := {
        *distinct_requests.columns,
        *TRIM_DETAILS,
        "province",
        "fb",
        "pm",
    } - set(predictions.columns):
        raise SchemaError(
            f"The price model does not return {', '.join(sorted(missing))}"
        )
    return predictions


def _mean_price_columns(predictions: DataFrame, skip_nulls: bool) -> list[Column]:
    return [
        price_mean(F.col(price), copies(predictions), skip_nulls).alias(
            f"{price}_price"
        )
        for price in ("fb", "pm")
    ]


def compute_mean_prices(
    predictions: DataFrame, keys: Sequence[str], skip_nulls: bool = False
) -> DataFrame:
    """Compute `fb_price` and `pm_price`, grouped by `keys`."""
    return predictions.groupBy(*keys).agg(*_mean_price_columns(predictions, skip_nulls))


def attach_prices(
    requests: DataFrame, predictions: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Enrich each request with its trim name, new-car price and mean prices across provinces."""
    return join_null_safe(
        requests,
        compute_mean_prices(predictions, _REQUEST_KEY, skip_nulls),
        REQUEST_COLUMNS,
        "left",
    )


def _distinct_car_requests(requests: DataFrame) -> DataFrame:
    return requests.select("car_id", *REQUEST_COLUMNS).distinct()


def compute_car_prices(
    requests: DataFrame, predictions: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Compute mean prices for each car's distinct requests."""
    return attach_prices(_distinct_car_requests(requests), predictions, skip_nulls)


def compute_province_prices(
    predictions: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Compute mean prices per trim and province across all cars and dates."""
    return compute_mean_prices(predictions, _PROVINCE_KEY, skip_nulls)


def compute_car_and_province_prices(
    requests: DataFrame, predictions: DataFrame, skip_nulls: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Compute car and province prices in a single pass over the predictions, materializing only the means."""
    grouped = predictions.groupingSets(
        [_REQUEST_KEY, _PROVINCE_KEY], *_REQUEST_KEY, "province"
    )
    means = materialize(
        grouped.agg(
            (F.grouping("province") == 0).alias("is_local"),
            *_mean_price_columns(predictions, skip_nulls),
        )
    )
    per_request = means.filter("NOT is_local").drop("is_local", "province")
    per_province = means.filter("is_local").select(
        *_PROVINCE_KEY, "fb_price", "pm_price"
    )
    return (
        join_null_safe(
            _distinct_car_requests(requests), per_request, REQUEST_COLUMNS, "left"
        ),
        per_province,
    )


def compute_yearly_prices(
    predictions: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Compute mean prices per trim, registration date and valuation year, with the year as a string."""
    by_year = predictions.withColumn(
        "select_partition_month", F.year("select_partition_month").cast("string")
    )
    keys = [
        "select_model_id",
        *TRIM_DETAILS,
        "select_regdate",
        "select_partition_month",
    ]
    return compute_mean_prices(by_year, keys, skip_nulls)


def adhoc_prices(predictions: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute mean prices per model name, new-car price, registration date and valuation date.

    Each mean covers all mileages and all trims that share the model name and new-car price.
    """
    return compute_mean_prices(predictions, QUOTE_KEY, skip_nulls)


def car_ledger(inventory: DataFrame, financials: DataFrame) -> DataFrame:
    """Join each car's project and status to its financials. Unmatched cars are dropped; duplicate ids fan out."""
    return inventory.join(financials, "car_id").select(CAR_LEDGER.columns)


def attach_ledger(prices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Join each car's prices to each of its ledger rows."""
    return prices.join(ledger, "car_id").select(CAR_VALUATION.columns)


def mark_to_model(valuation: DataFrame) -> DataFrame:
    """Overwrite the `deal_price` of unsold cars with their predicted auction price."""
    model_price = F.when(F.col("is_sold") == 0, F.col("pm_price") * YUAN_PER_PRICE_UNIT)
    return valuation.withColumn(
        "deal_price", model_price.otherwise(F.col("deal_price"))
    )


def build_valued_ledger(
    prices: DataFrame, inventory: DataFrame, financials: DataFrame
) -> DataFrame:
    """Join `compute_car_prices` output to the ledger and mark unsold cars to model."""
    ledger = car_ledger(inventory, financials)
    if not is_broadcastable(financials):
        # Spark's skew join handling can split a skewed car id in a two-table shuffle join, but not a three-table one.
        ledger = materialize(ledger)
    return mark_to_model(attach_ledger(prices, ledger))


def add_run_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add the run date as `add_date`, which identifies the snapshot."""
    return df.withColumn("add_date", F.lit(run_date))


def car_valuation(
    inventory: DataFrame,
    financials: DataFrame,
    config: DataFrame,
    model: PriceModel,
    run_date: date,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Compute listing and auction values for all sold, in-stock and forward cars, joined to the ledger."""
    requests = build_weighted_requests(inventory, config, run_date, corrections)
    prices = compute_car_prices(
        requests, predict(requests, model), corrections.skip_null_prices
    )
    return build_valued_ledger(prices, inventory, financials)


def compute_planned_prices(
    config: DataFrame,
    model: PriceModel,
    forecast: ForecastDates = DEFAULT_FORECAST,
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute mean prices for each planned trim in each year covered by the anchored horizon."""
    requests = expand_anchored_horizon(
        build_planned_requests(config, forecast.registered).distinct(), forecast.anchors
    )
    return compute_yearly_prices(
        predict(estimate_mileage(requests, PLANNED_MILEAGE_PER_YEAR), model), skip_nulls
    )


def compute_adhoc_prices(
    raw_requests: DataFrame, model: PriceModel, skip_nulls: bool = False
) -> DataFrame:
    """Price manually entered requests without imputation or mileage estimation."""
    return adhoc_prices(predict(parse_requests(raw_requests), model), skip_nulls)
