"""Requests, predictions and published valuation tables. `model` defaults to the rate card in `data_dir`."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.models.scoring import (
    SCENARIO_SCHEMA,
    TRIM_DETAILS,
    PriceModel,
    PricingFunction,
    depreciation_scenarios,
    score_batches,
)
from forecourt.operators import requests, valuation
from forecourt.operators.requests import (
    PLANNED_ANCHORS,
    DEFAULT_FORECAST,
    ForecastDates,
)
from forecourt.operators.valuation import ALL_CORRECTIONS, NO_CORRECTIONS, Corrections
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_fleet, read_rate_card, value_cars
from forecourt.sources.publishing import Destination, publish_table
from forecourt.sources.request_files import read_requests
from forecourt.sources.store import FolderStore, Store, read_table
from forecourt.workspace import make_scratch_path

PREDICTION_COLUMNS = [
    "car_id",
    "cohort",
    "select_model_id",
    *TRIM_DETAILS,
    "select_regdate",
    "select_partition_month",
    "select_mile",
    "province",
    "fb",
    "pm",
]
# (weeks_back, anchors) pairs: three weekly runs, then reruns that clear the second and limit the third to its last year.
FORECAST_RUNS = (
    (2, PLANNED_ANCHORS),
    (1, PLANNED_ANCHORS),
    (0, PLANNED_ANCHORS),
    (1, ()),
    (0, PLANNED_ANCHORS[-1:]),
)


def valuation_requests(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build dated, repaired requests for the dealer's sold, in-stock and forward-purchased cars."""
    return requests.build_valuation_requests(*read_fleet(spark, data_dir), run_date)


def score_requests(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model: PriceModel | None = None,
) -> DataFrame:
    """Predict listing and auction prices for each request in every province the model supports."""
    model = model or read_rate_card(spark, data_dir)
    return model(valuation_requests(spark, data_dir, run_date)).select(
        PREDICTION_COLUMNS
    )


def score_with_function(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    pricing_fn: PricingFunction = depreciation_scenarios,
    schema: str = SCENARIO_SCHEMA,
) -> DataFrame:
    """Join requests to their trim's `model_price` and score them with a Python function that returns `schema`."""
    prices_df = read_table(spark, data_dir, schemas.TRIM_CATALOG).selectExpr(
        "id_che300 AS select_model_id", "model_price"
    )
    enriched_df = valuation_requests(spark, data_dir, run_date).join(
        prices_df, "select_model_id", "left"
    )
    return score_batches(enriched_df, pricing_fn, schema)


def car_valuation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
    model: PriceModel | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Publish each car's listing and auction values with its ledger data. Unsold cars are marked to model."""
    valuation_df = value_cars(spark, data_dir, run_date, model, corrections)
    return publish_table(schemas.CAR_VALUATION, valuation_df, run_date, destination)


def car_valuation_corrected(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the car valuation with all corrections enabled, without publishing it."""
    return value_cars(spark, data_dir, run_date, corrections=ALL_CORRECTIONS)


def province_valuation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
    model: PriceModel | None = None,
) -> DataFrame:
    """Publish the mean value of the dealer's cars per trim and province."""
    model = model or read_rate_card(spark, data_dir)
    predictions_df = valuation.predict(
        valuation.build_weighted_requests(*read_fleet(spark, data_dir), run_date), model
    )
    return publish_table(
        schemas.PROVINCE_VALUATION,
        valuation.compute_province_prices(predictions_df),
        run_date,
        destination,
    )


def planned_forecast(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
    model: PriceModel | None = None,
    forecast: ForecastDates = DEFAULT_FORECAST,
) -> DataFrame:
    """Publish the yearly values of planned models as the run date's snapshot, and return the history."""
    config_df = read_table(spark, data_dir, schemas.PROJECT_CONFIG)
    prices_df = valuation.compute_planned_prices(
        config_df, model or read_rate_card(spark, data_dir), forecast
    )
    return publish_table(
        schemas.PLANNED_FORECAST,
        valuation.add_run_date(prices_df, run_date),
        run_date,
        destination,
    )


def forecast_snapshot_reruns(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    runs: Sequence[tuple[int, Sequence[date]]] = FORECAST_RUNS,
    history_store: Store | None = None,
) -> DataFrame:
    """Backfill or revise the forecast history. Each run overwrites only its own snapshot, even if it has no rows."""
    history_store = history_store or FolderStore(
        spark, make_scratch_path(spark, "history")
    )
    config_df = read_table(spark, data_dir, schemas.PROJECT_CONFIG)
    model = read_rate_card(spark, data_dir)
    for weeks_back, anchors in runs:
        snapshot_date = run_date - timedelta(weeks=weeks_back)
        prices_df = valuation.compute_planned_prices(
            config_df, model, ForecastDates(anchors=anchors)
        )
        history_store.replace_snapshot(
            schemas.PLANNED_FORECAST,
            valuation.add_run_date(prices_df, snapshot_date),
            snapshot_date,
        )
    return history_store.read(schemas.PLANNED_FORECAST)


def check_request_file(
    spark: SparkSession, data_dir: str, requests_csv: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Parse a manually maintained request CSV into typed rows, each with its validation error, if any."""
    catalog_df = read_table(spark, data_dir, schemas.TRIM_CATALOG)
    return requests.validate_requests(
        read_requests(spark, requests_csv, encoding), catalog_df
    )


def value_request_file(
    spark: SparkSession,
    data_dir: str,
    requests_csv: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
    model: PriceModel | None = None,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Publish prices for a CSV file of ad hoc requests as the run date's snapshot, and return the history."""
    model = model or read_rate_card(spark, data_dir)
    prices_df = valuation.compute_adhoc_prices(
        read_requests(spark, requests_csv, encoding), model
    )
    return publish_table(
        schemas.ADHOC_VALUATION,
        valuation.add_run_date(prices_df, run_date),
        run_date,
        destination,
    )
