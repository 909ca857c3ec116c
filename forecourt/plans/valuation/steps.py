"""Intermediate results of the valuation job, for tracing how a car's price was derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import requests, valuation
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_fleet, read_rate_card
from forecourt.schemas import ADHOC_REQUESTS, CAR_STATES, FINANCIALS, PROJECT_CONFIG
from forecourt.sources.store import read_table, read_tables


def car_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each car's project and status to its cost and deal price."""
    return valuation.car_ledger(*read_tables(spark, data_dir, CAR_STATES, FINANCIALS))


def project_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every car eligible for valuation, mapped to its trim, with its recorded dates and mileage."""
    return requests.cohorts_to_requests(
        requests.assign_cohorts(*read_fleet(spark, data_dir))
    )


def sold_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sold cars, which are valued once, as of their sale date."""
    return project_requests(spark, data_dir).filter("cohort = 'sold'")


def stock_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsold stock cars that are for sale."""
    return project_requests(spark, data_dir).filter("cohort = 'stock'")


def forward_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unsold cars from forward purchases."""
    return project_requests(spark, data_dir).filter("cohort = 'forward'")


def fill_valuation_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the recorded requests, filling missing sale dates with the run date."""
    return requests.build_recorded_requests(*read_fleet(spark, data_dir), run_date)


def rolling_horizon(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return requests for sold cars, plus requests for unsold cars expanded to the five horizon dates."""
    return requests.expand_rolling_horizon(
        fill_valuation_date(spark, data_dir, run_date), requests.horizon_dates(run_date)
    )


def registration_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each registration date per trim."""
    return requests.count_registration_dates(
        requests.build_imputation_requests(*read_fleet(spark, data_dir), RUN_DATE)
    )


def modal_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trim's modal registration date, used to impute placeholder dates."""
    return requests.get_modal_registration(
        requests.build_imputation_requests(*read_fleet(spark, data_dir), RUN_DATE)
    )


def impute_registration(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return requests with imputed registration dates, before recorded mileage is replaced with an estimate."""
    return requests.impute_registration(rolling_horizon(spark, data_dir, run_date))


def planned_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one undated request for each config row of a planned model."""
    return requests.build_planned_requests(read_table(spark, data_dir, PROJECT_CONFIG))


def anchored_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the planned requests to the five dates around each forecast anchor."""
    return requests.expand_anchored_horizon(planned_requests(spark, data_dir))


def estimate_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate mileage from vehicle age for each dated planned request."""
    return requests.estimate_mileage(
        anchored_horizon(spark, data_dir), requests.PLANNED_MILEAGE_PER_YEAR
    )


def car_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute mean prices for every requested car, including cars missing from the ledger."""
    requests_df = valuation.build_weighted_requests(
        *read_fleet(spark, data_dir), run_date
    )
    return valuation.compute_car_prices(
        requests_df, valuation.predict(requests_df, read_rate_card(spark, data_dir))
    )


def attach_ledger(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Join car prices to the ledger. Unsold cars still have their recorded deal prices at this step."""
    return valuation.attach_ledger(
        car_prices(spark, data_dir, run_date), car_ledger(spark, data_dir)
    )


def yearly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly prices for planned models, without adding the run date or publishing."""
    return valuation.compute_planned_prices(
        read_table(spark, data_dir, PROJECT_CONFIG), read_rate_card(spark, data_dir)
    )


def adhoc_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices for the ad hoc requests table, without adding the run date or publishing."""
    return valuation.compute_adhoc_prices(
        read_table(spark, data_dir, ADHOC_REQUESTS), read_rate_card(spark, data_dir)
    )
