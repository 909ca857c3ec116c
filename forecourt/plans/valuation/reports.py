"""Valuation reports that support buy, hold and sell decisions."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import exposure, portfolio, requests
from forecourt.operators.neighbours import estimate_knn_prices
from forecourt.operators.requests import DEFAULT_FORECAST, ForecastDates
from forecourt.operators.revaluation import FleetSnapshot, decompose_value_changes
from forecourt.operators.valuation import (
    build_weighted_requests,
    compute_planned_prices,
)
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, read_fleet, read_rate_card, value_cars
from forecourt.schemas import (
    ADHOC_REQUESTS,
    FINANCIALS,
    INVENTORY,
    PROJECT_CONFIG,
    TRIM_CATALOG,
)
from forecourt.sources.store import FolderStore, Store, read_table, read_tables


def project_profit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute realised profit on sold cars and unrealised profit on unsold cars per purchase project."""
    return portfolio.project_profit(value_cars(spark, data_dir, run_date), run_date)


def stock_holding_loss(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each unsold car's holding loss and the first date on which it would sell at a loss."""
    return portfolio.holding_loss(value_cars(spark, data_dir, run_date), run_date)


def valuation_backtest(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the error between predicted auction prices and actual sale prices, by month and grade."""
    return portfolio.backtest(value_cars(spark, data_dir, run_date))


def best_sale_province(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the top three provinces for auctioning each unsold car on the run date."""
    requests_df = build_weighted_requests(*read_fleet(spark, data_dir), run_date)
    return portfolio.find_best_provinces(
        requests_df, read_rate_card(spark, data_dir), run_date
    )


def _read_recorded_requests(
    spark: SparkSession, data_dir: str, run_date: date
) -> DataFrame:
    inventory_df, config_df = read_fleet(spark, data_dir)
    return requests.build_recorded_requests(
        inventory_df, requests.get_weighted_config(config_df), run_date
    )


def sale_versus_market(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each sale price with asking prices for the same trim over the preceding 30 days."""
    financials_df = read_table(spark, data_dir, FINANCIALS)
    listings_df = read_clean(spark, data_dir, run_date)
    return exposure.compare_sales_to_market(
        _read_recorded_requests(spark, data_dir, run_date), financials_df, listings_df
    )


def fleet_market_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare unsold inventory per series with competing supply and the dealer's sales rate."""
    catalog_df = read_table(spark, data_dir, TRIM_CATALOG)
    listings_df = read_clean(spark, data_dir, run_date)
    return exposure.compute_fleet_exposure(
        _read_recorded_requests(spark, data_dir, run_date),
        catalog_df,
        listings_df,
        run_date,
    )


def nearest_comparables_value(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Price each valid ad hoc request from the 20 most similar listings in its series, as a cross-check."""
    raw_requests_df, catalog_df = read_tables(
        spark, data_dir, ADHOC_REQUESTS, TRIM_CATALOG
    )
    valid_df = requests.parse_requests(raw_requests_df).dropna()
    return estimate_knn_prices(
        valid_df, catalog_df, read_clean(spark, data_dir, run_date)
    )


def valuation_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    previous_run_date: date | None = None,
    previous_store: Store | None = None,
) -> DataFrame:
    """Decompose each unsold car's change in value into age, registration repair and trim effects.

    `previous_run_date` defaults to three weeks before `run_date`. `previous_store` defaults to the
    `inventory_previous` and `project_config_previous` tables in `data_dir`.
    """
    tables = (INVENTORY, PROJECT_CONFIG)
    default_store = FolderStore(
        spark,
        data_dir,
        tables={table.name: f"{table.name}_previous" for table in tables},
    )
    baseline = FleetSnapshot(
        *map((previous_store or default_store).read, tables),
        previous_run_date or run_date - timedelta(weeks=3),
    )
    return decompose_value_changes(
        baseline,
        FleetSnapshot(*read_fleet(spark, data_dir), run_date),
        read_rate_card(spark, data_dir),
    )


def forecast_versus_market(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    forecast: ForecastDates = DEFAULT_FORECAST,
) -> DataFrame:
    """Compare each planned model's forecast with current listing prices for the same series and age."""
    model = read_rate_card(spark, data_dir)
    prices_df = compute_planned_prices(
        read_table(spark, data_dir, PROJECT_CONFIG), model, forecast
    )
    return exposure.compare_forecast_to_market(
        prices_df, model.catalog, read_clean(spark, data_dir, run_date), forecast
    )
