"""Derived inputs shared by most queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.models.scoring import PriceModel, RateCard
from forecourt.operators.cleaning import clean_listings
from forecourt.operators.valuation import NO_CORRECTIONS, Corrections, car_valuation
from forecourt.schemas import (
    FINANCIALS,
    INVENTORY,
    LISTINGS,
    PRICE_RATES,
    PROJECT_CONFIG,
    TRIM_CATALOG,
)
from forecourt.sources.store import read_table, read_tables


def read_clean(spark: SparkSession, data_dir: str, run_date: date) -> DataFrame:
    """Read the listings that pass the validity and recency checks as of the run date."""
    return clean_listings(read_table(spark, data_dir, LISTINGS), run_date)


def read_market(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned listings and the configuration that defines the watched trims."""
    return read_clean(spark, data_dir, run_date), read_table(
        spark, data_dir, PROJECT_CONFIG
    )


def read_fleet(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the inventory and the configuration that maps its cars to trims."""
    return read_tables(spark, data_dir, INVENTORY, PROJECT_CONFIG)


def read_rate_card(spark: SparkSession, data_dir: str) -> RateCard:
    """Load the rate card used as the default price model."""
    return RateCard(*read_tables(spark, data_dir, TRIM_CATALOG, PRICE_RATES))


def value_cars(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    model: PriceModel | None = None,
    corrections: Corrections = NO_CORRECTIONS,
) -> DataFrame:
    """Compute the car valuation without publishing it."""
    tables = read_tables(spark, data_dir, INVENTORY, FINANCIALS, PROJECT_CONFIG)
    return car_valuation(
        *tables, model or read_rate_card(spark, data_dir), run_date, corrections
    )
