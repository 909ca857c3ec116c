"""The market job's intermediate results, for tracing why a listing is or is not a comparable."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning, comparables
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_market
from forecourt.schemas import LISTINGS, PROJECT_CONFIG
from forecourt.sources.store import read_table


def retention_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw listing with the ratio of its asking price to the new-car price."""
    return cleaning.add_retention_ratio(read_table(spark, data_dir, LISTINGS))


def filter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings with a plausible retention ratio."""
    return cleaning.filter_by_rule(
        read_table(spark, data_dir, LISTINGS), "retention", RUN_DATE
    )


def filter_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings of cars that are neither new nor too old."""
    return cleaning.filter_by_rule(
        read_table(spark, data_dir, LISTINGS), "age", RUN_DATE
    )


def filter_mileage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings with plausible mileage."""
    return cleaning.filter_by_rule(
        read_table(spark, data_dir, LISTINGS), "mileage", RUN_DATE
    )


def filter_recent(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw listings whose update month is within the recency window."""
    return cleaning.filter_by_rule(
        read_table(spark, data_dir, LISTINGS), "recency", run_date
    )


def filter_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw listings of cars that were not registered implausibly long before their model year."""
    return cleaning.filter_by_rule(
        read_table(spark, data_dir, LISTINGS), "registration", RUN_DATE
    )


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trims on the dealer's watchlist."""
    return comparables.get_watchlist(read_table(spark, data_dir, PROJECT_CONFIG))


def exact_comparables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the clean listings of watched trims."""
    return comparables.get_exact_comparables(*read_market(spark, data_dir, run_date))


def trim_support(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count exact comparables per model name, series and gearbox; the count determines whether to widen."""
    return comparables.count_exact_comparables(*read_market(spark, data_dir, run_date))


def fallback_comparables(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the fallback rows that widening adds to the exact comparables."""
    clean_df, config_df = read_market(spark, data_dir, run_date)
    return comparables.get_fallback_comparables(
        clean_df, comparables.count_exact_comparables(clean_df, config_df)
    )


def watched_series_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the clean listings counted in the published province supply table."""
    clean_df, config_df = read_market(spark, data_dir, run_date)
    return comparables.filter_watched_series(
        clean_df, comparables.count_exact_comparables(clean_df, config_df)
    )
