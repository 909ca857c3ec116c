"""Additional views of the comparables: coverage, prices, changes between runs, and stricter selections."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.operators import asking_prices, cleaning, comparables, evidence
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_market
from forecourt.schemas import LISTINGS, LOADED_LISTINGS, PROJECT_CONFIG, TRIM_CATALOG
from forecourt.sources.store import read_table, read_tables
from forecourt.workspace import materialize_table


def series_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a raw extract for analysts: all listings of every series that has a watched trim."""
    tables = read_tables(spark, data_dir, LISTINGS, PROJECT_CONFIG, TRIM_CATALOG)
    return comparables.filter_catalog_series(*tables).drop("model_year", "update_time")


def comparables_deduplicated(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the deduplicated comparables, each with the reason it was selected."""
    return comparables.get_distinct_comparables(*read_market(spark, data_dir, run_date))


def comparables_by_age_band(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each series' depreciation curve from its comparables, in nine-month age bands."""
    return asking_prices.compute_depreciation_curve(
        comparables.get_weighted_comparables(*read_market(spark, data_dir, run_date))
    )


def comparable_price_bands(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the sample size and exact price quartiles of each watched model."""
    return comparables.compute_price_bands(*read_market(spark, data_dir, run_date))


def comparable_sample(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted random sample per watched trim, so that popular trims do not dominate."""
    return evidence.sample_per_trim(*read_market(spark, data_dir, run_date), seed)


def watchlist_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count the listings per watched trim, including trims with no listings."""
    listings_df, config_df, catalog_df = read_tables(
        spark, data_dir, LISTINGS, PROJECT_CONFIG, TRIM_CATALOG
    )
    return evidence.compute_watchlist_coverage(
        cleaning.flag_rule_failures(listings_df, run_date), config_df, catalog_df
    )


def widening_bias(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the price bias of fallback comparables relative to exact ones for models with few listings."""
    return evidence.compute_widening_bias(*read_market(spark, data_dir, run_date))


def stepwise_widening(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find how far each watched trim's model year range must be widened to reach the minimum sample size."""
    catalog_df = read_table(spark, data_dir, TRIM_CATALOG)
    return evidence.stepwise_widening(
        *read_market(spark, data_dir, run_date), catalog_df
    )


def comparables_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    baseline_date: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the row-level diff of the comparables against a baseline run, and count the changes per series.

    The baseline run (default: three weeks earlier) includes only the listings loaded before its date.
    """
    baseline_date = baseline_date or run_date - timedelta(weeks=3)
    listings_df, config_df = read_tables(
        spark, data_dir, LOADED_LISTINGS, PROJECT_CONFIG
    )
    in_baseline_run = cleaning.is_clean(baseline_date) & (
        F.col("load_time") < timestamp_ntz_literal(baseline_date)
    )
    in_current_run = cleaning.is_clean(run_date)
    weighted_df = comparables.add_weights_per_run(
        cleaning.add_retention_ratio(listings_df),
        config_df,
        old=in_baseline_run,
        new=in_current_run,
    )
    changes_df = materialize_table(
        evidence.changed_comparables(weighted_df), "changed_comparables", output_dir
    )
    return evidence.summarise_changes(weighted_df, changes_df)
