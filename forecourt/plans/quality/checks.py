"""Data quality checks for listings and cars that are dropped, duplicated or distorted before publishing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import audits, cleaning, repair
from forecourt.operators.requests import build_imputation_requests
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, read_fleet, read_rate_card
from forecourt.schemas import (
    FINANCIALS,
    INVENTORY,
    LISTINGS,
    LOADED_LISTINGS,
    PRICE_RATES,
    PROJECT_CONFIG,
    TRIM_CATALOG,
)
from forecourt.sources.store import read_table, read_tables
from forecourt.workspace import materialize_table


def listing_rejects(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine every rejected listing with the first rule it failed, and count the rejections per site."""
    flagged_df = cleaning.flag_rule_failures(
        read_table(spark, data_dir, LOADED_LISTINGS), run_date
    )
    materialize_table(
        flagged_df.dropna(subset="failed_rule").drop("fails"),
        "rejected_listings",
        output_dir,
    )
    return cleaning.count_rule_failures(flagged_df)


def listing_repair(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the clean listings after repairing trim and province, flagging newly valid ones as `recovered`."""
    return repair.repair_listings(
        *read_tables(spark, data_dir, LISTINGS, TRIM_CATALOG), run_date
    )


def listing_catalog_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings per site whose trim attributes do not match the catalog."""
    return audits.count_catalog_mismatches(
        *read_tables(spark, data_dir, LISTINGS, TRIM_CATALOG)
    )


def rate_card_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the market coverage of the appraiser's rate card and its drift from market prices, per series."""
    return audits.compute_rate_card_drift(
        read_clean(spark, data_dir, run_date), read_table(spark, data_dir, PRICE_RATES)
    )


def unmapped_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the purchase projects that still need a configuration before their cars can be valued."""
    return audits.unmapped_projects(*read_fleet(spark, data_dir))


def config_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate configuration keys, which cause join fan-out in the valuation."""
    return audits.find_duplicate_config_keys(*read_fleet(spark, data_dir))


def config_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely trim for each car type missing from its project's configuration."""
    return audits.config_suggestions(*read_fleet(spark, data_dir))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cars that are dropped or duplicated when joining the inventory to the financials."""
    return audits.ledger_reconciliation(
        *read_tables(spark, data_dir, INVENTORY, FINANCIALS)
    )


def unvalued_cars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every car without an auction value, along with the reason."""
    tables = read_tables(spark, data_dir, INVENTORY, FINANCIALS, PROJECT_CONFIG)
    return audits.find_unvalued_cars(*tables, read_rate_card(spark, data_dir), run_date)


def registration_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how well the data supports the date imputed for each trim's placeholder registrations."""
    return audits.audit_registration_imputation(
        build_imputation_requests(*read_fleet(spark, data_dir), RUN_DATE)
    )


def mileage_rule_check(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Check each project's odometer readings against the assumed 30,000 km per year."""
    return audits.mileage_rule_check(read_table(spark, data_dir, INVENTORY), run_date)
