"""Publish the market tables, individually or together."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import comparables as choosing
from forecourt.operators import supply
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, read_market
from forecourt.plans.refresh import (
    MarketJob,
    get_market_metrics,
    market_tables,
    reconcile_market,
    run_jobs,
    sum_by_key,
)
from forecourt.schemas import COMPARABLES, MARKET_TABLES, PROVINCE_SUPPLY, SERIES_COUNTS
from forecourt.sources.csv_files import load_csv, write_csv
from forecourt.sources.publishing import Destination, publish_table
from forecourt.sources.store import FolderStore, Store
from forecourt.workspace import run_concurrently, materialize, make_scratch_path


def clean_listings(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the valid, recent listings with their retention ratio, the input to all market metrics."""
    return read_clean(spark, data_dir, run_date)


def series_counts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
) -> DataFrame:
    """Publish the number of clean listings per series."""
    counts_df = supply.series_counts(read_clean(spark, data_dir, run_date))
    return publish_table(SERIES_COUNTS, counts_df, run_date, destination)


def comparables(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
    min_count: int = choosing.MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Publish the listings of watched trims, with similar cars added where a trim has too few."""
    comparables_df = choosing.comparables(
        *read_market(spark, data_dir, run_date), min_count
    )
    return publish_table(COMPARABLES, comparables_df, run_date, destination)


def province_supply(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
) -> DataFrame:
    """Publish the number of listings per watched series and province."""
    counts_df = supply.province_supply(*read_market(spark, data_dir, run_date))
    return publish_table(PROVINCE_SUPPLY, counts_df, run_date, destination)


def market_observation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
) -> DataFrame:
    """Publish all three market tables, and reconcile the stored output by series."""
    destination = destination or Destination.in_folder(spark)
    run_jobs([MarketJob(FolderStore(spark, data_dir))], destination, run_date)
    return reconcile_market(destination.primary)


def repaired_market_observation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    destination: Destination | None = None,
) -> DataFrame:
    """Publish the market tables from the repaired listings, and report the impact of the repair per series.

    Each gain is the published metric minus its baseline from the unrepaired listings, which is not published.
    A series spelling that the repair removes still has a row, with negative gains.
    """
    destination = destination or Destination.in_folder(spark)
    source = FolderStore(spark, data_dir)
    job = MarketJob(source, repair=True)
    repaired_df = job.listings(run_date)
    repair_counts_df = repaired_df.groupBy("series").agg(
        F.count_if("recovered").alias("recovered_rows"),
        F.count_if(F.col("matched_by") == "name").alias("linked_rows"),
    )
    tasks = [
        partial(market_tables, repaired_df, job.config),
        partial(MarketJob(source).tables, run_date),
    ]
    repaired_tables, baseline_tables, repair_counts_df = run_concurrently(
        spark, [*tasks, partial(materialize, repair_counts_df)]
    )
    destination.publish(repaired_tables, run_date)

    published_tables = {
        table: destination.primary.read(table) for table in MARKET_TABLES
    }
    metrics_df = sum_by_key(
        "series",
        **get_market_metrics(published_tables),
        supply_rows=(published_tables[PROVINCE_SUPPLY], F.lit(1)),
        **{
            f"old_{name}": metric
            for name, metric in get_market_metrics(baseline_tables).items()
        },
        **{
            name: (repair_counts_df, F.col(name))
            for name in repair_counts_df.columns[1:]
        },
    )
    return metrics_df.selectExpr(
        *metrics_df.columns[:5],
        "count_s - old_count_s AS count_gain",
        "comparable_rows - old_comparable_rows AS comparable_gain",
        "supply_total - old_supply_total AS supply_gain",
        *repair_counts_df.columns[1:],
    )


def comparables_csv_handoff(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    export_dir: str | None = None,
    target: Store | None = None,
) -> DataFrame:
    """Export the comparables as CSV, bulk-load the files into a table, and return that table."""
    export_path = (
        f"{export_dir or make_scratch_path(spark, 'export')}/{COMPARABLES.name}"
    )
    target = target or FolderStore(spark, make_scratch_path(spark, "loaded"))
    write_csv(
        choosing.comparables(*read_market(spark, data_dir, run_date)), export_path
    )
    load_csv(export_path, COMPARABLES, target)
    return target.read(COMPARABLES)
