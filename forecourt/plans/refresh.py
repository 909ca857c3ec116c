"""Weekly refresh that publishes three market tables and four valuation tables to every target."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.functions.dates import month_of
from forecourt.models.prediction_store import PredictionStore
from forecourt.models.scoring import PriceModel, RateCard
from forecourt.operators import supply, valuation
from forecourt.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_listings
from forecourt.operators.comparables import (
    GROUP_KEY,
    MIN_SAMPLE_SIZE,
    comparables,
    count_exact_comparables,
)
from forecourt.operators.copies import collapse
from forecourt.operators.divergence import find_mismatched_rows
from forecourt.operators.repair import repair_listings
from forecourt.operators.requests import DEFAULT_FORECAST, ForecastDates
from forecourt.operators.valuation import NO_CORRECTIONS, Corrections
from forecourt.schemas import Table
from forecourt.sources.publishing import Destination
from forecourt.sources.request_files import read_requests
from forecourt.sources.store import SNAPSHOT_COLUMN, Store
from forecourt.workspace import run_concurrently, materialize

# Column summed to compute each published table's control total.
CONTROL_COLUMNS = {
    schemas.SERIES_COUNTS: "count_s",
    schemas.COMPARABLES: "quotes",
    schemas.PROVINCE_SUPPLY: "count_n",
    schemas.CAR_VALUATION: "pm_price",
    schemas.PROVINCE_VALUATION: "pm_price",
    schemas.PLANNED_FORECAST: "pm_price",
    schemas.ADHOC_VALUATION: "pm_price",
}
# Date column used to group a table's control totals by month.
_PERIOD_COLUMNS = {
    schemas.COMPARABLES: "update_time",
    schemas.CAR_VALUATION: "select_partition_month",
    schemas.PLANNED_FORECAST: SNAPSHOT_COLUMN,
    schemas.ADHOC_VALUATION: SNAPSHOT_COLUMN,
}


def market_tables(
    clean: DataFrame, config: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> dict[Table, DataFrame]:
    """Build the three market tables in two passes over the listings: one for counts, one for comparables."""
    counts_df = materialize(
        collapse(clean, "id_che300", "brand", "province", *GROUP_KEY)
    )
    return {
        schemas.SERIES_COUNTS: supply.series_counts(counts_df),
        schemas.COMPARABLES: comparables(
            clean, config, min_count, count_exact_comparables(counts_df, config)
        ),
        schemas.PROVINCE_SUPPLY: supply.province_supply(counts_df, config),
    }


class MarketJob:
    """Builds the market tables. Listings that are stale as of the run date are filtered out at the source.

    With `repair`, all listings, including stale ones, are first repaired using the catalog and other listings.
    """

    def __init__(
        self,
        source: Store,
        rules: CleaningRules = DEFAULT_RULES,
        min_count: int = MIN_SAMPLE_SIZE,
        repair: bool = False,
    ):
        self.source = source
        self.config = source.read(schemas.PROJECT_CONFIG)
        self.rules = rules
        self.min_count = min_count
        self.repair = repair

    def listings(self, run_date: date) -> DataFrame:
        """Return the cleaned listings used to build the market tables."""
        if self.repair:
            raw_df, catalog_df = map(
                self.source.read, (schemas.LISTINGS, schemas.TRIM_CATALOG)
            )
            return repair_listings(raw_df, catalog_df, run_date, self.rules)
        recent_df = self.source.read(
            schemas.LISTINGS, update_time=self.rules.first_recent_day(run_date)
        )
        return clean_listings(recent_df, run_date, self.rules)

    def tables(self, run_date: date) -> dict[Table, DataFrame]:
        """Build the three market tables."""
        return market_tables(self.listings(run_date), self.config, self.min_count)


class ValuationJob:
    """Builds the valuation tables using a price model, which defaults to the source's rate card.

    Input tables are validated on construction. With a `prediction_store`, only new or stale fleet requests are
    scored. Catalog and rate card changes are detected, but a different model requires a separate store.
    """

    def __init__(
        self,
        source: Store,
        requests_csv: str,
        model: PriceModel | None = None,
        corrections: Corrections = NO_CORRECTIONS,
        encoding: str = "UTF-8",
        forecast: ForecastDates = DEFAULT_FORECAST,
        prediction_store: PredictionStore | None = None,
    ):
        self.inventory = source.read(schemas.INVENTORY)
        self.financials = source.read(schemas.FINANCIALS)
        self.config = source.read(schemas.PROJECT_CONFIG)
        self.model = model or RateCard(
            source.read(schemas.TRIM_CATALOG), source.read(schemas.PRICE_RATES)
        )
        self.read_one_off = partial(read_requests, source.spark, requests_csv, encoding)
        self.corrections = corrections
        self.forecast = forecast
        self.source = source
        self.kept = prediction_store

    def tables(self, run_date: date) -> dict[Table, DataFrame]:
        """Build the four valuation tables. The car and province tables average the same predictions."""
        skip_nulls = self.corrections.skip_null_prices
        steps = [partial(self._fleet_prices, run_date), self.read_one_off]
        (car_prices_df, province_prices_df), raw_requests_df = run_concurrently(
            self.config.sparkSession, steps
        )
        planned_df = valuation.compute_planned_prices(
            self.config, self.model, self.forecast, skip_nulls
        )
        adhoc_df = valuation.compute_adhoc_prices(
            raw_requests_df, self.model, skip_nulls
        )
        return {
            schemas.CAR_VALUATION: valuation.build_valued_ledger(
                car_prices_df, self.inventory, self.financials
            ),
            schemas.PROVINCE_VALUATION: province_prices_df,
            schemas.PLANNED_FORECAST: valuation.add_run_date(planned_df, run_date),
            schemas.ADHOC_VALUATION: valuation.add_run_date(adhoc_df, run_date),
        }

    def _fleet_prices(self, run_date: date) -> tuple[DataFrame, DataFrame]:
        requests_df = valuation.build_weighted_requests(
            self.inventory, self.config, run_date, self.corrections
        )
        predictions_df = valuation.predict(requests_df, self._fleet_model(run_date))
        return valuation.compute_car_and_province_prices(
            requests_df, predictions_df, self.corrections.skip_null_prices
        )

    def _fleet_model(self, run_date: date) -> PriceModel:
        if not self.kept:
            return self.model
        if isinstance(self.model, RateCard):
            return self.kept.price_model(run_date, self.model)
        empty_rate_card = RateCard(
            self.source.read(schemas.TRIM_CATALOG),
            schemas.PRICE_RATES.empty(self.source.spark),
        )
        return self.kept.price_model(run_date, empty_rate_card, self.model)


def run_jobs(
    jobs: Sequence[MarketJob | ValuationJob], destination: Destination, run_date: date
) -> None:
    """Validate all inputs and compute every job's tables, then publish them in job order."""
    results = run_concurrently(
        destination.primary.spark, [partial(job.tables, run_date) for job in jobs]
    )
    destination.publish_in_phases(results, run_date)


def refresh_week(
    run_date: date,
    source: Store,
    requests_csv: str,
    destination: Destination,
    model: PriceModel | None = None,
    forecast: ForecastDates = DEFAULT_FORECAST,
) -> None:
    """Publish all seven tables, starting with the market tables.

    Reruns are always safe. A run interrupted during publishing resumes from its stored results
    without reading the sources. A completed run is recomputed.
    """
    if not destination.resume(run_date, schemas.PUBLISHED_TABLES):
        jobs = [
            MarketJob(source),
            ValuationJob(source, requests_csv, model, forecast=forecast),
        ]
        run_jobs(jobs, destination, run_date)


def refresh_ledger(source: Store, target: Store) -> None:
    """Overwrite the target's ledger table with the source's cars joined to their financials."""
    ledger_df = valuation.car_ledger(
        source.read(schemas.CAR_STATES), source.read(schemas.FINANCIALS)
    )
    target.replace(schemas.CAR_LEDGER, ledger_df)


def compute_control_totals(
    destination: Destination, run_dates: Sequence[date]
) -> DataFrame:
    """Compute row counts and control totals per target and table, and per run date for snapshot tables."""
    published_dfs, zero_rows = [], []
    for name, target in destination.targets.items():
        for table, column in CONTROL_COLUMNS.items():
            snapshot_date = F.col("add_date") if table.dated else F.lit(None)
            published_dfs.append(
                target.read(table).select(
                    F.lit(name), F.lit(table.name), snapshot_date, F.lit(1), column
                )
            )
            zero_rows += [
                (name, table.name, run_date, 0, 0.0)
                for run_date in (run_dates if table.dated else [None])
            ]
    keys = ["target", "table_name", "add_date"]
    sum_cols = ["row_count", "total"]
    zeros_df = destination.primary.spark.createDataFrame(
        pa.table(list(zip(*zero_rows)), names=keys + sum_cols)
    )
    return (
        reduce(DataFrame.union, published_dfs, zeros_df)
        .groupBy(keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def compute_monthly_totals(destination: Destination) -> DataFrame:
    """Compute row counts and control totals by target, physical table name and, where applicable, month."""
    published_dfs = (
        target.read(table).select(
            F.lit(name).alias("target"),
            F.lit(target.name_of(table)).alias("table_name"),
            (
                month_of(_PERIOD_COLUMNS[table])
                if table in _PERIOD_COLUMNS
                else F.lit(None)
            ).alias("period"),
            F.col(column).cast("double").alias("amount"),
        )
        for name, target in destination.targets.items()
        for table, column in CONTROL_COLUMNS.items()
    )
    by_period = reduce(DataFrame.union, published_dfs).groupBy(
        "target", "table_name", "period"
    )
    return by_period.agg(
        F.count("*").alias("row_count"), F.zeroifnull(F.sum("amount")).alias("total")
    )


def compare_targets(primary: Store, replica: Store, table: Table) -> DataFrame:
    """Return rows of a published table whose occurrence counts differ between two targets, modifying neither."""
    return find_mismatched_rows(
        primary.read(table),
        replica.read(table),
        [SNAPSHOT_COLUMN] if table.dated else [],
    )


def read_published_prices(target: Store) -> DataFrame:
    """Union the prices from the four valuation tables, filling missing columns with null."""
    valuation_dfs = (
        target.read(table)
        .withColumn("table_name", F.lit(table.name))
        .withColumns(_valuation_date_as_text(table))
        for table in schemas.VALUATION_TABLES
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), valuation_dfs
    ).select(
        "table_name",
        "car_id",
        "select_model_id",
        "select_model_name",
        "select_regdate",
        "select_partition_month",
        "province",
        "fb_price",
        "pm_price",
    )


def _valuation_date_as_text(table: Table) -> dict[str, Column]:
    return {
        name: F.col(name).cast("string")
        for name in table.columns
        if name == "select_partition_month"
    }


def reconcile_market(target: Store) -> DataFrame:
    """Return per-series totals from each of the three published market tables."""
    return sum_by_key(
        "series",
        **get_market_metrics(
            {table: target.read(table) for table in schemas.MARKET_TABLES}
        )
    )


def get_market_metrics(
    tables: Mapping[Table, DataFrame],
) -> dict[str, tuple[DataFrame, Column]]:
    """Return the metric to aggregate with `sum_by_key` for each market table."""
    return {
        "count_s": (tables[schemas.SERIES_COUNTS], F.col("count_s")),
        "comparable_rows": (tables[schemas.COMPARABLES], F.lit(1)),
        "supply_total": (tables[schemas.PROVINCE_SUPPLY], F.col("count_n")),
    }


def reconcile_valuation(target: Store) -> DataFrame:
    """Count rows per model name in each of the four published valuation tables."""
    return sum_by_key(
        "select_model_name",
        car_rows=(target.read(schemas.CAR_VALUATION), F.lit(1)),
        province_rows=(target.read(schemas.PROVINCE_VALUATION), F.lit(1)),
        planned_rows=(target.read(schemas.PLANNED_FORECAST), F.lit(1)),
        adhoc_rows=(target.read(schemas.ADHOC_VALUATION), F.lit(1)),
    )


def sum_by_key(key: str, **metrics: tuple[DataFrame, Column]) -> DataFrame:
    """Sum one metric from each DataFrame by `key`, using 0 where a DataFrame has no rows for the key."""
    metric_dfs = (
        df.select(
            key,
            *(
                (expr if column == name else F.lit(0)).alias(column)
                for column in metrics
            )
        )
        for name, (df, expr) in metrics.items()
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy(key)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
