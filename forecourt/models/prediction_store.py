"""Persist predictions across runs so that expensive price models score only new or stale requests."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.scoring import (
    TRIM_DETAILS,
    PriceModel,
    RateCard,
    add_trim_details,
)
from forecourt.operators.joins import join_null_safe
from forecourt.operators.requests import REQUEST_COLUMNS
from forecourt.schemas import PRICE_RATES, TRIM_CATALOG, Table
from forecourt.sources.store import FolderStore
from forecourt.workspace import materialize, prepare_lookup_for_join

PREDICTIONS = Table(
    "predictions",
    "select_model_id bigint, select_regdate date, select_partition_month date, select_mile double,"
    " province string, fb double, pm double, scored_on date",
)
_SCORED_CATALOG = Table("scored_catalog", TRIM_CATALOG.ddl)
_SCORED_RATES = Table("scored_rates", PRICE_RATES.ddl)


@dataclass(frozen=True)
class PredictionStore:
    """Stores one row per distinct request and province. Requests are deduplicated across cars using null-safe equality.

    Predictions are committed atomically with the catalog and rates used to compute them. A failed run
    therefore leaves the store unchanged, and the next run detects all changes since the last commit.
    """

    store: FolderStore

    def read(self) -> DataFrame:
        """Read the stored predictions, each with the date of the run that last scored it."""
        return self.store.read_or_empty(PREDICTIONS)

    def update(
        self,
        requests: DataFrame,
        run_date: date,
        rate_card: RateCard,
        model: PriceModel | None = None,
    ) -> int:
        """Sync the store to exactly the distinct `requests` and return the number that needed scoring.

        A request is scored if it is new, or if its trim's catalog row or rates in `rate_card` have changed
        since the last run. Each is scored once by `model`, which defaults to the rate card.
        """
        snapshot = self.store.pinned()
        reference_tables = {
            _SCORED_CATALOG: rate_card.catalog,
            _SCORED_RATES: rate_card.rates,
        }
        stored = snapshot.read_or_empty(PREDICTIONS)
        catalog_diff, rates_diff = (
            _symmetric_difference(snapshot.read_or_empty(table), table.conform(df))
            for table, df in reference_tables.items()
        )
        rate_changed_trims = rate_card.catalog.join(rates_diff, "series", "left_semi")
        stale_trims = (
            catalog_diff.select("id_che300")
            .union(rate_changed_trims.select("id_che300"))
            .distinct()
            .toDF(REQUEST_COLUMNS[0])
        )

        status_df = materialize(
            requests.selectExpr(*REQUEST_COLUMNS, "false AS is_stored")
            .union(stored.selectExpr(*REQUEST_COLUMNS, "true"))
            .groupBy(REQUEST_COLUMNS)
            .agg(
                F.bool_or("is_stored").alias("is_stored"),
                F.bool_or(~F.col("is_stored")).alias("is_wanted"),
            )
            .join(
                prepare_lookup_for_join(
                    stale_trims.withColumn("is_outdated", F.lit(True))
                ),
                REQUEST_COLUMNS[0],
                "left",
            )
            .selectExpr(
                *REQUEST_COLUMNS,
                "is_wanted",
                "is_wanted AND is_stored AND is_outdated IS NULL AS is_kept"
            )
        )
        num_to_score, num_to_delete = status_df.selectExpr(
            "count_if(is_wanted AND NOT is_kept)", "count_if(NOT is_wanted)"
        ).first()
        if (
            num_to_score
            or num_to_delete
            or not (catalog_diff.isEmpty() and rates_diff.isEmpty())
        ):
            merged = join_null_safe(
                stored,
                status_df.filter("is_kept").select(REQUEST_COLUMNS),
                REQUEST_COLUMNS,
                "left_semi",
            )
            if num_to_score:
                scored = (model or rate_card)(
                    status_df.filter("is_wanted AND NOT is_kept").select(
                        REQUEST_COLUMNS
                    )
                )
                merged = merged.union(
                    PREDICTIONS.conform(scored.withColumn("scored_on", F.lit(run_date)))
                )
            self.store.release(
                PREDICTIONS.name, {PREDICTIONS: merged, **reference_tables}, run_date
            )
        return num_to_score

    def price_model(
        self, run_date: date, rate_card: RateCard, model: PriceModel | None = None
    ) -> PriceModel:
        """Build a price model that updates the store for its requests and then returns the stored predictions."""

        def score_requests(requests: DataFrame) -> DataFrame:
            requests = materialize(requests)
            self.update(requests, run_date, rate_card, model)
            scored = join_null_safe(
                add_trim_details(requests, rate_card.catalog),
                self.read(),
                REQUEST_COLUMNS,
            )
            return scored.select(
                *requests.columns, *TRIM_DETAILS, "province", "fb", "pm"
            )

        return score_requests


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows that appear in exactly one of the two DataFrames."""
    combined = old_df.distinct().union(new_df.distinct())
    return combined.groupBy(old_df.columns).count().filter("count = 1").drop("count")
