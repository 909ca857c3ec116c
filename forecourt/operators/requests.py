"""Build valuation requests, each consisting of a trim, registration date, mileage and valuation date.

Despite its name, `select_partition_month` is the full valuation date.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import age_years, date_array, day_of
from forecourt.functions.numbers import round_half_up
from forecourt.functions.text import parse_date, parse_mileage
from forecourt.operators.copies import WEIGHT_COLUMN, collapse, row_count
from forecourt.schemas import KM_PER_MILEAGE_UNIT, PROJECT_CONFIG
from forecourt.workspace import (
    materialize,
    prepare_lookup_for_join,
    repartition_if_small,
)

REQUEST_COLUMNS = [
    "select_model_id",
    "select_regdate",
    "select_mile",
    "select_partition_month",
]
CONFIG_KEY = ["type_name", "belong_project"]

# Dealer codes: the `is_future` values in the configuration, and the `operate_status` of a car on sale.
STOCK, FORWARD, PLANNED = 0, 1, 2
ON_SALE_STATUS = 4
# Sentinel value the inventory system uses for an unknown registration date.
PLACEHOLDER_DATE = "1899-12-31"

# Valuation assumptions: forecast dates and annual mileage in units of 10,000 km.
STEP_DAYS = 31
HORIZON_STEPS = 5
PLANNED_REGISTRATION = date(2018, 7, 1)
PLANNED_ANCHORS = (date(2019, 7, 2), date(2020, 7, 2))
CAR_MILEAGE_PER_YEAR = 3
PLANNED_MILEAGE_PER_YEAR = 4


@dataclass(frozen=True)
class ForecastDates:
    """The assumed registration date and the valuation anchor dates for planned models."""

    registered: date = PLANNED_REGISTRATION
    anchors: Sequence[date] = PLANNED_ANCHORS

    def __post_init__(self):
        if any(type(day) is not date for day in (self.registered, *self.anchors)):
            raise TypeError(
                f"Forecast dates must be plain dates, in TOML without quotes: {self}"
            )


DEFAULT_FORECAST = ForecastDates()


def is_placeholder(column: str = "select_regdate") -> Column:
    """Check whether a date equals the placeholder date. Evaluates to false for null."""
    return F.col(column).eqNullSafe(F.lit(PLACEHOLDER_DATE).cast("date"))


def get_weighted_config(config: DataFrame) -> DataFrame:
    """Deduplicate the configuration into weighted rows, so duplicates do not cause join fan-out."""
    return prepare_lookup_for_join(collapse(config, *PROJECT_CONFIG.columns))


def assign_cohorts(inventory: DataFrame, config: DataFrame) -> DataFrame:
    """Join cars to the configuration and return the rows eligible for valuation, with their `cohort`.

    'sold' cars are always eligible. Among unsold cars, 'stock' cars must be on sale, while 'forward'
    purchases may have any status.
    """
    is_unsold = F.col("is_sold") == 0
    stage = F.col("is_future")
    cohort = (
        F.when(F.col("is_sold") == 1, "sold")
        .when(
            is_unsold & (stage == STOCK) & (F.col("operate_status") == ON_SALE_STATUS),
            "stock",
        )
        .when(is_unsold & (stage == FORWARD), "forward")
    )
    return (
        inventory.join(config, CONFIG_KEY)
        .withColumn("cohort", cohort)
        .dropna(subset="cohort")
    )


def cohorts_to_requests(cars: DataFrame) -> DataFrame:
    """Convert `assign_cohorts` output to requests, using the recorded odometer reading and sale date."""
    return cars.select(
        "car_id",
        "cohort",
        F.col("id_che300").alias("select_model_id"),
        F.col("license_reg_date").alias("select_regdate"),
        (F.col("kilometre") / KM_PER_MILEAGE_UNIT).alias("select_mile"),
        day_of("sell_time").alias("select_partition_month"),
        *([WEIGHT_COLUMN] if WEIGHT_COLUMN in cars.columns else []),
    )


def fill_valuation_date(requests: DataFrame, run_date: date) -> DataFrame:
    """Fill null valuation dates with the run date."""
    return requests.withColumn(
        "select_partition_month", F.coalesce("select_partition_month", F.lit(run_date))
    )


def horizon_dates(
    run_date: date, steps: int = HORIZON_STEPS, step_days: int = STEP_DAYS
) -> list[date]:
    """Return the valuation dates for unsold cars, starting with the run date."""
    return [run_date + timedelta(days=step * step_days) for step in range(steps)]


def expand_rolling_horizon(requests: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each unsold car's request into one row per date. Requests for sold cars are unchanged."""
    original_date = F.array("select_partition_month")
    valuation_dates = F.when(F.col("cohort") == "sold", original_date).otherwise(
        date_array(dates)
    )
    return requests.withColumn("select_partition_month", F.explode(valuation_dates))


def count_registration_dates(requests: DataFrame) -> DataFrame:
    """Count requests per trim and registration date, as `votes`."""
    return requests.groupBy("select_model_id", "select_regdate").agg(
        row_count(requests).alias("votes")
    )


def modal_date() -> Column:
    """Return an aggregate that selects the most frequent date from `count_registration_dates` output.

    Ties resolve to the latest date, with nulls ranked last.
    """
    return F.max(F.struct("votes", "select_regdate"))["select_regdate"].alias(
        "modal_date"
    )


def get_modal_registration(
    requests: DataFrame, known_dates_only: bool = False
) -> DataFrame:
    """Return each trim's modal registration date. Placeholders and nulls count unless `known_dates_only` is set."""
    eligible_requests = requests.dropna(subset="select_model_id")
    if known_dates_only:
        eligible_requests = eligible_requests.dropna(subset="select_regdate").filter(
            ~is_placeholder()
        )
    return (
        count_registration_dates(eligible_requests)
        .groupBy("select_model_id")
        .agg(modal_date())
    )


def impute_registration(
    requests: DataFrame, known_dates_only: bool = False
) -> DataFrame:
    """Replace placeholder registration dates with the trim's most frequent date. Null dates stay null."""
    modes = prepare_lookup_for_join(get_modal_registration(requests, known_dates_only))
    imputed_date = F.when(is_placeholder(), F.col("modal_date")).otherwise(
        F.col("select_regdate")
    )
    with_modes = requests.join(modes, "select_model_id", "left")
    return with_modes.withColumn("select_regdate", imputed_date).select(
        requests.columns
    )


def estimate_mileage(
    requests: DataFrame, annual_mileage: float, keep_odometer: bool = False
) -> DataFrame:
    """Estimate mileage from the car's age, rounding the age first. `keep_odometer` preserves positive readings."""
    mileage = (
        round_half_up(age_years("select_partition_month", "select_regdate"), 2)
        * annual_mileage
    )
    if keep_odometer:
        mileage = F.when(F.col("select_mile") > 0, F.col("select_mile")).otherwise(
            mileage
        )
    return requests.withColumn("select_mile", mileage)


def build_recorded_requests(
    inventory: DataFrame, config: DataFrame, run_date: date
) -> DataFrame:
    """Build one dated request per car and configuration row, without horizon expansion or imputation."""
    return fill_valuation_date(
        cohorts_to_requests(assign_cohorts(inventory, config)), run_date
    )


def build_imputation_requests(
    inventory: DataFrame, config: DataFrame, run_date: date
) -> DataFrame:
    """Build the weighted, pre-imputation requests used to compute modal registration dates."""
    return expand_rolling_horizon(
        build_recorded_requests(inventory, get_weighted_config(config), run_date),
        horizon_dates(run_date),
    )


def build_valuation_requests(
    inventory: DataFrame,
    config: DataFrame,
    run_date: date,
    known_dates_only: bool = False,
    keep_odometer: bool = False,
) -> DataFrame:
    """Build one request per sold car and five per unsold car, with registration date and mileage imputed.

    The modal registration date is computed after horizon expansion, so an unsold car counts five times.
    The join is materialized because both the mode calculation and the result read it.
    """
    recorded = materialize(
        build_recorded_requests(repartition_if_small(inventory), config, run_date)
    )
    imputed = impute_registration(
        expand_rolling_horizon(recorded, horizon_dates(run_date)), known_dates_only
    )
    return estimate_mileage(imputed, CAR_MILEAGE_PER_YEAR, keep_odometer)


def build_planned_requests(
    config: DataFrame, regdate: date = PLANNED_REGISTRATION
) -> DataFrame:
    """Build one request per planned-model configuration row, without a valuation date."""
    planned = config.filter(F.col("is_future") == PLANNED)
    return planned.select(
        F.col("id_che300").alias("select_model_id"),
        F.lit(regdate).alias("select_regdate"),
    )


def anchored_dates(
    anchors: Sequence[date], radius: int = 2, step_days: int = STEP_DAYS
) -> list[date]:
    """Return each anchor date and the dates up to `radius` steps before and after it."""
    return [
        anchor + timedelta(days=step * step_days)
        for anchor in anchors
        for step in range(-radius, radius + 1)
    ]


def expand_anchored_horizon(
    requests: DataFrame,
    anchors: Sequence[date] = PLANNED_ANCHORS,
    radius: int = 2,
    step_days: int = STEP_DAYS,
) -> DataFrame:
    """Explode each request into one row per date in `anchored_dates`."""
    dates = date_array(anchored_dates(anchors, radius, step_days))
    return requests.withColumn("select_partition_month", F.explode(dates))


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse the string columns of ad hoc requests. Unparseable values become null."""
    return raw_requests.select(
        "select_model_id",
        parse_date(F.col("select_regdate")).alias("select_regdate"),
        parse_mileage(F.col("select_mile")).alias("select_mile"),
        parse_date(F.col("select_partition_month")).alias("select_partition_month"),
    )


def validate_requests(raw_requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse requests and add a `problem` column naming the first invalid field: trim, regdate, mile or date."""
    requests = parse_requests(raw_requests)
    required_columns = {
        "trim": "id_che300",
        "regdate": "select_regdate",
        "mile": "select_mile",
        "date": "select_partition_month",
    }
    problem = F.coalesce(
        *(F.when(F.isnull(column), name) for name, column in required_columns.items())
    )
    joined = requests.join(
        catalog.select("id_che300"),
        F.col("select_model_id") == F.col("id_che300"),
        "left",
    )
    return joined.select(*REQUEST_COLUMNS, problem.alias("problem"))
