"""Schemas of the input and published tables.

Prices are in 10,000 yuan and mileages in 10,000 km, except that `cost` and `deal_price` are in
yuan and `kilometre` is in km. Timestamps are local time without a time zone. `id_che300` identifies a
trim, the level below brand and series. All columns are nullable and tables may contain duplicate rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import parse_iso_timestamp

YUAN_PER_PRICE_UNIT = 10_000
KM_PER_MILEAGE_UNIT = 10_000

# Maps each declared type to the source types that may be cast to it.
_COMPATIBLE_TYPES = {
    "int": {"boolean", "tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
    "string": {"char", "varchar"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp_ntz": {"date", "timestamp"},
}


class SchemaError(ValueError):
    """Raised when an input column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table's name and ordered schema. A `dated` table stores one snapshot per `add_date`."""

    name: str
    ddl: str
    dated: bool = False
    even_column: str | None = None
    """High-cardinality numeric column to partition by when the table's first ID column is unsuitable."""

    @property
    def types(self) -> dict[str, str]:
        return dict(field.split() for field in self.ddl.split(","))

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this table's schema."""
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.types.items()
        )
        return spark.range(0).selectExpr(*null_exprs).limit(0)

    def conform(self, df: DataFrame, text_dates: bool = False) -> DataFrame:
        """Select and cast this table's columns, ignoring case, or raise a `SchemaError` listing every mismatch.

        With `text_dates`, dates and timestamps may be ISO strings. Invalid dates, such as 0000-00-00, become null.
        """
        source_types = {
            name.lower(): dtype.partition("(")[0] for name, dtype in df.dtypes
        }
        errors = []
        for name, dtype in self.types.items():
            if name not in source_types:
                errors.append(f"{name} is missing")
            elif (
                text_dates
                and dtype in ("date", "timestamp_ntz")
                and source_types[name] in ("string", "char", "varchar")
            ):
                df = df.withColumn(name, parse_iso_timestamp(F.col(name)))
            elif source_types[name] != dtype and source_types[
                name
            ] not in _COMPATIBLE_TYPES.get(dtype, ()):
                errors.append(f"{name} is {source_types[name]}, not {dtype}")
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.types.items()
            )
        )


LISTINGS = Table(
    "listings",
    "car_platform string, id_che300 bigint, brand string, series string, model_year string,"
    " model_name string, model_price double, color string, auto string, location string,"
    " province string, regional string, regdate date, update_time timestamp_ntz, user_years double,"
    " mile double, quotes double",
    even_column="mile",
)
# Incremental jobs also need the time at which each listing was loaded into the warehouse.
LOADED_LISTINGS = Table("listings", f"{LISTINGS.ddl}, load_time timestamp_ntz")
TRIM_CATALOG = Table(
    "trim_catalog",
    "id_che300 bigint, brand string, series string, model_year string, model_name string,"
    " model_price double, auto string",
)
PROJECT_CONFIG = Table(
    "project_config",
    "type_name string, belong_project bigint, id_che300 bigint, is_future int",
)
INVENTORY = Table(
    "inventory",
    "car_id bigint, type_name string, belong_project bigint, project_name string, license_reg_date date,"
    " kilometre double, sell_time timestamp_ntz, is_sold int, operate_status int, detection_level string",
)
# Subset of inventory columns required by the ledger.
CAR_STATES = Table(
    "inventory",
    "car_id bigint, project_name string, is_sold int, operate_status int, detection_level string",
)
FINANCIALS = Table("financials", "car_id bigint, cost double, deal_price double")
ADHOC_REQUESTS = Table(
    "adhoc_requests",
    "select_model_id bigint, select_regdate string, select_mile string, select_partition_month string",
)
PRICE_RATES = Table(
    "price_rates",
    "series string, province string, base_ratio double, per_year double, per_mile double,"
    " auction_ratio double",
)

# Consumers load the published tables by position, so column order is part of the schema contract.
SERIES_COUNTS = Table("series_counts", "series string, count_s bigint")
COMPARABLES = Table(
    "comparables",
    "id_che300 bigint, car_platform string, brand string, series string, model_year string,"
    " model_name string, model_price double, color string, auto string, location string,"
    " province string, regional string, regdate date, update_time timestamp_ntz, user_years double,"
    " mile double, quotes double, quotes_p double",
)
PROVINCE_SUPPLY = Table(
    "province_supply", "brand string, series string, province string, count_n bigint"
)
CAR_VALUATION = Table(
    "car_valuation",
    "car_id bigint, select_model_id bigint, select_model_name string, select_model_price double,"
    " select_regdate date, select_partition_month date, select_mile double, fb_price double,"
    " pm_price double, project_name string, is_sold int, cost double, deal_price double,"
    " detection_level string, operate_status int",
)
PROVINCE_VALUATION = Table(
    "province_valuation",
    "select_model_id bigint, select_model_name string, select_model_price double, province string,"
    " fb_price double, pm_price double",
)
PLANNED_FORECAST = Table(
    "planned_forecast",
    "select_model_id bigint, select_model_name string, select_model_price double, select_regdate date,"
    " select_partition_month string, fb_price double, pm_price double, add_date date",
    dated=True,
)
ADHOC_VALUATION = Table(
    "adhoc_valuation",
    "select_model_name string, select_model_price double, select_regdate date,"
    " select_partition_month date, fb_price double, pm_price double, add_date date",
    dated=True,
)
CAR_LEDGER = Table(
    "car_ledger",
    "car_id bigint, project_name string, is_sold int, cost double, deal_price double,"
    " detection_level string, operate_status int",
)
MARKET_HISTORY = Table(
    "market_history",
    "series string, count_s bigint, comparable_rows bigint, supply_total bigint, add_date date",
    dated=True,
)

INPUT_TABLES = (
    LISTINGS,
    TRIM_CATALOG,
    PROJECT_CONFIG,
    INVENTORY,
    FINANCIALS,
    PRICE_RATES,
)
MARKET_TABLES = (SERIES_COUNTS, COMPARABLES, PROVINCE_SUPPLY)
VALUATION_TABLES = (
    CAR_VALUATION,
    PROVINCE_VALUATION,
    PLANNED_FORECAST,
    ADHOC_VALUATION,
)
PUBLISHED_TABLES = (*MARKET_TABLES, *VALUATION_TABLES)
# Tables in a release must be consistent with each other, so each target commits them atomically.
MARKET_RELEASE = "market"
RELEASES = {MARKET_RELEASE: MARKET_TABLES}
