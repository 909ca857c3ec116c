"""Builders for small test DataFrames. Each row starts from defaults, so tests specify only the overrides."""

from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt import schemas
from forecourt.operators.cleaning import clean_listings

RUN_DATE = date(2018, 9, 18)
PLACEHOLDER_DATE = date(1899, 12, 31)

_DEFAULT_TRIM = {
    "id_che300": 1,
    "brand": "Make",
    "series": "Line",
    "model_year": "2015",
    "model_name": "2015 Line",
    "model_price": 100.0,
    "auto": "AT",
}
_DEFAULT_ROWS = {
    "trim_catalog": _DEFAULT_TRIM,
    "listings": {
        **_DEFAULT_TRIM,
        "car_platform": "a",
        "color": "white",
        "location": "City",
        "province": "North",
        "regional": "Region",
        "regdate": date(2015, 6, 1),
        "update_time": datetime(2018, 6, 1),
        "user_years": 3.0,
        "mile": 5.0,
        "quotes": 50.0,
        "load_time": datetime(2018, 6, 2),
    },
    "project_config": {
        "type_name": "T",
        "belong_project": 1,
        "id_che300": 1,
        "is_future": 0,
    },
    "inventory": {
        "car_id": 1,
        "type_name": "T",
        "belong_project": 1,
        "project_name": "P",
        "license_reg_date": date(2016, 3, 1),
        "kilometre": 20_000.0,
        "sell_time": None,
        "is_sold": 1,
        "operate_status": 4,
        "detection_level": "A",
    },
    "financials": {"car_id": 1, "cost": 80_000.0, "deal_price": 83_000.0},
    "price_rates": {
        "series": "Line",
        "province": "North",
        "base_ratio": 0.8,
        "per_year": 0.05,
        "per_mile": 0.01,
        "auction_ratio": 0.9,
    },
}


def make_df(ddl: str, rows: Iterable[tuple | dict]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _make_df_with_defaults(
    table: schemas.Table, overrides: Iterable[dict]
) -> DataFrame:
    return make_df(
        table.ddl, ({**_DEFAULT_ROWS[table.name], **override} for override in overrides)
    )


def listings(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.LOADED_LISTINGS, overrides)


def make_clean_listings(*overrides: dict) -> DataFrame:
    return clean_listings(listings(*overrides), RUN_DATE)


def catalog(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.TRIM_CATALOG, overrides)


def config(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.PROJECT_CONFIG, overrides)


def make_config_for_trims(*trim_ids: int | None) -> DataFrame:
    return config(*({"id_che300": trim_id} for trim_id in trim_ids))


def inventory(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.INVENTORY, overrides)


def financials(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.FINANCIALS, overrides)


def rates(*overrides: dict) -> DataFrame:
    return _make_df_with_defaults(schemas.PRICE_RATES, overrides)


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of scalar values for a single column."""
    rows = df.select(*columns or "*").collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that `df` contains exactly the expected rows, ignoring order and rounding floats to nine decimals."""

    def round_floats(row: tuple) -> tuple:
        return tuple(
            round(value, 9) if isinstance(value, float) else value for value in row
        )

    actual = Counter(map(round_floats, df.collect()))
    assert actual == Counter(map(round_floats, expected)), actual
