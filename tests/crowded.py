"""Random low-cardinality tables that exercise key collisions, ties and boundary values.

All values are synthetic. Strings deliberately vary in case, whitespace, Unicode normalization form and plane.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

from pyspark.sql import DataFrame

from forecourt import schemas
from tests.rows import PLACEHOLDER_DATE, make_df

_SERIES = ["Café", "Cafe\u0301", "café ", ""]
_PROVINCES = ["North", "north", "Ｎ", "\U0001f697"]
_TIME_BOUNDARIES = [
    datetime(2017, 10, 1),
    datetime(2018, 6, 20),
    datetime(2018, 8, 19),
    datetime(2018, 8, 28),
]
_TIMES = [
    boundary + timedelta(hours=hours, microseconds=micros)
    for boundary, hours, micros in product(
        _TIME_BOUNDARIES, (0, 5, 168, 336, 720), (0, -1)
    )
]
_TRIM_CHOICES = {
    "brand": ["Make", "make", "NA"],
    "series": _SERIES[:1] * 12 + _SERIES,
    "model_year": ["2015"] * 4 + [" 2015", "2014", "2016.5", "2010", "2018", "2015款"],
    "model_name": ["2015 A"] * 12 + ["2015 B", "2014 C", "201", 'new, "D"'],
    "model_price": [10.0] * 8 + [12.5, 0.0, -10.0],
    "auto": ["AT"] * 8 + ["MT"],
}
_TYPE_CHOICES = {
    "type_name": ["T", "T", "t ", "U", "V", "É", "é"],
    "belong_project": [1, 1, 2, 3],
}
_RAW_DATE_STRINGS = [
    "2015-09-19",
    "2018/9/18",
    " 2016-2-29 ",
    "1899-12-31",
    "2018-02-30",
    "2018/9-18",
    "",
    'a,\r\n"b',
]
_TABLE_SPECS = {
    schemas.LOADED_LISTINGS: (
        12_000,
        {
            **_TRIM_CHOICES,
            "car_platform": ["a", "B", "ｃ", "\U0001f698"],
            "id_che300": [1] * 10 + [2, 3, 4, 99],
            "color": ["white"] * 4 + ["NA", "", 'a\r\n"b\\'],
            "location": ["City", "city"],
            "province": _PROVINCES,
            "regional": ["Region", ""],
            "regdate": [date(2015, 6, 1)] * 8 + [date(2013, 1, 1), PLACEHOLDER_DATE],
            "update_time": _TIMES,
            "user_years": [0.75, 1.5, 1.99, 2.0, 3.0, 3.01, 9.99, 10.0],
            "mile": [4.9, 5.0, 5.1, 5.21, 0.1, 49.99, 50.0],
            "quotes": [5.0, 5.0, 5.01, 5.45, 4.55] * 3 + [0.55, 0.7, 9.44, 9.45, -5.0],
            "load_time": _TIMES,
        },
    ),
    schemas.PROJECT_CONFIG: (
        30,
        {
            **_TYPE_CHOICES,
            "id_che300": [1, 1, 1, 2, 3, 5, 6, 7, 99],
            "is_future": [0, 0, 1, 2, 3],
        },
    ),
    schemas.INVENTORY: (
        400,
        {
            **_TYPE_CHOICES,
            "belong_project": [1, 1, 2, 3, 4],
            "car_id": range(2**53, 2**53 + 200),
            "project_name": ["P", "P ", ""],
            "license_reg_date": [
                date(2015, 9, 19),
                date(2017, 9, 18),
                date(2019, 1, 1),
                PLACEHOLDER_DATE,
            ],
            "kilometre": [0.0, -1.0, 30_000.0, 90_000.0, 123_456.0],
            "sell_time": _TIMES,
            "is_sold": [0, 0, 1, 1, 2],
            "operate_status": [4, 4, 3],
            "detection_level": ["A", "a", ""],
        },
    ),
    schemas.FINANCIALS: (
        300,
        {
            "car_id": range(2**53, 2**53 + 220),
            "cost": [0.0, 40_000.0, 55_000.5],
            "deal_price": [0.0, -1.0, 40_000.0],
        },
    ),
    schemas.ADHOC_REQUESTS: (
        600,
        {
            "select_model_id": [1, 2, 3, 4, 5, 6, 99],
            "select_regdate": _RAW_DATE_STRINGS,
            "select_mile": ["5", "5.0 ", "-0", "0", "-1", "65000", "NaN", "1e1", "5\n"],
            "select_partition_month": _RAW_DATE_STRINGS,
        },
    ),
}


def generate_dense_tables(seed: int) -> dict[str, DataFrame]:
    rng = random.Random(seed)

    def generate_row(choices: dict) -> dict:
        row = {name: rng.choice(values) for name, values in choices.items()}
        return {
            name: value
            for name, value in row.items()
            if name == "load_time" or rng.random() > 0.04
        }

    tables = {
        table.name: make_df(table.ddl, (generate_row(choices) for _ in range(num_rows)))
        for table, (num_rows, choices) in _TABLE_SPECS.items()
    }
    trims = (
        {**generate_row(_TRIM_CHOICES), "id_che300": trim_id} for trim_id in range(1, 9)
    )
    rates = (
        (
            series,
            province,
            rng.choice([0.8, 0.8, 1.2]),
            0.05,
            0.01,
            rng.choice([0.9, 0.9, 0.85, 0.85, None]),
        )
        for series, province in product(_SERIES[:3], _PROVINCES)
        if rng.random() < 0.8
    )
    return {
        **tables,
        "trim_catalog": make_df(schemas.TRIM_CATALOG.ddl, trims),
        "price_rates": make_df(schemas.PRICE_RATES.ddl, rates),
    }
