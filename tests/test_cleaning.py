from datetime import date, datetime

import pytest

from forecourt.operators.cleaning import (
    CleaningRules,
    clean_listings,
    flag_rule_failures,
    count_rule_failures,
)
from forecourt.plans.inputs import read_clean
from tests.rows import PLACEHOLDER_DATE, RUN_DATE, to_multiset, listings

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    ("column", "kept", "dropped"),
    [
        ("quotes", [5.6, 94.4], [5, 5.4, 94.6, 95, -50, 1e300, None]),
        ("model_price", [100], [0, -100, 1e-300, None]),
        ("user_years", [0.01, 9.99], [0, 10, None]),
        ("mile", [0.01, 49.99], [0, 50, None]),
        (
            "update_time",
            [datetime(2017, 10, 1), datetime(2019, 1, 1)],
            [datetime(2017, 9, 30, 23, 59, 59), None],
        ),
        ("model_year", ["2017", "2005", " 2016"], ["2018", "2016款", "NaN", "", None]),
        ("regdate", [date(2013, 1, 1)], [date(2012, 12, 31), PLACEHOLDER_DATE, None]),
    ],
)
def test_each_rule_has_strict_bounds(column, kept, dropped):
    df = listings(*({column: value} for value in kept + dropped))
    assert sorted(
        to_multiset(clean_listings(df, RUN_DATE), column).elements()
    ) == sorted(kept)


@pytest.mark.parametrize(
    ("run_date", "first_day"),
    [
        (date(2018, 9, 1), date(2017, 10, 1)),
        (date(2018, 12, 31), date(2018, 1, 1)),
        (date(2016, 8, 31), date(2015, 10, 1)),
    ],
)
def test_recency_cutoff_aligns_to_month_start(run_date, first_day):
    assert CleaningRules().first_recent_day(run_date) == first_day


def test_rule_bounds_are_configurable():
    old_car_df = listings({"user_years": 12})
    assert clean_listings(old_car_df, RUN_DATE, CleaningRules(age=(0, 15))).count() == 1


def test_rejection_is_attributed_to_first_failed_rule():
    flagged_df = flag_rule_failures(
        listings({}, {"mile": 0, "user_years": None}, {"mile": 60}), RUN_DATE
    )
    assert set(
        to_multiset(
            count_rule_failures(flagged_df),
            "rule_name",
            "received",
            "failed",
            "failed_first",
        )
    ) == {
        ("retention", 3, 0, 0),
        ("age", 3, 1, 1),
        ("mileage", 3, 2, 1),
        ("recency", 3, 0, 0),
        ("registration", 3, 0, 0),
    }


def test_cleaning_is_idempotent(spark, small_dir):
    cleaned_df = read_clean(spark, small_dir, RUN_DATE)
    assert to_multiset(clean_listings(cleaned_df, RUN_DATE)) == to_multiset(cleaned_df)
