import math
from datetime import date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.functions.dates import epoch_micros, next_month_start
from forecourt.functions.numbers import clamp, price_mean, round_half_up, row_hash
from forecourt.functions.text import (
    loose_label,
    parse_date,
    parse_id,
    parse_mileage,
    parse_year,
)
from tests.rows import to_multiset, make_df

pytestmark = pytest.mark.usefixtures("spark")


def assert_maps(function, data_type, expected):
    df = make_df(f"value {data_type}", ((value,) for value in expected))
    assert dict(df.select("value", function(F.col("value"))).collect()) == expected


def test_parse_date_accepts_only_complete_valid_dates():
    valid = dict.fromkeys(
        ["2018-07-01", "2018/7/1", " 2018/07/1 ", "2018-7-01"], date(2018, 7, 1)
    )
    invalid = [
        "",
        "NA",
        "2016-07",
        "2016",
        "2018-02-29",
        "2018-13-01",
        "2018/7-1",
        "18-7-1",
        "01/07/2018",
    ]
    edge_cases = [
        "2018-07-01\n",
        "2018-07-01 10:00",
        "２０１８-07-01",
        "0000-01-01",
        "43282",
        None,
    ]
    assert_maps(
        parse_date,
        "string",
        {
            **valid,
            "2016-02-29": date(2016, 2, 29),
            **dict.fromkeys(invalid + edge_cases),
        },
    )


def test_parse_mileage_accepts_only_plain_decimals():
    invalid = [
        "",
        "NA",
        "NaN",
        "Infinity",
        "65,000",
        "3万",
        "1e3",
        "+1",
        ".5",
        "5.",
        "3d",
        "５",
        "9" * 400,
        None,
    ]
    assert_maps(
        parse_mileage,
        "string",
        {"3": 3, " 4.50 ": 4.5, "-1": -1, "007": 7, **dict.fromkeys(invalid)},
    )


def test_parse_year_accepts_only_decimals():
    valid = {"2016": 2016, " 2016 ": 2016, "2016.5": 2016.5, "16.5": 16.5}
    assert_maps(
        parse_year,
        "string",
        {**valid, **dict.fromkeys(["2016款", "", "NaN", "201d", "next", None])},
    )


def test_parse_id_preserves_integer_precision():
    assert_maps(
        parse_id,
        "string",
        {" 9007199254740993": 2**53 + 1, "1.5": None, "9" * 20: None, "NA": None},
    )


def test_loose_label_normalizes_only_ascii_letters_and_spaces():
    assert_maps(
        loose_label, "string", {" Line 15款 AT ": "line15款at", "É　Ａ": "É　Ａ"}
    )


def test_round_half_up_rounds_ties_toward_positive_infinity():
    assert_maps(
        lambda value: round_half_up(value, 2),
        "double",
        {0.125: 0.13, -0.125: -0.12, 0.054: 0.05, None: None},
    )


def test_clamp_preserves_null():
    assert_maps(
        lambda value: clamp(value, 0.05, 0.95),
        "double",
        {-1.0: 0.05, 0.5: 0.5, 2.0: 0.95, None: None},
    )


def test_row_hash_distinguishes_null_positions():
    df = make_df("a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")])
    assert len(to_multiset(df.select(row_hash("a", "b")))) == 4


def test_epoch_micros_ignores_daylight_saving():
    dst_gap_timestamp = datetime(2017, 10, 15, 0, 30, 0, 1)
    actual = (
        make_df("at timestamp_ntz", [(dst_gap_timestamp,)])
        .select(epoch_micros("at"))
        .first()[0]
    )
    assert actual == 1_508_027_400_000_001


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)))
def test_next_month_start(day):
    assert next_month_start(day) == date(
        day.year + day.month // 12, day.month % 12 + 1, 1
    )


def test_price_mean_propagates_nulls_unless_skipped():
    prices_df = make_df(
        "key int, price double", [(1, 8.0), (1, 9.01), (2, 8.0), (2, None), (3, None)]
    )
    means_df = prices_df.groupBy("key").agg(
        *(price_mean(F.col("price"), F.lit(1), skip) for skip in (False, True))
    )
    assert set(to_multiset(means_df)) == {
        (1, 8.51, 8.51),
        (2, None, 8.0),
        (3, None, None),
    }


_PRICES = st.floats(-1000, 1000) | st.integers(-4000, 4000).map(
    lambda half_cents: half_cents / 200
)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(_PRICES, st.sampled_from([1, 5, 10**12])), min_size=1, max_size=20
    )
)
def test_price_mean_matches_exact_arithmetic(rows):
    total = sum(math.floor(price * 1e6 + 0.5) * weight for price, weight in rows)
    cents = math.floor(
        Fraction(total, sum(weight for _, weight in rows) * 10_000) + Fraction(1, 2)
    )
    mean_df = make_df("price double, copies bigint", rows).select(
        price_mean(F.col("price"), F.col("copies"))
    )
    assert mean_df.first()[0] == cents / 100
