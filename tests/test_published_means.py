"""Test mean prices in the published valuation tables against hand-calculated results.

The default trim is priced at 100 and retains 80% of its value, less 5 percentage points per year
and 1 per 10,000 km. The auction price is 90% of the result.
"""

from datetime import date, datetime

import pytest

from forecourt.models.scoring import RateCard
from forecourt.operators import valuation
from forecourt.plans.learning.depreciation import fitted_car_valuation
from forecourt.schemas import ADHOC_REQUESTS
from tests.comparison import write_tables
from tests.rows import (
    RUN_DATE,
    to_multiset,
    catalog,
    config,
    financials,
    make_df,
    inventory,
    listings,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")

NEW_ON_RUN_DATE = {"license_reg_date": RUN_DATE}


def test_province_prices_average_all_cars_and_weight_unsold_cars_by_five():
    # Cars older than 7.5 years are at the price floor of 5, so North averages 5 (weight 5) and 80 (weight 2).
    old_unsold_car = {
        "car_id": None,
        "is_sold": 0,
        "license_reg_date": date(2000, 1, 1),
    }
    inventory_df = inventory(
        old_unsold_car, NEW_ON_RUN_DATE, NEW_ON_RUN_DATE, {"license_reg_date": None}
    )
    rate_card = RateCard(
        catalog({}),
        rates({}, {"province": "South", "base_ratio": 0.4, "auction_ratio": None}),
    )
    requests_df = valuation.build_weighted_requests(inventory_df, config({}), RUN_DATE)
    predictions_df = valuation.predict(requests_df, rate_card)
    for prices_df in (
        valuation.compute_province_prices(predictions_df),
        valuation.compute_car_and_province_prices(requests_df, predictions_df)[1],
    ):
        assert to_multiset(prices_df) == {
            (1, "2015 Line", 100, "North", 26.43, 23.79): 1,
            (1, "2015 Line", 100, "South", 15, None): 1,
            (1, "2015 Line", 100, None, None, None): 1,
        }


def test_planned_prices_average_five_dates_per_year_across_provinces():
    # The mean mileage is 4 * 1.002 in 2019 and 4 * 2.008 in 2020. Age depreciation is zero here.
    rate_card = RateCard(
        catalog({}),
        rates({"per_year": 0}, {"per_year": 0, "province": "South", "base_ratio": 0.7}),
    )
    planned_df = config(
        {"is_future": 2},
        {"is_future": 2},
        {"is_future": 2, "id_che300": None},
        {"id_che300": 5},
    )
    assert to_multiset(
        valuation.compute_planned_prices(planned_df, rate_card).drop(
            "select_model_name", "select_model_price"
        )
    ) == {
        (1, date(2018, 7, 1), "2019", 70.99, 63.89): 1,
        (1, date(2018, 7, 1), "2020", 66.97, 60.27): 1,
        (None, date(2018, 7, 1), "2019", None, None): 1,
        (None, date(2018, 7, 1), "2020", None, None): 1,
    }


def test_adhoc_prices_average_across_same_name_trims_and_mileages_and_propagate_nulls():
    requests = [
        (1, "10", "2018"),
        (1, "10", "2018"),
        (2, "20", "2018"),
        (1, "10", "2019"),
        (1, "much", "2019"),
    ]
    requests += [(1, "0.005", "2017"), (9, "1", "2018")]
    requests_df = make_df(
        ADHOC_REQUESTS.ddl,
        (
            (trim_id, "2017/1/1", mileage, f"{year}/1/1")
            for trim_id, mileage, year in requests
        ),
    )
    prices_df = valuation.compute_adhoc_prices(
        requests_df, RateCard(catalog({}, {"id_che300": 2}), rates({}))
    )
    assert to_multiset(
        prices_df, "select_model_name", "select_partition_month", "fb_price", "pm_price"
    ) == {
        ("2015 Line", date(2018, 1, 1), 61.67, 55.5): 1,
        ("2015 Line", date(2019, 1, 1), None, None): 1,
        ("2015 Line", date(2017, 1, 1), 80, 72): 1,
        (None, date(2018, 1, 1), None, None): 1,
    }


def test_fitted_valuation_averages_predictions_across_all_market_provinces(
    spark, tmp_path
):
    # The fit is 0.9 - 0.1 * age - 0.01 * mileage. An intercept-only series sets offsets: North -0.025, South +0.1.
    linear_rows = [
        {"user_years": age, "mile": mileage, "quotes": 90 - 10 * age - mileage}
        for age, mileage in ((1, 2), (2, 9), (4, 3))
    ]
    intercept_only_rows = [
        {"series": "Flat", "quotes": 40},
        {"series": "Flat", "quotes": 60, "province": "South"},
    ]
    one_year_old_car = {
        "license_reg_date": date(2017, 3, 1),
        "sell_time": datetime(2018, 3, 1),
    }
    input_dir = write_tables(
        tmp_path,
        listings=listings(*linear_rows, *intercept_only_rows),
        inventory=inventory(
            one_year_old_car,
            {"car_id": 2, **NEW_ON_RUN_DATE},
            {"car_id": 3, "type_name": "U"},
        ),
        financials=financials({}, {"car_id": 2}, {"car_id": 3}),
        project_config=config({}, {"type_name": "U", "id_che300": 2}),
        trim_catalog=catalog({}, {"id_che300": 2, "series": "Unlisted"}),
    )
    actual = to_multiset(
        fitted_car_valuation(spark, input_dir, auction_factor=0.8),
        "car_id",
        "fb_price",
        "pm_price",
    )
    assert actual == {(1, 80.75, 64.6): 1, (2, 91.25, 73): 1, (3, None, None): 1}
