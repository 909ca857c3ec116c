"""Test the dealer's portfolio reports against hand-calculated results."""

from datetime import date, datetime

import pytest

from forecourt.models.scoring import RateCard
from forecourt.operators import exposure, portfolio
from forecourt.operators.requests import DEFAULT_FORECAST, horizon_dates
from forecourt.operators.revaluation import FleetSnapshot, decompose_value_changes
from forecourt.schemas import CAR_VALUATION
from tests.rows import (
    PLACEHOLDER_DATE,
    RUN_DATE,
    assert_rows,
    catalog,
    make_clean_listings,
    config,
    financials,
    make_df,
    inventory,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")

TODAY, NEXT_MONTH, *_, LAST_DAY = horizon_dates(RUN_DATE)


def make_valuations_df(columns: str, *rows: tuple):
    defaults = {
        "project_name": "P",
        "is_sold": 1,
        "select_partition_month": TODAY,
        "pm_price": 1,
    }
    return make_df(
        CAR_VALUATION.ddl,
        ({**defaults, **dict(zip(columns.split(), row))} for row in rows),
    )


def requests(*rows: tuple):
    ddl = "car_id bigint, cohort string, select_model_id bigint, select_partition_month date"
    return make_df(
        f"{ddl}, select_regdate date, select_mile double",
        ((*row, row[-1], 0) for row in rows),
    )


def test_project_profit_counts_each_car_once_using_mean_amounts():
    sold = [
        (1, 100, 150),
        (1, 200, 250),
        (1, None, 999),
        (2, 100, None),
        (3, 50.0005, 50),
        (4, 49.9995, 0),
    ]
    unsold = [
        (5, 0, 70, None, 0, TODAY),
        (5, 0, 60, None, 0, NEXT_MONTH),
        (6, None, 1, "Q", 0, TODAY),
        (7, 1, 1, "Q", 2),
    ]
    valuations_df = make_valuations_df(
        "car_id cost deal_price project_name is_sold select_partition_month",
        *sold,
        *unsold,
    )
    assert_rows(
        portfolio.project_profit(valuations_df, RUN_DATE),
        ("P", 1, 4, 3, 1, 250, 250, 1),
        (None, 0, 1, 1, 0, 0, 70, None),
        ("Q", 0, 1, 0, 0, 0, 0, None),
    )


def test_holding_loss_uses_min_value_and_max_cost():
    first_car_rows = [
        (1, TODAY, 80, 100.5),
        (1, TODAY, 90, 120),
        (1, NEXT_MONTH, None, 90),
        (1, LAST_DAY, 80, 89.4),
    ]
    other_car_rows = [
        (2, TODAY, None, 50),
        (2, LAST_DAY, 999, 40, 0, None),
        (3, TODAY, 9, 9, 1),
    ]
    valuations_df = make_valuations_df(
        "car_id select_partition_month cost deal_price is_sold pm_price",
        *((*row, 0) for row in first_car_rows + other_car_rows),
    )
    assert_rows(
        portfolio.holding_loss(valuations_df, RUN_DATE),
        (1, 90, 101, 89, 12, LAST_DAY),
        (2, None, 50, None, None, None),
    )


def test_backtest_uses_distinct_completed_deals():
    march, april = date(2018, 3, 31), date(2018, 4, 1)
    deals = [
        (1, march, "A", 0.11, 1000),
        (1, march, "A", 0.11, 1000),
        (2, march, "A", 0.07, 1400),
        (3, april, None, 1, 10_000),
    ]
    excluded = [
        (4, march, "A", 1, 0),
        (5, march, "A", None, 5),
        (6, march, "A", 1, 5, 0),
    ]
    valuations_df = make_valuations_df(
        "car_id select_partition_month detection_level pm_price deal_price is_sold",
        *deals,
        *excluded,
    )
    assert_rows(
        portfolio.backtest(valuations_df),
        (date(2018, 3, 1), "A", 2, -300, 500, 0.3),
        (april, None, 1, 0, 0, 0),
    )


def test_best_provinces_use_min_price_per_car_and_break_ties_by_name():
    base_ratios = {"b": 0.6, "B": 0.6, "c": 0.9, "d": 0.3}
    rate_rows = [
        {"province": name, "base_ratio": ratio, "auction_ratio": 1}
        for name, ratio in base_ratios.items()
    ]
    rate_card = RateCard(
        catalog({}, {"id_che300": 2, "model_price": 10}),
        rates(*rate_rows, {"auction_ratio": None}),
    )
    excluded = [
        (2, "sold", 1, TODAY),
        (3, "stock", 1, NEXT_MONTH),
        (None, "stock", 1, TODAY),
        (4, "stock", 9, TODAY),
    ]
    result_df = portfolio.find_best_provinces(
        requests((1, "stock", 1, TODAY), (1, "forward", 2, TODAY), *excluded),
        rate_card,
        RUN_DATE,
    )
    assert_rows(result_df, (1, 1, "c", 9, 6), (1, 2, "B", 6, 6), (1, 3, "b", 6, 6))


def test_sales_are_compared_to_listings_from_previous_30_days():
    prices_by_time = {
        datetime(2018, 5, 31, 23): 10,
        datetime(2018, 6, 1): 20,
        datetime(2018, 6, 30, 23): 40,
        datetime(2018, 7, 1): 90,
    }
    listings_df = make_clean_listings(
        *(
            {"update_time": timestamp, "quotes": price}
            for timestamp, price in prices_by_time.items()
        )
    )
    july = date(2018, 7, 1)
    sales = [
        (1, "sold", 1, july),
        (1, "sold", 1, july),
        (2, "sold", 1, TODAY),
        (3, "sold", 2, july),
    ]
    requests_df = requests(*sales, (None, "sold", 1, july), (4, "stock", 1, july))
    assert_rows(
        exposure.compare_sales_to_market(
            requests_df,
            financials({}, {"deal_price": 5}, {"deal_price": None}),
            listings_df,
        ),
        (1, 1, july, 83_000, 2, 300_000, date(2018, 6, 30)),
        (2, 1, TODAY, None, 0, None, july),
        (3, 2, july, None, 0, None, None),
    )


def test_fleet_exposure_counts_distinct_cars_and_uses_90_day_lookback():
    trims_df = catalog(
        {}, {"id_che300": 2, "series": "Other"}, {"id_che300": 3, "series": "Sold out"}
    )
    days = [date(2018, 6, 19), date(2018, 6, 20), date(2018, 9, 17), TODAY]
    sales = [(10 + index, "sold", 1, day) for index, day in enumerate(days)]
    unsold = [
        (1, "stock", 1, TODAY),
        (1, "forward", 1, LAST_DAY),
        (None, "stock", 1, TODAY),
        (2, "stock", 2, TODAY),
    ]
    listings_df = make_clean_listings(
        *({"update_time": datetime(*day.timetuple()[:3])} for day in [*days, days[1]])
    )
    result_df = exposure.compute_fleet_exposure(
        requests(*sales, *unsold, (3, "sold", 3, days[1])),
        trims_df,
        listings_df,
        RUN_DATE,
    )
    assert_rows(result_df, ("Line", 1, 2, 3, 0.25, 45), ("Other", 1, 0, 0, 1, None))


def test_forecast_is_compared_to_listings_by_series_and_age():
    prices_by_age = {0.82: 10, 0.83: 60, 1.17: 80, 1.18: 10}
    listings_df = make_clean_listings(
        *(
            {"id_che300": 7, "user_years": age, "quotes": price}
            for age, price in prices_by_age.items()
        )
    )
    ddl = "select_model_id bigint, select_model_price double, select_partition_month string, fb_price double"
    forecasts_df = make_df(
        ddl, [(1, 200, "2019", 154), (1, 200, "2020", 120), (None, None, "2019", None)]
    )
    assert_rows(
        exposure.compare_forecast_to_market(
            forecasts_df, catalog({"model_price": 200}), listings_df, DEFAULT_FORECAST
        ),
        (1, "2019", "Line", 154, 2, 70, 0.7, 140, 1.1),
        (1, "2020", "Line", 120, 0, None, None, None, None),
        (None, "2019", None, None, 0, None, None, None, None),
    )


def test_value_change_decomposes_into_age_registration_and_trim_effects():
    # Annual depreciation is 8% of the new price, or 72,000 yuan at auction for a trim priced at 100.
    def make_unsold_car(car_id, registration_date, **overrides):
        return {
            "car_id": car_id,
            "is_sold": 0,
            "license_reg_date": registration_date,
            **overrides,
        }

    one_year_ago = date(2017, 9, 18)
    two_years_ago = date(2016, 9, 18)
    old_snapshot = FleetSnapshot(
        inventory(
            make_unsold_car(1, PLACEHOLDER_DATE), make_unsold_car(2, one_year_ago)
        ),
        config({}),
        one_year_ago,
    )
    inventory_df = inventory(
        make_unsold_car(1, two_years_ago),
        {"car_id": 2},
        make_unsold_car(3, None),
        make_unsold_car(None, RUN_DATE),
    )
    new_snapshot = FleetSnapshot(
        inventory_df,
        config({"id_che300": 2}, {"id_che300": 3}, {"id_che300": None}),
        RUN_DATE,
    )
    assert_rows(
        decompose_value_changes(
            old_snapshot,
            new_snapshot,
            RateCard(catalog({}, {"id_che300": 2, "model_price": 50}), rates({})),
        ),
        (
            1,
            "both",
            1,
            2,
            one_year_ago,
            two_years_ago,
            720_000,
            288_000,
            -72_000,
            -72_000,
            -288_000,
        ),
        (2, "old", 1, None, one_year_ago, None, 720_000, None, None, None, None),
        (3, "new", None, 2, None, None, None, None, None, None, None),
    )
