from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt.models.scoring import (
    SCENARIO_SCHEMA,
    FunctionModel,
    RateCard,
    depreciation_scenarios,
    expand_by_province,
    per_request,
    score_batches,
)
from forecourt.operators import audits, requests, valuation
from forecourt.operators.valuation import Corrections
from forecourt.schemas import SchemaError
from tests.rows import (
    PLACEHOLDER_DATE,
    RUN_DATE,
    to_multiset,
    catalog,
    config,
    financials,
    make_df,
    inventory,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")

REQUEST_DDL = "select_model_id bigint, select_regdate date, select_mile double, select_partition_month date"


def year_start(year):
    return date(year, 1, 1)


def test_cohort_determines_request_count():
    car_states = [
        (1, 1, 2),
        (0, 4, 0),
        (0, 3, 0),
        (0, None, 1),
        (0, 4, 2),
        (None, 4, 0),
        (2, 4, 0),
        (1, 4, "unknown"),
    ]
    inventory_df = inventory(
        *(
            {
                "car_id": car_id,
                "is_sold": is_sold,
                "operate_status": status,
                "type_name": str(stage),
            }
            for car_id, (is_sold, status, stage) in enumerate(car_states)
        )
    )
    config_df = config(
        *({"type_name": str(stage), "is_future": stage} for stage in (0, 1, 2, 2))
    )
    actual = to_multiset(
        requests.build_valuation_requests(inventory_df, config_df, RUN_DATE),
        "car_id",
        "cohort",
    )
    assert actual == {(0, "sold"): 2, (1, "stock"): 5, (3, "forward"): 5}


def test_unsold_cars_are_valued_every_31_days_and_sold_cars_on_sale_date():
    sale = {"sell_time": datetime(2018, 3, 4, 23, 59)}
    inventory_df = inventory(
        {"is_sold": 0, **sale}, {"car_id": 2, **sale}, {"car_id": 3}
    )
    horizon = [
        RUN_DATE,
        date(2018, 10, 19),
        date(2018, 11, 19),
        date(2018, 12, 20),
        date(2019, 1, 20),
    ]
    actual = to_multiset(
        requests.build_valuation_requests(inventory_df, config({}), RUN_DATE),
        "car_id",
        "select_partition_month",
    )
    assert actual == Counter(
        [*((1, day) for day in horizon), (2, date(2018, 3, 4)), (3, RUN_DATE)]
    )


def test_planned_models_are_valued_around_both_anchor_dates():
    requests_df = requests.expand_anchored_horizon(
        requests.build_planned_requests(config({"is_future": 2}, {}))
    )
    mileage_by_date = dict(
        requests.estimate_mileage(requests_df, 4)
        .select("select_partition_month", "select_mile")
        .collect()
    )
    month_days = [(5, 1), (6, 1), (7, 2), (8, 2), (9, 2)]
    assert sorted(mileage_by_date) == [
        date(year, *month_day) for year in (2019, 2020) for month_day in month_days
    ]
    assert mileage_by_date[date(2019, 7, 2)] == 4


@pytest.mark.parametrize(
    ("others", "known_dates_only", "repaired"),
    [
        ([year_start(2015), year_start(2016)], False, year_start(2016)),
        ([PLACEHOLDER_DATE, year_start(2015)], False, PLACEHOLDER_DATE),
        ([None, None], False, None),
        ([None, year_start(2014)], False, year_start(2014)),
        (
            [PLACEHOLDER_DATE, None, None, None, year_start(2015)],
            True,
            year_start(2015),
        ),
        ([PLACEHOLDER_DATE], True, None),
    ],
)
def test_placeholder_date_is_imputed_with_mode_per_trim(
    others, known_dates_only, repaired
):
    reg_dates = dict(enumerate([PLACEHOLDER_DATE, *others]))
    inventory_df = inventory(
        *(
            {"car_id": car_id, "license_reg_date": reg_date}
            for car_id, reg_date in reg_dates.items()
        )
    )
    requests_df = requests.build_valuation_requests(
        inventory_df, config({}), RUN_DATE, known_dates_only
    )
    expected = {
        car_id: repaired if reg_date == PLACEHOLDER_DATE else reg_date
        for car_id, reg_date in reg_dates.items()
    }
    assert dict(requests_df.select("car_id", "select_regdate").collect()) == expected


@pytest.mark.parametrize(("config_copies", "winner"), [(1, 2017), (2, 2015)])
def test_imputation_gives_more_weight_to_unsold_cars_and_duplicate_config_rows(
    config_copies, winner
):
    sold = [{"type_name": "U", "license_reg_date": year_start(2015)}] * 3
    unsold = {"is_sold": 0, "license_reg_date": year_start(2017)}
    inventory_df = inventory(
        *sold, unsold, {"car_id": 9, "license_reg_date": PLACEHOLDER_DATE}
    )
    requests_df = valuation.build_weighted_requests(
        inventory_df, config({}, *[{"type_name": "U"}] * config_copies), RUN_DATE
    )
    assert requests_df.filter("car_id = 9").first().select_regdate == year_start(winner)


@pytest.mark.parametrize(("keep_odometer", "mileage"), [(False, 3 * 2.55), (True, 2.0)])
def test_odometer_is_ignored_unless_keep_odometer_is_set(keep_odometer, mileage):
    inventory_df = inventory({}, {"car_id": 2, "kilometre": 0})
    requests_df = requests.build_valuation_requests(
        inventory_df, config({}), RUN_DATE, keep_odometer=keep_odometer
    )
    assert set(to_multiset(requests_df, "car_id", "select_mile")) == {
        (1, mileage),
        (2, 3 * 2.55),
    }


def test_rate_card_scores_each_province_and_keeps_unscorable_requests_once():
    catalog_df = catalog(
        {}, {"id_che300": 2, "model_price": None}, {"id_che300": 3, "series": "Unrated"}
    )
    rate_card = RateCard(
        catalog_df,
        rates({}, {"province": "South", "base_ratio": 2, "auction_ratio": None}),
    )
    request_rows = [(1, 10), (1, None), (2, 10), (3, 10), (4, 10), (None, 10)]
    scored_df = rate_card(
        make_df(
            REQUEST_DDL,
            (
                (trim_id, year_start(2017), mileage, year_start(2019))
                for trim_id, mileage in request_rows
            ),
        )
    )
    actual = to_multiset(
        scored_df.select("province", F.round("fb", 9), F.round("pm", 9))
    )
    assert actual == {
        ("North", 60, 54): 1,
        ("South", 95, None): 1,
        (None, None, None): 5,
    }


def two_provinces(asked):
    """Stub a custom model with auction prices of 8 (North) and 9 (South); trim 2 gets null in South."""
    return asked.selectExpr(
        "*",
        "'name' AS select_model_name",
        "20D AS select_model_price",
        "stack(2, 'North', 10D, 8D, 'South', 11D, if(select_model_id = 2, NULL, 9D)) AS (province, fb, pm)",
    )


@pytest.fixture
def dealer():
    """Return input tables for a sold car, two unsold cars (car 3 is trim 2) and a sold car without financials."""
    inventory_df = inventory(
        {},
        {"car_id": 2, "is_sold": 0},
        {"car_id": 3, "is_sold": 0, "type_name": "U"},
        {"car_id": 4},
    )
    financials_df = financials({}, {"car_id": 2, "deal_price": 70_000}, {"car_id": 3})
    return inventory_df, financials_df, config({}, {"type_name": "U", "id_che300": 2})


@pytest.mark.parametrize(
    ("skip_nulls", "third_car"), [(False, (3, None, None)), (True, (3, 8, 80_000))]
)
def test_unsold_cars_use_predicted_price_as_deal_price(dealer, skip_nulls, third_car):
    valuation_df = valuation.car_valuation(
        *dealer, two_provinces, RUN_DATE, Corrections(skip_null_prices=skip_nulls)
    )
    assert to_multiset(valuation_df, "car_id", "pm_price", "deal_price") == {
        (1, 8.5, 83_000): 1,
        (2, 8.5, 85_000): 5,
        third_car: 5,
    }


def test_rejects_model_that_drops_an_input_column():
    with pytest.raises(SchemaError, match="copies"):
        valuation.predict(
            make_df(REQUEST_DDL, []), lambda asked: two_provinces(asked).drop("copies")
        )


def test_expand_by_province_supports_any_number_of_provinces(spark):
    assert (
        expand_by_province(spark.range(3).toDF("series"), spark.range(150_000))
        .distinct()
        .count()
        == 450_000
    )


def test_pricing_function_may_return_none_but_must_preserve_request_index():
    requests_df = make_df(
        f"{REQUEST_DDL}, car_id bigint",
        [(1, year_start(2017), 1, year_start(2018), 2**53 + 1)],
    )
    unpriced_df = FunctionModel(catalog({}), per_request(lambda request: None))(
        requests_df
    )
    assert to_multiset(
        unpriced_df, "car_id", "select_model_name", "province", "fb", "pm"
    ) == {(2**53 + 1, "2015 Line", None, None, None): 1}
    reindexing_model = FunctionModel(
        catalog({}),
        lambda pdf: pdf.assign(province="x", fb=1, pm=1).set_index("model_price"),
    )
    with pytest.raises(Exception, match="requests' index"):
        reindexing_model(requests_df).collect()


def test_reports_first_matching_reason_for_each_unvalued_car(dealer):
    inventory_df, financials_df, config_df = dealer
    extra_cars_df = inventory(
        {"car_id": 5, "type_name": "t"},
        {"car_id": 6, "is_sold": None},
        {"car_id": None, "is_sold": 2},
    )
    financials_df = financials_df.union(financials({"car_id": 7}))
    reasons_df = audits.find_unvalued_cars(
        inventory_df.union(extra_cars_df),
        financials_df,
        config_df,
        two_provinces,
        RUN_DATE,
    )
    assert dict(reasons_df.collect()) == {
        3: "no_price",
        4: "no_financials",
        5: "no_config",
        6: "no_cohort",
    }


def test_row_function_may_return_any_number_of_rows():
    def one_row_per_10_000_km(request):
        return (
            {"trim": request["select_model_id"], "step": step}
            for step in range(int(request["select_mile"] or 0))
        )

    requests_df = make_df(
        REQUEST_DDL,
        [(2**53 + 1, None, 2, None), (None, None, 1, None), (5, None, None, None)],
    )
    scored_df = score_batches(
        requests_df.coalesce(1),
        per_request(one_row_per_10_000_km),
        "trim bigint, step int",
    )
    assert set(to_multiset(scored_df)) == {(2**53 + 1, 0), (2**53 + 1, 1), (None, 0)}


@pytest.mark.parametrize("partitions", [1, 8])
def test_batch_function_preserves_large_ids_and_is_independent_of_partitioning(
    partitions,
):
    requests_df = make_df(
        f"car_id bigint, model_price double, {REQUEST_DDL}",
        [
            (2**53 + 1, 10, 1, year_start(2017), 1, year_start(2018)),
            (None, 10, 1, year_start(2019), 1, year_start(2018)),
            (3, None, 1, year_start(2017), 1, year_start(2018)),
            (4, 10, 1, None, 1, year_start(2018)),
            (5, 10, 1, year_start(1018), 1, year_start(2018)),
        ],
    )
    scored_df = score_batches(
        requests_df.repartition(partitions), depreciation_scenarios, SCENARIO_SCHEMA
    )
    expected = {
        (2**53 + 1, 9): 1,
        (2**53 + 1, 8.5): 1,
        (2**53 + 1, 8): 1,
        (None, 10): 3,
        (5, 0): 3,
    }
    assert to_multiset(scored_df.select("car_id", F.round("fb", 9))) == expected
