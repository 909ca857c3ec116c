"""Test the data quality checks on input and target tables against hand-computed results."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from forecourt.operators import audits, divergence, repair, snapshots
from forecourt.operators.requests import build_imputation_requests
from forecourt.plans.quality.checks import listing_repair
from tests.comparison import write_tables
from tests.rows import (
    PLACEHOLDER_DATE,
    RUN_DATE,
    assert_rows,
    to_multiset,
    catalog,
    make_clean_listings,
    config,
    financials,
    make_df,
    inventory,
    listings,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_catalog_mismatches_skip_unknown_trims_and_null_catalog_values():
    listings_df = listings(
        {"series": "line", "auto": "MT"},
        {"series": None, "model_price": 99},
        {"id_che300": 2, "brand": "?"},
    )
    assert_rows(
        audits.count_catalog_mismatches(listings_df, catalog({"auto": None})),
        ("a", "brand", 2, 0, 0),
        ("a", "series", 2, 1, 1),
        ("a", "model_year", 2, 0, 0),
        ("a", "model_name", 2, 0, 0),
        ("a", "model_price", 2, 0, 1),
        ("a", "auto", 0, 0, 0),
    )


def test_rate_card_drift_covers_only_rated_provinces():
    df = make_clean_listings(
        {"quotes": 50},
        {"quotes": 64},
        {"province": "Unrated"},
        {"series": "Other"},
        {"series": None},
    )
    assert_rows(
        audits.compute_rate_card_drift(df, rates({})),
        ("Line", 3, 2, 0.03, 0.07),
        ("Other", 1, 0, None, None),
    )


def test_unmapped_project_appears_once_per_name():
    names = ["Old", "Old", "New", None]
    df = inventory(
        {},
        {"belong_project": None},
        *({"belong_project": 2, "project_name": name} for name in names),
    )
    assert_rows(
        audits.unmapped_projects(df, config({}, {"belong_project": None})),
        (2, "Old"),
        (2, "New"),
        (2, None),
    )


def test_duplicate_config_keys_count_all_rows_but_only_non_null_trims_and_stages():
    unnamed = [{"type_name": None}] * 2
    unused = [{"type_name": "U"}] * 2
    config_df = config(
        {},
        {"id_che300": 2},
        {"id_che300": None, "is_future": None},
        {"type_name": "t"},
        *unnamed,
        *unused,
    )
    result_df = audits.find_duplicate_config_keys(
        inventory({}, {}, {"belong_project": 2}), config_df
    )
    assert_rows(result_df, ("T", 1, 3, 2, 1, 2), ("U", 1, 2, 1, 1, 0))


def test_suggestions_pick_most_frequent_trim_per_normalised_label_then_lowest_id():
    mappings = [
        ("a b", 9),
        ("AB", 9),
        ("Ab ", 4),
        ("ab", 4),
        ("ab", 1),
        *[("ab", None)] * 3,
        ("É", 5),
    ]
    config_df = config(
        *({"type_name": name, "id_che300": trim_id} for name, trim_id in mappings)
    )
    cars_df = inventory(
        *({"type_name": name} for name in (" aB", " aB", "ab", "é", None))
    )
    assert_rows(
        audits.config_suggestions(cars_df, config_df),
        (" aB", 1, 2, 4, 2),
        ("é", 1, 1, None, 0),
    )


def test_ledger_reconciliation_distinguishes_duplicates_from_conflicts():
    cars_df = inventory(
        {},
        {"car_id": 2},
        {"car_id": 2},
        {"car_id": 3},
        {"car_id": 3, "kilometre": None},
        {"car_id": None},
    )
    ledger_df = financials(
        {},
        {"car_id": 3},
        *({"car_id": 4, "cost": cost} for cost in (10, 25, None)),
        {"car_id": None},
    )
    assert_rows(
        audits.ledger_reconciliation(cars_df, ledger_df),
        (2, 2, 0, None, False),
        (3, 2, 1, 0, True),
        (4, 0, 3, 15, True),
    )


def test_registration_audit_weights_unsold_cars_by_five_and_flags_ties():
    first_trim_rows = [{"is_sold": 0, "license_reg_date": PLACEHOLDER_DATE}, *[{}] * 4]
    cars_df = inventory(
        *first_trim_rows,
        {"type_name": "U"},
        {"type_name": "U", "license_reg_date": None},
    )
    requests_df = build_imputation_requests(
        cars_df,
        config({}, {"id_che300": None}, {"type_name": "U", "id_che300": 2}),
        RUN_DATE,
    )
    assert_rows(
        audits.audit_registration_imputation(requests_df),
        (1, 9, 5, PLACEHOLDER_DATE, 5, False),
        (2, 2, 0, date(2016, 3, 1), 1, True),
    )


def test_mileage_rule_check_uses_odometer_as_of_sale_date_or_run_date():
    def make_car(kilometre, **overrides):
        return {
            "license_reg_date": date(2016, 9, 18),
            "kilometre": kilometre,
            **overrides,
        }

    year_later = {"sell_time": datetime(2017, 9, 18, 23)}
    valid = [
        make_car(60_000),
        make_car(60_002),
        make_car(10_000, **year_later),
        make_car(40_000, is_sold=0, **year_later),
    ]
    invalid = [
        make_car(0),
        *(
            make_car(9, license_reg_date=day)
            for day in (None, PLACEHOLDER_DATE, RUN_DATE)
        ),
    ]
    result_df = audits.mileage_rule_check(
        inventory(*valid, *invalid, make_car(2, belong_project=None)), RUN_DATE
    )
    assert_rows(result_df, (1, 4, 25_000, 1), (None, 1, 1, 0))


def test_listing_repair_matches_by_id_then_name_and_is_idempotent(spark, tmp_path):
    catalog_df = catalog(
        {"id_che300": 3, "brand": None},
        {"id_che300": 2},
        {"id_che300": 4, "model_name": None, "model_price": 1},
    )
    raw_df = listings(
        {
            "color": "by id",
            "id_che300": 3,
            "model_year": "2015款",
            "brand": "Own",
            "province": "north",
        },
        {
            "color": "by name",
            "id_che300": 9,
            "model_name": "2015\N{IDEOGRAPHIC SPACE}LINE ",
            "series": "line",
        },
        {
            "color": "unmatched",
            "id_che300": None,
            "model_name": None,
            "location": None,
            "province": "West",
        },
        {"color": "lost", "id_che300": 4, "province": None},
    )
    result_df = listing_repair(
        spark, write_tables(tmp_path, listings=raw_df, trim_catalog=catalog_df)
    )
    assert_rows(
        result_df.select(
            "color",
            "id_che300",
            "brand",
            "series",
            "province",
            "matched_by",
            "recovered",
        ),
        ("by id", 3, "Own", "Line", "North", "id", True),
        ("by name", 2, "Make", "Line", "North", "name", False),
        ("unmatched", None, "Make", "Line", "West", "none", False),
    )
    repaired_df = result_df.drop("matched_by")
    rerun_df = repair.assign_provinces(
        repair.enrich_from_catalog(repaired_df, catalog_df),
        repair.get_modal_provinces(repaired_df),
    )
    assert to_multiset(rerun_df.drop("matched_by")) == to_multiset(repaired_df)


def test_divergence_detects_mismatches_missed_by_counts_and_sums():
    ddl = "name string, other string, price double"
    shared_rows = [("same", None, None)] * 3
    primary_df = make_df(
        ddl,
        [
            *shared_rows,
            ("a", None, 1),
            ("b", None, 2),
            ("x", None, 5),
            ("zero", "", 0.0),
            *[("c", "", 3)] * 2,
        ],
    )
    replica_df = make_df(
        ddl,
        [
            *shared_rows,
            ("a", None, 2),
            ("b", None, 1),
            (None, "x", 5),
            ("zero", "", -0.0),
            *[("c", "", 3)] * 4,
        ],
    )
    swapped_rows = [
        ("a", None, 1, 1, 0),
        ("b", None, 2, 1, 0),
        ("a", None, 2, 0, 1),
        ("b", None, 1, 0, 1),
    ]
    result_df = divergence.find_mismatched_rows(primary_df, replica_df, rows_per_part=2)
    assert_rows(
        result_df,
        *swapped_rows,
        ("x", None, 5, 1, 0),
        (None, "x", 5, 0, 1),
        ("c", "", 3, 2, 4),
    )


def test_divergence_compares_only_mismatched_partition(spark, monkeypatch):
    materialize, captured = divergence.materialize, []
    monkeypatch.setattr(
        divergence,
        "materialize",
        lambda df: captured.append(materialize(df)) or captured[-1],
    )
    full_df = spark.range(100_000).withColumn("day", F.col("id") % 7)
    assert_rows(
        divergence.find_mismatched_rows(
            full_df, full_df.filter("id != 15").repartition(3), ["day"]
        ),
        (15, 1, 1, 0),
    )
    assert captured[0].count() == 1


def test_load_health_detects_duplicate_partial_and_missing_loads():
    weeks = [RUN_DATE + timedelta(weeks=week) for week in (0, 1, 2, 5)]
    loads = [range(10), [*range(10), *range(10)], range(7), [*range(8), None, None]]
    history_df = make_df(
        "id int, add_date date",
        ((row_id, week) for week, ids in zip(weeks, loads) for row_id in ids),
    )
    assert_rows(
        snapshots.check_load_health(history_df),
        (weeks[0], 10, 10, 9.5, 0, None),
        (weeks[1], 20, 10, 9.5, 0, "repeated"),
        (weeks[2], 7, 7, 9.5, 0, "short"),
        (weeks[3], 10, 9, 9.5, 2, None),
    )


def test_revisions_compare_each_price_with_latest_prior_price():
    first, second, third = (date(2018, 9, day) for day in (4, 11, 18))
    prices = [
        ("a", first, 10),
        ("a", second, 0),
        ("a", third, 9),
        ("a", third, 12),
        (None, second, 50),
        (None, third, 51),
    ]
    assert_rows(
        snapshots.summarise_price_revisions(
            make_df("name string, add_date date, pm_price double", prices), ["name"]
        ),
        (first, 1, 0, None, None, 0),
        (second, 1, 0, None, None, 0),
        (third, 2, 2, -0.04, 0.06, 1),
    )
