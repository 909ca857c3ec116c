"""Tests for stored predictions, packaged retention curves and model comparison."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from forecourt.models import retention_curves
from forecourt.models.model_files import setup_with_model_files
from forecourt.models.prediction_store import PredictionStore
from forecourt.models.scoring import FunctionModel, RateCard
from forecourt.operators.model_errors import compare_models
from forecourt.plans.learning.comparison import price_model_comparison
from forecourt.sources.store import FolderStore
from tests.rows import (
    assert_rows,
    to_multiset,
    catalog,
    make_clean_listings,
    make_df,
    rates,
)

pytestmark = pytest.mark.usefixtures("spark")

RUN_DATES = [date(2018, 9, day) for day in (4, 11, 18)]
REQUEST_DDL = "select_model_id bigint, select_regdate date, select_mile double, select_partition_month date"


@pytest.fixture
def kept(spark, tmp_path):
    return PredictionStore(FolderStore(spark, str(tmp_path)))


def make_requests_df(*trim_ids):
    return make_df(
        REQUEST_DDL,
        ((trim_id, date(2017, 1, 1), 3, date(2018, 1, 1)) for trim_id in trim_ids),
    )


def test_update_scores_only_new_and_stale_requests(kept):
    trims = [
        {"id_che300": trim_id, "series": series}
        for trim_id, series in enumerate("AABCAA")
    ]

    def run_update(run_date, rate_card, *trim_ids):
        scored_rows = []
        scored_count = kept.update(
            make_requests_df(*trim_ids),
            run_date,
            rate_card,
            lambda df: scored_rows.extend(df.collect()) or rate_card(df),
        )
        assert scored_count == len(scored_rows)
        columns = kept.read().columns[:-1]
        assert to_multiset(kept.read(), *columns) == to_multiset(
            rate_card(make_requests_df(*trim_ids).distinct()), *columns
        )
        return {row.select_model_id for row in scored_rows}

    old_rate_card = RateCard(
        catalog(*trims), rates({"series": "A"}, {"series": "B"}, {"series": "C"})
    )
    assert run_update(RUN_DATES[0], old_rate_card, 0, 0, 1, 2, 3, 4, None) == {
        0,
        1,
        2,
        3,
        4,
        None,
    }
    trims[1]["model_price"] = 80
    new_rate_card = RateCard(
        catalog(*trims),
        rates({"series": "A"}, {"series": "B"}, {"series": "B", "province": "South"}),
    )
    assert run_update(RUN_DATES[1], new_rate_card, 0, 1, 2, 3, 5, None) == {1, 2, 3, 5}
    version = kept.store.pinned().version
    assert (
        run_update(RUN_DATES[2], new_rate_card, 0, 1, 2, 3, 5, None) == set()
        and kept.store.pinned().version == version
    )
    assert set(
        to_multiset(
            kept.read().filter(F.col("scored_on") == RUN_DATES[0]), "select_model_id"
        )
    ) == {0, None}


def test_rate_change_triggers_rescoring_after_failed_update(kept):
    new_rate_card = RateCard(catalog({}), rates({"base_ratio": 0.5}))
    kept.update(make_requests_df(1), RUN_DATES[0], RateCard(catalog({}), rates({})))
    with pytest.raises(Exception, match="broken"):
        kept.update(
            make_requests_df(1),
            RUN_DATES[1],
            new_rate_card,
            lambda df: new_rate_card(df).filter("boolean(raise_error('broken'))"),
        )
    assert kept.update(make_requests_df(1), RUN_DATES[1], new_rate_card) == 1
    assert_rows(kept.read().select("fb"), (42,))


def test_retention_curves_interpolate_medians_and_clamp_out_of_range_ages(
    spark, tmp_path
):
    age_price_pairs = [(1.0, 70), (1.9, 90), (3.2, 40), (3.3, 40), (3.4, 10)]
    listings_df = make_clean_listings(
        *({"user_years": age, "quotes": price} for age, price in age_price_pairs),
        {"province": None},
    )
    retention_curves.save_curves(listings_df, str(tmp_path))
    setup = setup_with_model_files(spark, retention_curves.load_curves, str(tmp_path))
    model = FunctionModel(
        catalog({}, {"id_che300": 2, "series": "Other"}),
        retention_curves.price_by_curves,
        setup,
    )
    requests = [(1, date(2018 - age, 1, 1), age, date(2018, 1, 1)) for age in (0, 1, 9)]
    requests += [
        (1, date(2017, 1, 1), 2, date(2019, 1, 1)),
        (1, None, 5, RUN_DATES[0]),
        (2, RUN_DATES[0], 6, RUN_DATES[0]),
    ]
    assert_rows(
        model(make_df(REQUEST_DDL, requests)).select(
            "select_mile", "province", "fb", "pm"
        ),
        *[
            (0, "North", 80, 72),
            (1, "North", 80, 72),
            (2, "North", 70, 63),
            (9, "North", 40, 36),
        ],
        *[(5, None, None, None), (6, None, None, None)],
    )


def test_compare_models_uses_median_error_on_common_sales():
    sales_df = make_df(
        "series string, deal_price double, second double, first double",
        [
            ("A", 100, 150, 100),
            ("A", 100, 100, 150),
            ("A", 100, None, 900),
            (None, 100, 50, 75),
            ("B", 100, None, 1),
        ],
    )
    assert_rows(
        compare_models(sales_df, ["series"], ["second", "first"], F.col("second") > 0),
        ("A", 3, 2, 0.25, 0.25, "second"),
        (None, 1, 1, 0.5, 0.25, "first"),
        ("B", 1, 0, None, None, None),
    )
