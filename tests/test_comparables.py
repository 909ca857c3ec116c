from datetime import date, datetime

import numpy as np
import pytest

from forecourt.operators import comparables, evidence, supply
from forecourt.operators.asking_prices import age_band
from forecourt.plans.inputs import read_market
from forecourt.plans.market import samples
from forecourt.schemas import LOADED_LISTINGS, PROJECT_CONFIG
from forecourt.sources.store import FolderStore
from tests.rows import (
    RUN_DATE,
    to_multiset,
    catalog,
    make_clean_listings,
    make_df,
    listings,
    make_config_for_trims,
)

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def market():
    """Return listings and config. With min_count=2, trims 1, 2 and 7 have too few listings, 5 has two and 9 has none."""
    rows = [
        (1, "2016 A", "AT", "2016"),
        (2, "2016 B", "AT", "2016"),
        (3, "2016 C", "AT", "2016"),
        (4, "2016 D", "MT", "2016"),
        (5, "2015 E", "AT", "2015"),
        (5, "2015 E", "AT", "2015"),
        (6, "2015 F", "AT", "2015"),
        (7, "next G", "AT", "2017"),
        (8, "2016 H", "AT", " 2016"),
        (None, "2014 I", "AT", "2014"),
    ]
    df = make_clean_listings(
        *(
            dict(zip(("id_che300", "model_name", "auto", "model_year"), row))
            for row in rows
        )
    )
    return df, make_config_for_trims(1, 1, 2, 5, 7, 9, None)


def test_listing_appears_once_as_exact_match_and_once_per_widened_group(market):
    assert to_multiset(comparables.comparables(*market, min_count=2), "id_che300") == {
        1: 3,
        2: 3,
        3: 2,
        5: 2,
        7: 1,
    }


def test_distinct_comparables_include_selection_reason(market):
    result_df = comparables.get_distinct_comparables(*market, min_count=2)
    assert to_multiset(result_df, "id_che300", "chosen_as", "thin_groups") == {
        (1, "exact", 2): 1,
        (2, "exact", 2): 1,
        (3, "widened", 2): 1,
        (5, "exact", 0): 2,
        (7, "exact", 0): 1,
    }


def test_price_bands_deduplicate_exact_and_widened_matches(market):
    bands_df = comparables.compute_price_bands(*market, min_count=2)
    expected = {("2016 A", 1, 3), ("2016 B", 1, 3), ("2015 E", 2, 2), ("next G", 1, 1)}
    assert set(to_multiset(bands_df, "model_name", "cou", "sample_rows")) == expected


def test_supply_covers_all_trims_of_configured_series_and_excludes_null_series():
    df = make_clean_listings(
        {},
        {"id_che300": 2, "province": None},
        {"series": None},
        {"id_che300": 3, "series": "Other"},
    )
    counts_df = supply.province_supply(df, make_config_for_trims(1))
    assert set(to_multiset(counts_df, "series", "province", "count_n")) == {
        ("Line", "North", 1),
        ("Line", None, 1),
    }


def test_age_bands_include_upper_bound():
    expected_bands = {0: None, 0.75: 1, 0.76: 2, 9.75: 13, 10: 14, 10.01: None}
    ages_df = make_df("user_years double", ((age,) for age in expected_bands))
    assert dict(ages_df.select("user_years", age_band()).collect()) == expected_bands


def test_stepwise_widening_stops_at_first_step_meeting_min_count():
    df = make_clean_listings(
        {},
        {"id_che300": 2, "quotes": 20},
        {"id_che300": None, "model_year": " 2013", "quotes": 80},
    )
    catalog_df = catalog(
        {}, {"id_che300": 3, "auto": None}, {"id_che300": 4, "model_year": "2008"}
    )
    widened_df = evidence.stepwise_widening(
        df, make_config_for_trims(1, 3, 4, 99), catalog_df, min_count=3
    )
    assert set(to_multiset(widened_df)) == {
        (1, 3, True, 3, 0.5),
        (3, 6, False, 0, None),
        (4, 6, False, 1, 0.8),
    }


def test_written_changes_include_duplicate_counts(spark, tmp_path):
    expiring = {"update_time": datetime(2017, 9, 5), "quotes": 40}
    late_duplicate = {"load_time": datetime(2018, 8, 28)}
    store = FolderStore(spark, str(tmp_path))
    store.replace(LOADED_LISTINGS, listings({}, expiring, late_duplicate))
    store.replace(PROJECT_CONFIG, make_config_for_trims(1))
    summary_df = samples.comparables_changes(
        spark, store.folder, RUN_DATE, date(2018, 8, 28), store.folder
    )
    assert set(to_multiset(summary_df)) == {("Line", 2, 2, 2)}
    changes_df = spark.read.parquet(f"{tmp_path}/changed_comparables.parquet")
    assert set(to_multiset(changes_df, "quotes", "change", "copies")) == {
        (40, "removed", 2),
        (50, "added", 2),
    }


def test_sample_is_full_size_unbiased_and_weighted(spark, rough_dir):
    population_df = comparables.get_exact_comparables(
        *read_market(spark, rough_dir, RUN_DATE)
    ).distinct()
    sample_df = samples.comparable_sample(spark, rough_dir)
    assert to_multiset(sample_df, *population_df.columns) <= to_multiset(population_df)

    population_by_trim, sample_by_trim = (
        df.toPandas().groupby("id_che300") for df in (population_df, sample_df)
    )
    assert population_by_trim.size().max() > 2 * 800 + 200
    assert sample_by_trim.size().equals(population_by_trim.size().clip(upper=800))
    assert np.allclose(sample_by_trim["weight"].sum(), population_by_trim.size())
    tolerance = 5 * population_by_trim["quotes"].std(ddof=0) / np.sqrt(800) + 1e-9
    assert (
        (sample_by_trim["quotes"].mean() - population_by_trim["quotes"].mean()).abs()
        <= tolerance
    ).all()


def test_sample_depends_on_seed_but_not_on_partitioning():
    df = make_clean_listings(*({"mile": 1 + step / 100} for step in range(500)))

    def draw_sample(source_df, seed):
        return to_multiset(
            evidence.sample_per_trim(source_df, make_config_for_trims(1), seed, size=10)
        )

    assert (
        draw_sample(df, 1)
        == draw_sample(df.union(df).repartition(7), 1)
        != draw_sample(df, 2)
    )
