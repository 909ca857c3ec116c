"""Test operators that avoid pairwise joins and per-ad windows on dense inputs, against reference SQL that uses both."""

import random
import re
from datetime import date, datetime, timedelta

import pytest

from forecourt import schemas
from forecourt.operators import ads
from forecourt.operators.components import connected_components
from forecourt.operators.cross_posting import group_cross_posts
from forecourt.operators.neighbours import estimate_knn_prices
from forecourt.operators.requests import parse_requests
from forecourt.plans.ads import history
from forecourt.plans.inputs import read_clean
from forecourt.sources.store import read_tables
from forecourt.statements import load_sql
from tests.comparison import assert_same_rows, run_sql, write_tables
from tests.rows import (
    RUN_DATE,
    to_multiset,
    catalog,
    make_clean_listings,
    make_df,
    listings,
)

pytestmark = pytest.mark.usefixtures("spark")

START = datetime(2018, 1, 1)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_price_history_matches_sql_with_many_changes_per_day(spark, tmp_path):
    rng = random.Random(1)
    observations = (
        {
            "color": rng.choice(["red", None]),
            "update_time": START + timedelta(hours=rng.randrange(24 * 90)),
            "quotes": rng.choice([50, 50, 50, 51, 52]),
        }
        for _ in range(1200)
    )
    folder = write_tables(tmp_path, listings=listings(*observations))
    assert_same_rows(
        history.ad_price_history(spark, folder),
        run_sql(folder, load_sql("ad_price_history")),
    )


def test_survival_curve_treats_active_ads_as_censored():
    spans = {
        1: (date(2018, 8, 8), 10),
        2: (date(2018, 8, 9), 10),
        3: (date(2018, 1, 1), 20),
    }
    df = make_clean_listings(
        *(
            {
                "mile": ad_id,
                "update_time": datetime(*first_seen.timetuple()[:3])
                + timedelta(days=days),
            }
            for ad_id, (first_seen, duration) in spans.items()
            for days in (0, duration)
        )
    )
    curve = sorted(
        to_multiset(
            ads.compute_survival_curve(df, RUN_DATE),
            "days_listed",
            "at_risk",
            "ended",
            "still_listed",
        )
    )
    assert curve == [(10, 3, 1, pytest.approx(2 / 3)), (20, 1, 1, 0)]


def test_connected_components_of_long_chain_star_and_self_loop():
    chain = [(node, node + 1) for node in range(100)]
    star = [(1000, node) for node in range(1001, 1200)]
    labels_df = connected_components(
        make_df("source bigint, target bigint", [*chain, *star, *star, (5000, 5000)])
    )
    members = {}
    for node, component in labels_df.collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        list(range(101)),
        list(range(1000, 1200)),
        [5000],
    ]


def test_cross_posts_link_within_both_tolerances_and_only_across_platforms():
    def make_ad(platform, mile, **offset):
        return {
            "car_platform": platform,
            "mile": mile,
            "update_time": START + timedelta(**offset),
        }

    linked = [
        make_ad("b", 5.0, hours=0),
        make_ad("a", 5.1, hours=336),
        make_ad("b", 5.2, hours=672),
    ]
    unlinked = [
        make_ad("a", 5.31, hours=672),
        make_ad("c", 5.2, hours=1008, microseconds=1),
        make_ad("b", 4.95, hours=0),
    ]
    cars_df = group_cross_posts(
        make_clean_listings(*linked, *unlinked, {"color": None})
    )
    expected = {
        ("b", 5.0, 3): 3,
        ("a", 5.31, 1): 1,
        ("c", 5.2, 1): 1,
        ("b", 4.95, 1): 1,
    }
    assert to_multiset(cars_df, "lead_platform", "lead_mile", "car_ads") == expected


def test_sparse_edges_yield_same_components_as_all_pairs(spark, tmp_path):
    """Each vehicle has one cluster of ads per platform, spaced so that clusters are barely within linking tolerance."""
    rng = random.Random(2)
    rows = []
    for vehicle_id in range(400):
        for platform in "ab" if vehicle_id % 2 else "abc":
            base_mile = rng.uniform(5, 5.25)
            base_hour = rng.uniform(0, 840)
            slope_sign = rng.choice([-1, 1])
            for _ in range(rng.choice([1, 4, 12])):
                offset = rng.uniform(-1, 1)
                hours = base_hour + 130 * slope_sign * offset + rng.gauss(0, 15)
                rows.append(
                    {
                        "id_che300": vehicle_id,
                        "car_platform": platform,
                        "mile": base_mile + 0.04 * offset,
                        "update_time": START + timedelta(hours=hours),
                    }
                )
    folder = write_tables(tmp_path, listings=listings(*rows))
    assert_same_rows(
        history.cross_posted_cars(spark, folder),
        run_sql(folder, load_sql("cross_posted_cars")),
    )


@pytest.mark.parametrize("points_per_cell", [4, 10_000], ids=["deep grid", "one grid"])
def test_knn_prices_match_sql_with_ties_clusters_and_outlier_requests(
    spark, tmp_path, points_per_cell
):
    rng = random.Random(3)
    clustered = [
        {
            "user_years": rng.randrange(290, 310) / 100,
            "mile": rng.randrange(45, 55) / 10,
        }
        for _ in range(600)
    ]
    scattered = [
        {"user_years": rng.uniform(0.1, 9.9), "mile": rng.uniform(0.1, 49)}
        for _ in range(300)
    ]
    sparse_series = [{"series": "Few", "mile": mile} for mile in (1, 1, 40)]
    requests = [
        (trim_id, reg_date, mile, "2018-09-18")
        for trim_id in range(1, 7)
        for reg_date in ("2015-09-19", "2012-01-01", "1899-12-31", "2030-01-01")
        for mile in ("5", "4.95", "-1", "30", "65000", "NA")
    ]
    trims = [
        {"model_price": None},
        {"series": "Few"},
        {"series": "Unlisted"},
        {"series": None},
        {},
    ]
    folder = write_tables(
        tmp_path,
        listings=listings(*clustered, *scattered, *sparse_series, {"series": None}),
        trim_catalog=catalog(
            *(
                {"id_che300": trim_id, **trim}
                for trim_id, trim in enumerate(trims, start=1)
            )
        ),
        adhoc_requests=make_df(schemas.ADHOC_REQUESTS.ddl, requests + requests[:3]),
    )
    raw_df, catalog_df = read_tables(
        spark, folder, schemas.ADHOC_REQUESTS, schemas.TRIM_CATALOG
    )
    listings_df = read_clean(spark, folder, RUN_DATE)
    result_df = estimate_knn_prices(
        parse_requests(raw_df).dropna(),
        catalog_df,
        listings_df,
        points_per_cell=points_per_cell,
    )
    assert_same_rows(result_df, run_sql(folder, load_sql("nearest_comparables_value")))


def test_knn_partition_count_scales_with_request_count(spark, nothing_is_small):
    num_tasks = spark.sparkContext.defaultParallelism + 3
    dates = (
        "DATE '2015-09-19' AS select_regdate",
        "DATE '2018-09-18' AS select_partition_month",
    )
    requests_df = spark.range(num_tasks * 10_000).selectExpr(
        "1L AS select_model_id", "id / 1e4 AS select_mile", *dates
    )
    plan = get_executed_plan(
        estimate_knn_prices(requests_df, catalog({}), make_clean_listings({}))
    )
    window_partition_counts = re.findall(
        r"Window .*?hashpartitioning\(ask#\w+, (\d+)\)", plan, re.DOTALL
    )
    assert set(window_partition_counts) == {str(num_tasks)}


def test_spells_sort_by_ad_hash_and_split_at_gap_across_unix_epoch():
    times = [
        datetime(1970, 1, 1) + timedelta(hours=hours)
        for hours in (-400, -360, 360, 1079)
    ]
    listings_df = listings(
        *(
            {"update_time": time, "quotes": quotes}
            for time in times
            for quotes in (50, 40)
        )
    )
    exprs = (
        "update_time AS first_seen",
        "update_time AS last_seen",
        "quotes AS first_quotes",
        "quotes AS last_quotes",
    )
    spells_df = ads.merge_spells(
        listings_df.selectExpr(*ads.AD_KEY, *exprs, "1 AS updates")
    )
    assert set(re.findall(r"Sort \[(\w+)", get_executed_plan(spells_df))) == {"ad_hash"}
    assert to_multiset(spells_df.drop(*ads.AD_KEY)) == {
        (*times[:2], 4, 40, 40): 1,
        (*times[2:], 4, 40, 40): 1,
    }


def test_edge_generation_shuffles_vehicle_attributes_once(
    monkeypatch, nothing_is_small
):
    plans = []

    def spy_connected_components(edges_df):
        plans.append(get_executed_plan(edges_df))
        return connected_components(edges_df)

    monkeypatch.setattr(
        "forecourt.operators.cross_posting.connected_components",
        spy_connected_components,
    )
    cars_df = group_cross_posts(
        make_clean_listings(
            {}, {"car_platform": "b"}, {"car_platform": "b", "color": "red"}
        )
    )
    assert to_multiset(cars_df, "color", "car_ads") == {("white", 2): 2, ("red", 1): 1}
    assert len(re.findall(r"Exchange hashpartitioning\(.*color", plans[0])) == 1


def test_ads_a_full_grid_row_apart_in_time_are_not_linked():
    delays = {"a": 0, "b": 1, "c": 2**16}
    rows = (
        {"car_platform": site, "update_time": START + timedelta(seconds=delay)}
        for site, delay in delays.items()
    )
    cars_df = group_cross_posts(
        make_clean_listings(*rows), time_tolerance=timedelta(seconds=1)
    )
    assert to_multiset(cars_df, "car_platform", "car_ads") == {
        ("a", 2): 1,
        ("b", 2): 1,
        ("c", 1): 1,
    }
