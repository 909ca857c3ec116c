"""Test model fits against direct solutions and optimality conditions, and predictions against held-out prices."""

from datetime import date, datetime
from itertools import product
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from forecourt.models import robust_lines, segments
from forecourt.models.asking_price import AskingPriceModel
from forecourt.models.deal_price import DealPriceModel
from forecourt.models.price_factors import price_factors
from forecourt.models.robust_lines import HUBER_DELTA, fit_robust_lines
from forecourt.models.series_lines import fit_series_lines
from forecourt.plans.inputs import read_clean
from forecourt.plans.learning import depreciation, prediction
from forecourt.plans.market.reports import clipped_trim_prices
from forecourt.plans.valuation.tables import score_requests
from tests.rows import RUN_DATE, to_multiset, catalog, make_clean_listings, make_df

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def market(spark, rough_dir):
    return read_clean(spark, rough_dir, RUN_DATE).toPandas()


def test_linear_fit_recovers_coefficients_and_uses_intercept_only_when_singular():
    usage_by_series = {
        "plane": [(1, 2), (2, 9), (4, 3)],
        "one age": [(0.1, 2), (0.1, 4), (0.1, 9)],
        "in step": [(1, 2), (2, 4), (3, 6)],
        None: [(1, 2)],
    }
    listings_df = make_clean_listings(
        *(
            {
                "series": series,
                "user_years": age,
                "mile": mileage,
                "quotes": 90 - 10 * age - mileage,
            }
            for series in usage_by_series
            for age, mileage in usage_by_series[series]
        )
    )
    assert set(to_multiset(fit_series_lines(listings_df))) == {
        ("plane", 3, 0.9, -0.1, -0.01, False),
        ("one age", 3, 0.84, 0, 0, True),
        ("in step", 3, 0.66, 0, 0, True),
    }


def assert_minimizes_huber_loss(fits_df, listings_pdf):
    """Check each fit's Huber loss and gradient. The loss is convex, so a zero gradient means the fit is optimal."""
    groups = {
        series: group
        for series, group in listings_pdf.groupby("series")
        if len(group) >= 30
    }
    fits = fits_df.collect()
    assert sorted(fit.series for fit in fits) == sorted(groups)
    for series, row_count, *coefficients, loss in fits:
        group = groups[series]
        design_matrix = np.column_stack(
            [np.ones(row_count), group["user_years"], group["mile"]]
        )
        residual = group["quotes_p"].to_numpy() - design_matrix @ coefficients
        abs_residual = np.abs(residual)
        losses = np.where(
            abs_residual <= HUBER_DELTA,
            abs_residual**2 / 2,
            HUBER_DELTA * (abs_residual - HUBER_DELTA / 2),
        )
        assert loss == pytest.approx(losses.sum(), rel=1e-9, abs=1e-15)
        assert (
            np.abs(design_matrix.T @ residual.clip(-HUBER_DELTA, HUBER_DELTA)).max()
            / row_count
            < 1e-6
        )


def test_robust_fit_converges_in_few_iterations_on_market_data(
    spark, rough_dir, market
):
    with patch.object(
        robust_lines, "_step_sums", wraps=robust_lines._step_sums
    ) as step_sums_spy:
        assert_minimizes_huber_loss(
            depreciation.robust_depreciation_fit(spark, rough_dir), market
        )
    assert step_sums_spy.call_count <= 8


def test_robust_fit_handles_outliers_and_degenerate_series():
    rng = np.random.default_rng(4)
    age = rng.uniform(1, 5, 400)
    mileage = rng.uniform(1, 20, 400)
    noisy_prices = np.where(
        rng.random(400) < 0.05, 7, 85 - 6 * age - mileage + rng.normal(0, 2, 400)
    )
    columns_by_series = {
        "mistyped": (age, mileage, noisy_prices),
        "two camps": (age, mileage, np.where(rng.random(400) < 0.45, 10, 90)),
        "one age": (np.full(400, 0.1), mileage, 70 - mileage),
        "in step": (age, 2 * age, 80 - 7 * age),
        "one point": (np.full(400, 3.3), np.full(400, 7.7), np.full(400, 40)),
    }
    listings_df = make_clean_listings(
        *(
            dict(
                zip(("user_years", "mile", "quotes"), map(float, values)), series=series
            )
            for series, columns in columns_by_series.items()
            for values in zip(*columns)
        )
    )
    assert_minimizes_huber_loss(fit_robust_lines(listings_df), listings_df.toPandas())


def assert_ridge_solution(factors_df, listings_pdf):
    listings_pdf = listings_pdf.dropna(subset=["id_che300", "province", "car_platform"])
    dummies = pd.get_dummies(
        listings_pdf[["province", "car_platform"]], prefix_sep="=", dtype=float
    )
    training_pdf = dummies.assign(value=np.log(listings_pdf["quotes_p"]))
    demeaned = (
        training_pdf
        - training_pdf.groupby(
            [listings_pdf["id_che300"], listings_pdf["user_years"] // 1]
        ).transform("mean")
    ).to_numpy()
    design_matrix = demeaned[:, :-1]
    target = demeaned[:, -1]
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + np.eye(design_matrix.shape[1]),
        design_matrix.T @ target,
    )
    actual = {
        f"{attribute}={level}": values
        for attribute, level, *values in factors_df.collect()
    }
    assert actual == {
        name: pytest.approx([dummies[name].sum(), np.exp(effect)], rel=1e-8)
        for name, effect in zip(dummies, effects)
    }


def test_market_price_factors_match_ridge_solution(spark, rough_dir, market):
    assert_ridge_solution(depreciation.market_price_factors(spark, rough_dir), market)


@pytest.mark.parametrize(
    "max_direct_levels", [512, 2], ids=["direct", "conjugate gradients"]
)
def test_price_factors_control_for_trim_mix(max_direct_levels):
    expensive_listings = [{"quotes": 80}] * 30 + [
        {"quotes": 80, "province": "a"},
        {"quotes": 88, "car_platform": "b"},
    ] * 3
    cheap_listings = [{"id_che300": 2, "quotes": 20, "province": "a"}] * 30 + [
        {"id_che300": 2, "quotes": 20}
    ] * 3
    listings_df = make_clean_listings(
        *expensive_listings,
        *cheap_listings,
        {"id_che300": 3, "province": "Island"},
        {"province": None},
    )
    factors_df = price_factors(listings_df, max_direct_levels)
    assert_ridge_solution(factors_df, listings_df.toPandas())
    province_factors = factors_df.where("attribute = 'province'").collect()
    assert [row.price_factor for row in province_factors] == pytest.approx(
        [1] * 3, abs=0.01
    )


def assert_segments_converged(segments_pdf):
    """Assert that each series is assigned to its nearest centroid and return the within-cluster sum of squares."""
    features = segments_pdf[list(segments.FEATURES)]
    points = ((features - features.mean()) / features.std(ddof=0)).fillna(0)
    centroids = points.groupby(segments_pdf["segment"]).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids["log_price"].is_monotonic_increasing
    )
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (squared_distances.argmin(axis=1) + 1 == segments_pdf["segment"]).all()
    return squared_distances.min(axis=1).sum()


def test_market_segments_have_expected_features_and_converge(spark, rough_dir, market):
    segments_pdf = (
        depreciation.series_segments(spark, rough_dir)
        .toPandas()
        .set_index("series")
        .sort_index()
    )
    sums = market.assign(
        size=1, price=np.log(market["model_price"]), loss=-np.log(market["quotes_p"])
    )
    sums = sums.groupby("series").sum(numeric_only=True).query("size >= 30")
    expected = [
        sums["price"] / sums["size"],
        sums["loss"] / sums["user_years"],
        sums["mile"] / sums["user_years"],
    ]
    assert np.allclose(segments_pdf[list(segments.FEATURES)], np.column_stack(expected))
    assert_segments_converged(segments_pdf)


def make_features_df(points):
    ddl = ", ".join(
        ["series string", *(f"{name} double" for name in segments.FEATURES)]
    )
    return make_df(ddl, ((str(index), *point) for index, point in enumerate(points)))


def test_segments_match_brute_force_optimum():
    points = np.random.default_rng(5).normal(size=(8, 3))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    membership = (
        np.array(list(product(range(4), repeat=8)))[:, None, :] == np.arange(4)[:, None]
    )
    between_cluster_ss = (
        ((membership @ points) ** 2).sum(axis=2) / membership.sum(axis=2).clip(1)
    ).sum(axis=1)
    segments_pdf = segments.segment_series(make_features_df(points.tolist())).toPandas()
    assert assert_segments_converged(segments_pdf) == pytest.approx(
        (points**2).sum() - between_cluster_ss.max()
    )


def test_segmentation_separates_small_distant_clusters_in_imbalanced_data():
    sizes = [6000, 4, 3, 2]
    centroids = [[0, 0, 0], [1, 9, 0], [2, 0, 9], [9, 0, 0]]
    points = np.repeat(centroids, sizes, axis=0) + np.random.default_rng(6).normal(
        0, 0.01, (sum(sizes), 3)
    )
    segments_pdf = segments.segment_series(make_features_df(points.tolist())).toPandas()
    assert_segments_converged(segments_pdf)
    assert segments_pdf.groupby("segment").size().tolist() == sizes


def test_segment_count_is_capped_by_distinct_feature_vectors():
    segments_df = segments.segment_series(
        make_features_df([(3, 0.1, 2), (1, 0.1, 2), (3, 0.1, 2)])
    )
    assert dict(segments_df.select("series", "segment").collect()) == {
        "0": 2,
        "1": 1,
        "2": 2,
    }


def median_relative_error(predicted, actual):
    return (predicted / actual - 1).abs().median()


def test_asking_price_model_outperforms_age_band_baseline(spark, rough_dir, market):
    result_pdf = prediction.asking_price_model(spark, rough_dir).toPandas()
    training_pdf = market[market["update_time"] < "2018-08-01"]
    band_means = training_pdf.groupby(np.ceil(training_pdf["user_years"] / 0.75))[
        "quotes_p"
    ].mean()
    baseline = result_pdf["model_price"] * np.ceil(result_pdf["user_years"] / 0.75).map(
        band_means
    )
    assert (
        len(result_pdf) == len(market) - len(training_pdf)
        and np.isfinite(result_pdf["predicted"]).all()
    )
    assert median_relative_error(
        result_pdf["predicted"], result_pdf["quotes"]
    ) <= 0.7 * median_relative_error(baseline, result_pdf["quotes"])


def test_prediction_intervals_are_narrow_with_80_percent_coverage(
    spark, rough_dir, market
):
    result_pdf = prediction.asking_price_intervals(spark, rough_dir).toPandas()
    p10, p90 = market.loc[market["update_time"] < "2018-08-01", "quotes_p"].quantile(
        [0.1, 0.9]
    )
    assert (
        np.isfinite(result_pdf[["low", "high"]]).all(axis=None)
        and (result_pdf["low"] <= result_pdf["high"]).all()
    )
    assert (
        0.73
        <= result_pdf["quotes"].between(result_pdf["low"], result_pdf["high"]).mean()
        <= 0.87
    )
    assert (
        (result_pdf["high"] - result_pdf["low"]) / result_pdf["model_price"]
    ).mean() <= (p90 - p10) / 3


def test_saved_model_scores_unseen_listings_without_label_columns(tmp_path):
    AskingPriceModel(str(tmp_path)).fit_with_ranges(make_clean_listings(*[{}] * 50))
    categorical_cols = ["series", "province", "color", "car_platform"]
    unseen = [
        dict.fromkeys([*categorical_cols, "id_che300"]),
        dict.fromkeys(categorical_cols, "new"),
        {"update_time": datetime(2030, 1, 1)},
    ]
    result_pdf = (
        AskingPriceModel(str(tmp_path))
        .predict_ranges(make_clean_listings(*unseen).drop("quotes", "quotes_p"))
        .toPandas()
    )
    assert np.allclose(
        result_pdf[["low", "predicted", "high"]], np.full((3, 3), 50), rtol=0.01
    )


def test_deal_price_model_outperforms_auction_price_baseline(spark, rough_dir):
    result_pdf = prediction.deal_price_model(spark, rough_dir).toPandas()
    assert len(result_pdf) >= 200 and result_pdf[
        "select_partition_month"
    ].min() >= date(2018, 6, 1)
    assert (
        np.isfinite(result_pdf["predicted"]).all()
        and (result_pdf["predicted"] > 0).all()
    )
    baseline_error = median_relative_error(
        result_pdf["pm_price"] * 10_000, result_pdf["deal_price"]
    )
    assert (
        median_relative_error(result_pdf["predicted"], result_pdf["deal_price"])
        <= 0.85 * baseline_error
    )


def test_deal_price_model_predicts_without_valid_cost_or_label(tmp_path):
    ddl = "pm_price double, cost double, detection_level string, series string, odometer double, select_mile double"
    model = DealPriceModel(str(tmp_path))
    model.fit(
        make_df(ddl, [(10, 100_000, "A", "Line", 5, 5)] * 100).withColumn(
            "deal_price", F.lit(110_000.0)
        )
    )
    cars_df = make_df(
        ddl, ((10, cost, None, None, None, None) for cost in (100_000, None, 0, -5, 9))
    )
    actual = dict(model.predict(cars_df).select("cost", "predicted").collect())
    assert actual == pytest.approx(
        {100_000: 110_000, None: 100_000, 0: 100_000, -5: 100_000, 9: 100_000},
        rel=0.001,
    )


def test_market_model_covers_all_requests_and_approximates_rate_card(spark, small_dir):
    request_keys = ["car_id", "select_model_id", "select_partition_month"]
    predictions_df, baseline_df = (
        query(spark, small_dir)
        for query in (prediction.market_model_predictions, score_requests)
    )
    assert predictions_df.dtypes == baseline_df.dtypes
    assert predictions_df.where(
        "(province IS NULL) != (fb IS NULL) OR abs(pm - 0.9 * fb) > 1e-9"
    ).isEmpty()
    predicted_means, baseline_means = (
        df.toPandas().groupby(request_keys, dropna=False)["fb"].mean()
        for df in (predictions_df, baseline_df)
    )
    assert predicted_means.index.equals(baseline_means.index)
    assert median_relative_error(predicted_means, baseline_means) < 0.2


def test_market_model_approximates_median_of_comparable_listings(spark, data_dir):
    predictions = (
        prediction.market_model_predictions(spark, data_dir)
        .dropna(subset="fb")
        .toArrow()
    )
    listings = read_clean(spark, data_dir, RUN_DATE).toArrow()
    with duckdb.connect() as connection:
        connection.register("learned", predictions).register("market", listings)
        errors = connection.sql("""
            SELECT avg(error) FROM (
                SELECT select_model_id, abs(fb / median(quotes) - 1) AS error
                FROM (SELECT *, row_number() OVER () AS line FROM learned) l JOIN market m
                  ON id_che300 = select_model_id AND l.province = m.province AND abs(mile - select_mile) <= 2
                 AND abs(user_years - (select_partition_month - select_regdate) / 365) <= 0.5
                GROUP BY line, select_model_id, fb HAVING count(*) >= 5)
            GROUP BY select_model_id
            """).fetchall()
    assert len(errors) >= 10 and np.median(errors) <= 0.065


def test_market_model_scores_exactly_the_given_provinces_with_null_series(tmp_path):
    model = AskingPriceModel(str(tmp_path))
    model.fit(make_clean_listings(*[{}] * 50, {"province": "Nrth"}))
    trims_df = catalog({"id_che300": 2, "series": None})
    provinces_df = make_df("province string", [("North",), ("New",), ("New",)])
    ddl = "select_model_id bigint, select_regdate date, select_mile double, select_partition_month date"
    predictions_df = model.price_model(trims_df, provinces_df)(
        make_df(
            ddl, ((2, date(2015, 9, 1), mileage, RUN_DATE) for mileage in (5, None))
        )
    )
    assert to_multiset(predictions_df.select("province", F.round("fb"))) == {
        ("North", 50): 1,
        ("New", 50): 1,
        (None, None): 1,
    }


@pytest.mark.parametrize(
    "query",
    [
        clipped_trim_prices,
        depreciation.robust_depreciation_fit,
        depreciation.market_price_factors,
        depreciation.series_segments,
        prediction.asking_price_intervals,
        prediction.deal_price_model,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
