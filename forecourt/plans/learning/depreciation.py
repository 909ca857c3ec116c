"""Interpretable models of depreciation per series and of the price effects of province and site."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import series_lines
from forecourt.models.price_factors import price_factors
from forecourt.models.retention_curves import save_curves
from forecourt.models.robust_lines import fit_robust_lines
from forecourt.models.scoring import AUCTION_FACTOR
from forecourt.models.segments import segment_series, compute_series_features
from forecourt.models.series_lines import SeriesLineModel
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, value_cars
from forecourt.schemas import TRIM_CATALOG
from forecourt.sources.store import read_table
from forecourt.workspace import make_scratch_path


def fit_price_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save a linear regression of retention on age and mileage for each series."""
    return series_lines.train_lines(
        read_clean(spark, data_dir, run_date),
        model_dir or make_scratch_path(spark, "model"),
    )


def province_price_offsets(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Fit and save the per-series regressions along with each province's offset from them."""
    return series_lines.train(
        read_clean(spark, data_dir, run_date),
        model_dir or make_scratch_path(spark, "model"),
    )


def retention_curves(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Save each series' median retention by age and province as price model artifacts."""
    return save_curves(
        read_clean(spark, data_dir, run_date),
        model_dir or make_scratch_path(spark, "model"),
    )


def fitted_car_valuation(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
    auction_factor: float = AUCTION_FACTOR,
) -> DataFrame:
    """Train a model on this week's market data, save and reload it, and use it to value all cars."""
    model_dir = model_dir or make_scratch_path(spark, "model")
    series_lines.train(read_clean(spark, data_dir, run_date), model_dir)
    model = SeriesLineModel.load(
        spark, model_dir, read_table(spark, data_dir, TRIM_CATALOG), auction_factor
    )
    return value_cars(spark, data_dir, run_date, model)


def price_model_walk_forward(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the per-series regressions' error for each month of the year to date, training on prior months."""
    months = [date(run_date.year, month, 1) for month in range(1, run_date.month + 1)]
    return series_lines.evaluate_walk_forward(
        read_clean(spark, data_dir, run_date), months
    )


def robust_depreciation_fit(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit a robust regression on age and mileage for each series, limiting the influence of price outliers."""
    return fit_robust_lines(read_clean(spark, data_dir, run_date))


def market_price_factors(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the premium or discount for the same car in each province and on each site."""
    return price_factors(read_clean(spark, data_dir, run_date))


def series_segments(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Cluster series into four segments by price, depreciation and usage, as peer groups for sparse series."""
    return segment_series(
        compute_series_features(read_clean(spark, data_dir, run_date))
    )
