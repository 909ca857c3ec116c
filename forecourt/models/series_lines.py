"""A price model trained on market listings: a linear regression per series, and an offset per province.

The least-squares fit on age and mileage has a closed form in a series' means and covariances, so fitting
takes one pass with partial aggregation, regardless of series size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import date_array, month_of
from forecourt.functions.numbers import clamp, round_half_up
from forecourt.models.scoring import (
    AUCTION_FACTOR,
    RETENTION_LIMITS,
    add_trim_details,
    expand_by_province,
    price_columns,
    request_age,
)
from forecourt.schemas import Table
from forecourt.sources.store import FolderStore
from forecourt.workspace import prepare_lookup_for_join

SERIES_LINES = Table(
    "series_lines",
    "series string, listings bigint, intercept double, age_slope double, mile_slope double, singular boolean",
)
PROVINCE_OFFSETS = Table(
    "province_offsets", "province string, listings bigint, ratio_offset double"
)
LOCAL_LINES = Table(
    "local_lines",
    "series string, province string, intercept double, age_slope double, mile_slope double, ratio_offset double",
)

_DIGITS = 6
_MAX_SQUARED_CORRELATION = 0.999999
# Moment columns use single-letter aliases: a for age, m for mileage, r for retention.
_VARIABLES = {"a": "user_years", "m": "mile", "r": "quotes_p"}
_COVARIANCES = ("aa", "am", "mm", "ar", "mr")


def _compute_moments(clean: DataFrame, *extra_keys: Column) -> DataFrame:
    return (
        clean.dropna(subset="series")
        .groupBy("series", *extra_keys)
        .agg(
            F.count("*").alias("listings"),
            *(F.avg(column).alias(alias) for alias, column in _VARIABLES.items()),
            *(
                F.covar_pop(_VARIABLES[x], _VARIABLES[y]).alias(x + y)
                for x, y in _COVARIANCES
            ),
            *(F.min(_VARIABLES[x]).alias(f"{x}_min") for x in "am"),
            *(F.max(_VARIABLES[x]).alias(f"{x}_max") for x in "am"),
        )
    )


def _pool_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool moments by `keys`: total covariance is the mean within-group covariance plus that of the group means."""
    group_size = F.col("listings")
    window = Window.partitionBy(*keys)
    pooled_means = {
        f"{x}_all": F.sum(F.col(x) * group_size).over(window)
        / F.sum(group_size).over(window)
        for x in _VARIABLES
    }
    return (
        moments.withColumns(pooled_means)
        .groupBy(*keys)
        .agg(
            F.sum(group_size).alias("listings"),
            *(F.first(f"{x}_all").alias(x) for x in _VARIABLES),
            *(
                (
                    F.sum(
                        F.expr(f"{x}{y} + ({x} - {x}_all) * ({y} - {y}_all)")
                        * group_size
                    )
                    / F.sum(group_size)
                ).alias(x + y)
                for x, y in _COVARIANCES
            ),
            *(F.min(f"{x}_min").alias(f"{x}_min") for x in "am"),
            *(F.max(f"{x}_max").alias(f"{x}_max") for x in "am"),
        )
    )


def _solve_coefficients(moments: DataFrame) -> DataFrame:
    """Add rounded coefficients. Fall back to mean retention if age or mileage is constant, or they are collinear."""
    is_singular = f"a_min = a_max OR m_min = m_max OR am * am > {_MAX_SQUARED_CORRELATION}D * aa * mm"
    coefficients = ("intercept", "age_slope", "mile_slope")
    return (
        moments.withColumn("singular", F.expr(is_singular))
        .withColumn(
            "age_slope",
            F.expr("if(singular, 0, (ar * mm - mr * am) / (aa * mm - am * am))"),
        )
        .withColumn(
            "mile_slope",
            F.expr("if(singular, 0, (mr * aa - ar * am) / (aa * mm - am * am))"),
        )
        .withColumn("intercept", F.expr("r - age_slope * a - mile_slope * m"))
        .withColumns(
            {name: round_half_up(F.col(name), _DIGITS) for name in coefficients}
        )
    )


def predict_retention(age: Column, mileage: Column) -> Column:
    """Predict retention from the joined regression coefficients."""
    return F.col("intercept") + F.col("age_slope") * age + F.col("mile_slope") * mileage


def predict_listing_retention() -> Column:
    """Apply `predict_retention` to a listing's age and mileage."""
    return predict_retention(F.col("user_years"), F.col("mile"))


def fit_series_lines(clean: DataFrame) -> DataFrame:
    """Fit a least-squares regression of retention on age and mileage for each series."""
    return _solve_coefficients(_compute_moments(clean)).select(SERIES_LINES.columns)


def fit_province_offsets(clean: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Compute each province's offset as the mean residual of its listings from the series regressions."""
    offset = round_half_up(
        F.avg(F.col("quotes_p") - predict_listing_retention()), _DIGITS
    )
    joined = clean.dropna(subset="province").join(coefficients, "series")
    return joined.groupBy("province").agg(
        F.count("*").alias("listings"), offset.alias("ratio_offset")
    )


def train_lines(clean: DataFrame, model_dir: str) -> DataFrame:
    """Fit the series regressions, save them to `model_dir`, and return the saved table."""
    store = FolderStore(clean.sparkSession, model_dir)
    store.replace(SERIES_LINES, fit_series_lines(clean))
    return store.read(SERIES_LINES)


def train(clean: DataFrame, model_dir: str) -> DataFrame:
    """Fit the regressions and offsets, save both and their cross join to `model_dir`, and return the offsets."""
    store = FolderStore(clean.sparkSession, model_dir)
    coefficients = train_lines(clean, model_dir)
    store.replace(PROVINCE_OFFSETS, fit_province_offsets(clean, coefficients))
    offsets = store.read(PROVINCE_OFFSETS)
    store.replace(
        LOCAL_LINES, expand_by_province(coefficients.drop("listings"), offsets)
    )
    return offsets


@dataclass(frozen=True)
class SeriesLineModel:
    """The price model saved by `train`. It scores each request in every province that has an offset."""

    catalog: DataFrame
    local_lines: DataFrame
    auction_factor: float = AUCTION_FACTOR

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        catalog: DataFrame,
        auction_factor: float = AUCTION_FACTOR,
    ) -> "SeriesLineModel":
        return cls(
            catalog, FolderStore(spark, model_dir).read(LOCAL_LINES), auction_factor
        )

    def __call__(self, requests: DataFrame) -> DataFrame:
        joined = add_trim_details(requests, self.catalog).join(
            self.local_lines, "series", "left"
        )
        retention = predict_retention(request_age(), F.col("select_mile")) + F.col(
            "ratio_offset"
        )
        return joined.select(
            *requests.columns, *price_columns(retention, self.auction_factor)
        )


def evaluate_walk_forward(
    clean: DataFrame, test_months: Sequence[date], min_train_rows: int = 30
) -> DataFrame:
    """Compute, per month and series, the MAE of a regression on earlier months and of a training-mean baseline.

    Each test month's training moments are pooled from monthly aggregates, so the listings are scanned
    only twice: once to fit and once to test.
    """
    keys = ["test_month", "series"]
    monthly_moments = _compute_moments(clean, month_of("update_time").alias("month"))
    train_moments = monthly_moments.withColumn(
        "test_month", F.explode(date_array(test_months))
    ).filter("month < test_month")
    coefficients = _solve_coefficients(
        _pool_moments(train_moments, keys).filter(F.col("listings") >= min_train_rows)
    ).selectExpr(
        *keys,
        "listings AS train_rows",
        "r AS train_mean",
        "intercept",
        "age_slope",
        "mile_slope",
    )
    test_set = clean.withColumn("test_month", month_of("update_time")).join(
        prepare_lookup_for_join(coefficients), keys
    )
    actual = F.col("quotes_p")
    return test_set.groupBy(*keys, "train_rows").agg(
        F.count("*").alias("test_rows"),
        F.avg(
            F.abs(clamp(predict_listing_retention(), *RETENTION_LIMITS) - actual)
        ).alias("mae"),
        F.avg(F.abs(F.col("train_mean") - actual)).alias("baseline_mae"),
    )
