"""Predictive models. Each is trained, saved, and then reloaded for scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import timestamp_ntz_literal
from forecourt.models.asking_price import AskingPriceModel
from forecourt.models.deal_price import DealPriceModel, with_car_details
from forecourt.models.scoring import AUCTION_FACTOR
from forecourt.operators.portfolio import get_completed_deals
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, value_cars
from forecourt.plans.valuation.tables import score_requests
from forecourt.schemas import INVENTORY, PRICE_RATES, TRIM_CATALOG
from forecourt.sources.store import read_table, read_tables
from forecourt.workspace import materialize, make_scratch_path

# Train/test cutoffs: models train on data before these dates and score data on or after them.
LISTINGS_TEST_START = date(2018, 8, 1)
DEALS_TEST_START = date(2018, 6, 1)

_LISTING_COLUMNS = [
    "car_platform",
    "id_che300",
    "province",
    "update_time",
    "user_years",
    "mile",
    "model_price",
    "quotes",
]
_DEAL_COLUMNS = [
    "car_id",
    "select_model_id",
    "select_partition_month",
    "detection_level",
    "pm_price",
    "deal_price",
]


def _split_listings(
    clean_df: DataFrame, tested_from: date
) -> tuple[DataFrame, DataFrame]:
    is_train_row = F.col("update_time") < timestamp_ntz_literal(tested_from)
    return clean_df.filter(is_train_row), clean_df.filter(~is_train_row)


def asking_price_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    tested_from: date = LISTINGS_TEST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on listings before `tested_from` and predict asking prices for the rest."""
    train_df, test_df = _split_listings(
        read_clean(spark, data_dir, run_date), tested_from
    )
    model = AskingPriceModel(model_dir or make_scratch_path(spark, "model"))
    model.fit(train_df)
    return model.predict(test_df).select(*_LISTING_COLUMNS, "predicted")


def asking_price_intervals(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    tested_from: date = LISTINGS_TEST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Return the test set listings, each with an 80% prediction interval for its asking price."""
    train_df, test_df = _split_listings(
        read_clean(spark, data_dir, run_date), tested_from
    )
    model = AskingPriceModel(model_dir or make_scratch_path(spark, "model"))
    model.fit_with_ranges(train_df)
    return model.predict_ranges(test_df).select(*_LISTING_COLUMNS, "low", "high")


def deal_price_model(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    tested_from: date = DEALS_TEST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on the dealer's sales before `tested_from` and predict deal prices for the rest."""
    sales_df = get_completed_deals(value_cars(spark, data_dir, run_date)).filter(
        "pm_price > 0"
    )
    deals_df = materialize(
        with_car_details(
            sales_df, *read_tables(spark, data_dir, INVENTORY, TRIM_CATALOG)
        )
    )
    is_train_row = F.col("select_partition_month") < tested_from
    model = DealPriceModel(model_dir or make_scratch_path(spark, "model"))
    model.fit(deals_df.filter(is_train_row))
    return model.predict(deals_df.filter(~is_train_row)).select(
        *_DEAL_COLUMNS, "predicted"
    )


def market_model_predictions(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    model_dir: str | None = None,
    provinces: DataFrame | None = None,
    auction_factor: float = AUCTION_FACTOR,
) -> DataFrame:
    """Price every request in every province with the asking-price model, retrained on all clean listings.

    This is a fallback for when no external vendor model is available. It has the same output columns,
    but its prices will not match any vendor's. `provinces` is a DataFrame with a `province` column.
    It defaults to the rate card, whose rates are ignored.
    """
    clean_df = read_clean(spark, data_dir, run_date)
    catalog_df = read_table(spark, data_dir, TRIM_CATALOG)
    model = AskingPriceModel(model_dir or make_scratch_path(spark, "model"))
    model.fit(clean_df)
    provinces = (
        read_table(spark, data_dir, PRICE_RATES) if provinces is None else provinces
    )
    return score_requests(
        spark,
        data_dir,
        run_date,
        model.price_model(catalog_df, provinces, auction_factor),
    )
