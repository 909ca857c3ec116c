"""Compare the price models against the dealer's actual sale prices."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import round_half_up
from forecourt.models import series_lines
from forecourt.models.asking_price import AskingPriceModel
from forecourt.models.deal_price import DealPriceModel, with_car_details
from forecourt.operators.joins import join_null_safe
from forecourt.operators.model_errors import compare_models
from forecourt.operators.requests import REQUEST_COLUMNS
from forecourt.operators.valuation import compute_mean_prices, predict
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, value_cars
from forecourt.plans.learning.prediction import DEALS_TEST_START
from forecourt.schemas import INVENTORY, PRICE_RATES, TRIM_CATALOG, YUAN_PER_PRICE_UNIT
from forecourt.sources.store import read_tables
from forecourt.workspace import run_concurrently, materialize, make_scratch_path

MODELS = ("rate_card", "series_lines", "market_model", "deal_model")


def price_model_comparison(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    tested_from: date = DEALS_TEST_START,
    model_dir: str | None = None,
) -> DataFrame:
    """Per series, the median errors of the rate card and of the three learned models on the same sold cars.

    Sales from `tested_from` on are `held_out` and reported apart. Only the deal model learns from sale prices,
    from the earlier ones, so it is judged on the later ones alone. A sale is compared if both the rate card
    and the series lines can price it.
    """
    model_dir = model_dir or make_scratch_path(spark, "models")
    clean_df = read_clean(spark, data_dir, run_date)
    inventory_df, catalog_df, rates_df = read_tables(
        spark, data_dir, INVENTORY, TRIM_CATALOG, PRICE_RATES
    )
    market_model = AskingPriceModel(f"{model_dir}/market_model")
    deal_model = DealPriceModel(f"{model_dir}/deal_model")

    def fit_and_score_deal_model() -> DataFrame:
        sold_df = (
            value_cars(spark, data_dir, run_date)
            .filter("is_sold = 1 AND deal_price > 0")
            .distinct()
        )
        is_holdout = F.col("select_partition_month") >= tested_from
        sales_df = materialize(
            with_car_details(sold_df, inventory_df, catalog_df).withColumn(
                "held_out", is_holdout
            )
        )
        deal_model.fit(sales_df.filter("pm_price > 0 AND NOT held_out"))
        is_test_row = F.expr("(pm_price > 0 AND held_out) IS TRUE")
        return deal_model.predict(sales_df.filter(is_test_row)).unionByName(
            sales_df.filter(~is_test_row), allowMissingColumns=True
        )

    training_tasks = [
        partial(series_lines.train, clean_df, f"{model_dir}/series_lines"),
        partial(market_model.fit, clean_df),
    ]
    sales_df, *_ = run_concurrently(
        spark, [lambda: materialize(fit_and_score_deal_model()), *training_tasks]
    )

    linear_model = series_lines.SeriesLineModel.load(
        spark, f"{model_dir}/series_lines", catalog_df
    )
    linear_prices_df = compute_mean_prices(
        predict(sales_df, linear_model), REQUEST_COLUMNS
    ).select(*REQUEST_COLUMNS, _to_yuan("pm_price").alias("series_lines"))
    market_prices_df = (
        predict(sales_df, market_model.price_model(catalog_df, rates_df))
        .groupBy(REQUEST_COLUMNS)
        .agg(F.avg("pm").alias("market_pm"))
    )
    predictions_df = join_null_safe(
        join_null_safe(sales_df, linear_prices_df, REQUEST_COLUMNS),
        market_prices_df,
        REQUEST_COLUMNS,
    ).select(
        "series",
        "held_out",
        "deal_price",
        _to_yuan("pm_price").alias("rate_card"),
        "series_lines",
        _to_yuan("market_pm").alias("market_model"),
        round_half_up(F.col("predicted"), 0).alias("deal_model"),
    )
    is_eligible = F.expr("rate_card > 0 AND series_lines IS NOT NULL")
    return compare_models(
        materialize(predictions_df), ["series", "held_out"], MODELS, is_eligible
    )


def _to_yuan(price_col: str) -> Column:
    return round_half_up(F.col(price_col) * YUAN_PER_PRICE_UNIT, 0)
