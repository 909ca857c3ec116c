"""Portfolio metrics derived from the dealer's car valuations. Amounts are in yuan."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_of
from forecourt.functions.numbers import round_half_up
from forecourt.models.scoring import PriceModel
from forecourt.operators.requests import REQUEST_COLUMNS, horizon_dates
from forecourt.schemas import YUAN_PER_PRICE_UNIT

_LOSS_TOLERANCE = 0.001


def project_profit(valuation: DataFrame, run_date: date) -> DataFrame:
    """Summarise each project's realised returns on sold cars and mark-to-model returns on unsold cars.

    Unsold cars are valued as of the run date. A car with multiple rows is counted once, using the
    averages of its rows where both cost and deal price are non-null.
    """
    is_current = (F.col("is_sold") == 1) | (
        (F.col("is_sold") == 0) & (F.col("select_partition_month") == run_date)
    )
    is_priced = F.col("cost").isNotNull() & F.col("deal_price").isNotNull()
    cars = (
        valuation.filter(is_current)
        .groupBy("project_name", "is_sold", "car_id")
        .agg(
            F.avg(F.when(is_priced, F.col("cost"))).alias("cost"),
            F.avg(F.when(is_priced, F.col("deal_price"))).alias("proceeds"),
        )
    )
    return cars.groupBy("project_name", "is_sold").agg(
        F.count("*").alias("cars"),
        F.count("cost").alias("priced_cars"),
        F.count_if(F.col("cost") - F.col("proceeds") > _LOSS_TOLERANCE).alias(
            "loss_cars"
        ),
        F.zeroifnull(F.sum("cost")).alias("total_cost"),
        F.zeroifnull(F.sum("proceeds")).alias("total_proceeds"),
        F.try_divide(F.sum("proceeds"), F.sum("cost")).alias("return_ratio"),
    )


def holding_loss(valuation: DataFrame, run_date: date) -> DataFrame:
    """Compute each unsold car's depreciation over the horizon and the first date it is valued below cost."""
    valuation_date = F.col("select_partition_month")
    value = round_half_up(F.col("deal_price"), 0)
    dates = horizon_dates(run_date)
    cars = (
        valuation.filter("is_sold = 0 AND pm_price IS NOT NULL")
        .groupBy("car_id", valuation_date.alias("day"))
        .agg(F.max("cost").alias("cost"), F.min(value).alias("value"))
        .withColumn("cost", F.max("cost").over(Window.partitionBy("car_id")))
    )
    start_value, end_value = (
        F.min(F.when(F.col("day") == day, F.col("value")))
        for day in (dates[0], dates[-1])
    )
    return cars.groupBy("car_id").agg(
        F.max("cost").alias("cost"),
        start_value.alias("value_now"),
        end_value.alias("value_later"),
        (start_value - end_value).alias("holding_loss"),
        F.min(F.when(F.col("value") < F.col("cost"), F.col("day"))).alias(
            "below_cost_from"
        ),
    )


def get_completed_deals(valuation: DataFrame) -> DataFrame:
    """Return distinct rows for sold cars that have both an actual and a predicted price."""
    return valuation.filter(
        "is_sold = 1 AND deal_price > 0 AND pm_price IS NOT NULL"
    ).distinct()


def backtest(valuation: DataFrame) -> DataFrame:
    """Compute error metrics for the predicted auction price by sale month and inspection grade."""
    error = round_half_up(F.col("pm_price") * YUAN_PER_PRICE_UNIT, 0) - F.col(
        "deal_price"
    )
    return (
        get_completed_deals(valuation)
        .groupBy(
            month_of("select_partition_month").alias("sale_month"), "detection_level"
        )
        .agg(
            F.count("*").alias("deals"),
            F.avg(error).alias("bias"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error) / F.col("deal_price")).alias("mape"),
        )
    )


def find_best_provinces(
    requests: DataFrame, model: PriceModel, run_date: date, top_n: int = 3
) -> DataFrame:
    """Return each unsold car's top provinces by predicted auction price on the run date.

    A car with multiple trims uses the lowest price in each province.
    """
    is_current_unsold = (F.col("cohort") != "sold") & (
        F.col("select_partition_month") == run_date
    )
    model_input = (
        requests.filter(is_current_unsold)
        .dropna(subset="car_id")
        .select("car_id", *REQUEST_COLUMNS)
        .distinct()
    )
    prices = (
        model(model_input)
        .dropna(subset="pm")
        .groupBy("car_id", "province")
        .agg(F.min("pm").alias("pm"))
    )
    window = Window.partitionBy("car_id")
    rank = F.row_number().over(
        window.orderBy(round_half_up(F.col("pm"), 6).desc(), "province")
    )
    ranked = prices.select(
        "car_id",
        rank.alias("place"),
        "province",
        "pm",
        F.avg("pm").over(window).alias("mean_pm"),
    )
    return ranked.filter(F.col("place") <= top_n)
