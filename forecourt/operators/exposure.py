"""Compare the dealer's sales, inventory and forecasts with market listings."""

from datetime import date, timedelta
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import DAYS_PER_YEAR, day_of
from forecourt.operators.requests import ForecastDates, anchored_dates
from forecourt.schemas import YUAN_PER_PRICE_UNIT
from forecourt.workspace import materialize


def compare_sales_to_market(
    requests: DataFrame,
    financials: DataFrame,
    clean_df: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Compare each sale with its trim's listings in the prior `window_days`, and add the last prior listing date.

    A range join would pair every sale with every listing of its trim. Instead, both are aggregated to
    one row per trim and day, and the statistics are computed over a rolling window.
    """
    keys = ["select_model_id", "sale_day"]
    sold_df = requests.filter("cohort = 'sold'").withColumnRenamed(
        "select_partition_month", "sale_day"
    )
    sales = materialize(sold_df.select("car_id", *keys).dropna().distinct())

    listings = clean_df.select(
        F.col("id_che300").alias(keys[0]),
        day_of("update_time").alias(keys[1]),
        "quotes",
    )
    daily_totals = (
        listings.unionByName(sales.select(keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(F.count("quotes").alias("listings"), F.sum("quotes").alias("quotes"))
        .withColumn("day_number", F.unix_date("sale_day"))
    )
    window = Window.partitionBy("select_model_id").orderBy("day_number")
    rolling_window = window.rangeBetween(-window_days, -1)
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    market_rows = F.zeroifnull(F.sum("listings").over(rolling_window))
    market_stats = daily_totals.select(
        *keys,
        market_rows.alias("market_rows"),
        (
            F.try_divide(F.sum("quotes").over(rolling_window), market_rows)
            * YUAN_PER_PRICE_UNIT
        ).alias("market_price"),
        F.max(F.when(F.col("listings") > 0, F.col("sale_day")))
        .over(history_window)
        .alias("last_listed"),
    )
    deal_prices = financials.groupBy("car_id").agg(
        F.max("deal_price").alias("deal_price")
    )
    joined_df = sales.join(market_stats, keys).join(deal_prices, "car_id", "left")
    return joined_df.select(
        "car_id", *keys, "deal_price", "market_rows", "market_price", "last_listed"
    )


def compute_fleet_exposure(
    requests: DataFrame,
    catalog: DataFrame,
    clean_df: DataFrame,
    run_date: date,
    recent_days: int = 90,
) -> DataFrame:
    """Compute the dealer's share of recent supply and days of stock for each series with unsold cars."""

    def is_recent(day: Column) -> Column:
        return day.between(
            run_date - timedelta(days=recent_days), run_date - timedelta(days=1)
        )

    is_sold = F.col("cohort") == "sold"
    fleet_counts = (
        requests.join(catalog, F.col("select_model_id") == F.col("id_che300"))
        .dropna(subset=["series", "car_id"])
        .groupBy("series", "car_id")
        .agg(
            F.bool_or(~is_sold).alias("unsold"),
            F.bool_or(is_sold & is_recent(F.col("select_partition_month"))).alias(
                "recently_sold"
            ),
        )
        .groupBy("series")
        .agg(
            F.count_if("unsold").alias("unsold_cars"),
            F.count_if("recently_sold").alias("recent_sales"),
        )
        .filter("unsold_cars > 0")
    )
    market_counts = (
        clean_df.filter(is_recent(day_of("update_time")))
        .groupBy("series")
        .agg(F.count("*").alias("market_rows"))
    )
    unsold_count = F.col("unsold_cars")
    return (
        fleet_counts.join(market_counts, "series", "left")
        .fillna({"market_rows": 0})
        .withColumn("own_share", unsold_count / (unsold_count + F.col("market_rows")))
        .withColumn(
            "days_of_stock", F.try_divide(unsold_count * recent_days, "recent_sales")
        )
    )


def compare_forecast_to_market(
    forecasts: DataFrame, catalog: DataFrame, clean_df: DataFrame, dates: ForecastDates
) -> DataFrame:
    """Compare each planned trim's yearly forecast with listings of its series that match its age in that year.

    `market_price` is the trim's new price times those listings' mean retention, and `forecast_ratio` is
    the forecast divided by `market_price`.
    """
    year_exprs = []
    for year, days in groupby(
        sorted(anchored_dates(dates.anchors)), lambda day: day.year
    ):
        ages = [round((day - dates.registered).days / DAYS_PER_YEAR, 2) for day in days]
        year_exprs.append(
            F.when(F.col("user_years").between(ages[0], ages[-1]), str(year))
        )
    keys = ["select_partition_month", "series"]
    market_stats = (
        clean_df.withColumn(
            keys[0], F.explode(F.array(*year_exprs).cast("array<string>"))
        )
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("market_rows"),
            F.avg("quotes").alias("mean_quotes"),
            F.avg("quotes_p").alias("mean_retention"),
        )
    )
    trims = catalog.select(F.col("id_che300").alias("select_model_id"), "series")
    market_price = (F.col("select_model_price") * F.col("mean_retention")).alias(
        "market_price"
    )
    return (
        forecasts.join(trims, "select_model_id", "left")
        .join(market_stats, keys, "left")
        .fillna({"market_rows": 0})
        .select(
            "select_model_id",
            *keys,
            "fb_price",
            "market_rows",
            "mean_quotes",
            "mean_retention",
            market_price,
        )
        .withColumn("forecast_ratio", F.try_divide("fb_price", "market_price"))
    )
