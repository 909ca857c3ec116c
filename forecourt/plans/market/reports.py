"""Market-wide reports on supply and asking prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import asking_prices, supply
from forecourt.operators.clipping import sigma_clip_prices
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean, read_market
from forecourt.workspace import materialize_table


def top_trims_by_province(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten most listed trims in each province, including ties."""
    return supply.get_top_trims(read_clean(spark, data_dir, run_date))


def supply_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Roll up supply by province, region and country, per brand and across all brands."""
    return supply.rollup_by_area(read_clean(spark, data_dir, run_date))


def rolling_market_trend(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each series' daily supply, with rolling totals for the last four weeks and the four before."""
    return supply.compute_rolling_trend(read_clean(spark, data_dir, run_date))


def approx_hot_markets(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the (trim, city) pairs that each account for at least 0.1% of the market."""
    return supply.find_hot_markets(read_clean(spark, data_dir, run_date))


def approx_distinct_cars(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a sketch per series and month, and use them to estimate monthly and overall distinct car counts."""
    sketches_df = supply.build_monthly_car_sketches(
        read_clean(spark, data_dir, run_date)
    )
    return supply.estimate_distinct_cars(
        materialize_table(sketches_df, "car_sketches", output_dir)
    )


def monthly_price_index(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a chained monthly price index per brand, controlling for changes in trim mix."""
    return asking_prices.compute_chained_index(read_clean(spark, data_dir, run_date))


def province_price_gaps(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the lowest- and highest-priced provinces for each watched trim."""
    return asking_prices.compute_province_price_gaps(
        *read_market(spark, data_dir, run_date)
    )


def price_outliers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the clean listings whose price is an outlier for their trim and age."""
    return asking_prices.find_outliers(read_clean(spark, data_dir, run_date))


def clipped_trim_prices(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each trim's typical price after iterative sigma clipping at three standard deviations."""
    return sigma_clip_prices(read_clean(spark, data_dir, run_date))


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the low, median and high price quantiles per series and province."""
    return asking_prices.estimate_price_quantiles(read_clean(spark, data_dir, run_date))


def median_price_confidence(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the median price with a 95% confidence interval for each trim with enough listings."""
    return asking_prices.compute_median_intervals(read_clean(spark, data_dir, run_date))
