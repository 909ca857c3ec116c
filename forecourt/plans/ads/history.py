"""Ad lifecycle queries: price history, days on market and cross-posting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import ads
from forecourt.operators.cross_posting import group_cross_posts
from forecourt.plans import RUN_DATE
from forecourt.plans.inputs import read_clean


def ad_price_history(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each ad's price history, with the validity period of each price."""
    return ads.build_price_periods(read_clean(spark, data_dir, run_date))


def price_cuts_by_site(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Summarise the frequency, timing and size of price cuts per site, to show how firm its prices are."""
    return ads.summarise_price_cuts(ad_price_history(spark, data_dir, run_date))


def days_on_market(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute a days-on-market survival curve per series, treating active ads as right-censored."""
    return ads.compute_survival_curve(read_clean(spark, data_dir, run_date), run_date)


def cross_posted_cars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group ads for the same physical car across sites, so supply can be measured in distinct cars."""
    return group_cross_posts(read_clean(spark, data_dir, run_date))
