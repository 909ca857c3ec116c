"""Statistics of the market's asking prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_of
from forecourt.functions.numbers import round_half_up
from forecourt.operators.comparables import get_exact_comparables
from forecourt.operators.copies import copies, row_count
from forecourt.operators.ranking import (
    GROUP_SIZE,
    exact_quantiles,
    quantile_position,
    values_at,
)
from forecourt.workspace import prepare_lookup_for_join

# Added to thresholds, so that floating-point error never rejects a price exactly on the boundary.
PRICE_TOLERANCE = 1e-6
_Z_SCORE_95 = 1.96


def age_band(width: float = 0.75, upper: float = 10) -> Column:
    """Bucket `user_years` into left-open, right-closed bands numbered from 1. Return null outside (0, upper]."""
    age = F.col("user_years")
    return F.when((age > 0) & (age <= upper), F.ceil(age / width).cast("int"))


def compute_depreciation_curve(listings: DataFrame) -> DataFrame:
    """Compute the mean retention and asking price per series and age band."""
    listing_count = row_count(listings)
    weight = copies(listings)
    return listings.groupBy("series", age_band().alias("age_band")).agg(
        listing_count.alias("listings"),
        (F.sum(F.col("quotes_p") * weight) / listing_count).alias("mean_retention"),
        (F.sum(F.col("quotes") * weight) / listing_count).alias("mean_quotes"),
    )


def compute_chained_index(clean: DataFrame) -> DataFrame:
    """Compute each brand's monthly price index, chained over the trims listed in two consecutive months.

    Retention has two decimals, so the built-in median buffers fewer than a hundred distinct values per group.
    """
    medians = (
        clean.dropna(subset=["brand", "id_che300"])
        .groupBy("brand", "id_che300", month_of("update_time").alias("update_month"))
        .agg(F.median("quotes_p").alias("retention"))
    )
    trim_window = Window.partitionBy("brand", "id_che300").orderBy("update_month")
    is_consecutive = F.lag("update_month").over(trim_window) == F.add_months(
        "update_month", -1
    )
    log_change = F.when(
        is_consecutive, F.ln(F.col("retention") / F.lag("retention").over(trim_window))
    )
    links = (
        medians.withColumn("change", log_change)
        .groupBy("brand", "update_month")
        .agg(
            F.count("change").alias("matched_trims"),
            F.exp(F.zeroifnull(F.avg("change"))).alias("link"),
        )
    )
    cumulative_product = F.product("link").over(
        Window.partitionBy("brand").orderBy("update_month")
    )
    return links.withColumn("price_index", cumulative_product * 100)


def compute_province_price_gaps(
    clean: DataFrame, config: DataFrame, min_rows: int = 5
) -> DataFrame:
    """Find the provinces with the lowest and highest median asking price for each configured trim."""
    comparables = get_exact_comparables(clean, config).dropna(subset="province")
    medians = exact_quantiles(
        comparables, ["id_che300", "province"], "quotes", price=0.5
    )
    eligible = medians.filter(F.col(GROUP_SIZE) >= min_rows).withColumn(
        "price", round_half_up(F.col("price"), 6)
    )
    extremes = eligible.groupBy("id_che300").agg(
        F.count("*").alias("provinces"),
        F.min(F.struct("price", "province"))["province"].alias("low_province"),
        F.min("price").alias("low_price"),
        F.min(F.struct(-F.col("price"), "province"))["province"].alias("high_province"),
        F.max("price").alias("high_price"),
    )
    return extremes.filter("provinces >= 2").withColumn(
        "gap", F.col("high_price") - F.col("low_price")
    )


def find_outliers(
    clean: DataFrame, min_group_size: int = 20, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Find listings priced more than `iqr_multiplier` IQRs outside the quartiles for their trim and year of age."""
    group_keys = ["id_che300", "whole_years"]
    listings = clean.dropna(subset="id_che300").withColumn(
        "whole_years", F.floor("user_years")
    )
    quartiles = exact_quantiles(listings, group_keys, "quotes", q25=0.25, q75=0.75)
    quotes = F.col("quotes")
    q25 = F.col("q25")
    q75 = F.col("q75")
    margin = (q75 - q25) * iqr_multiplier + PRICE_TOLERANCE
    side = (
        F.when(quotes < q25 - margin, "low")
        .when(quotes > q75 + margin, "high")
        .alias("side")
    )
    return (
        listings.join(
            prepare_lookup_for_join(
                quartiles.filter(F.col(GROUP_SIZE) >= min_group_size)
            ),
            group_keys,
        )
        .select(
            "car_platform",
            "id_che300",
            "location",
            "update_time",
            "user_years",
            "mile",
            quotes,
            q25,
            q75,
            side,
        )
        .dropna(subset="side")
    )


def estimate_price_quantiles(clean: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p10, p50 and p90 prices per series and province, from a single bounded-size sketch."""
    quantiles = F.percentile_approx("quotes", [0.1, 0.5, 0.9], round(1 / rank_error))
    return clean.groupBy("series", "province").agg(
        F.count("*").alias("listings"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
    )


def compute_median_intervals(clean: DataFrame, min_rows: int = 30) -> DataFrame:
    """Compute each trim's exact median price with a distribution-free 95% confidence interval.

    The number of prices below the true median is binomial, so the bounds are the values
    1.96 * sqrt(n) / 2 ranks from the median. There is no resampling, so the result is deterministic.
    """
    median_position = quantile_position(0.5)
    offset = F.least(F.sqrt(GROUP_SIZE) * (_Z_SCORE_95 / 2), median_position)
    positions = {
        "median_quotes": median_position,
        "low": median_position - offset,
        "high": median_position + offset,
    }
    intervals = values_at(
        clean.dropna(subset="id_che300"), ["id_che300"], "quotes", positions
    )
    return intervals.filter(F.col(GROUP_SIZE) >= min_rows).withColumnRenamed(
        GROUP_SIZE, "listings"
    )
