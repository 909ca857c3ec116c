"""Market supply metrics by series, location and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import day_of
from forecourt.functions.numbers import row_hash
from forecourt.operators.comparables import mark_watched
from forecourt.operators.copies import row_count
from forecourt.operators.ranking import top_n_with_ties
from forecourt.workspace import materialize

# 2^14 registers give a standard error below 1%, in at most 16 KB per sketch.
_HLL_PRECISION = 14


def series_counts(listings: DataFrame) -> DataFrame:
    """Count listings per series."""
    return listings.groupBy("series").agg(row_count(listings).alias("count_s"))


def count_supply(listings: DataFrame, config: DataFrame) -> DataFrame:
    """Count listings per brand, series and province, flagging groups with a watched listing. Supports streaming."""
    grouped = mark_watched(listings, config).groupBy("brand", "series", "province")
    return grouped.agg(
        row_count(listings).alias("count_n"), F.bool_or("watched").alias("watched")
    )


def filter_watched_supply(counts: DataFrame) -> DataFrame:
    """Filter `count_supply` output to series with a watched listing in any province."""
    is_series_watched = F.bool_or("watched").over(Window.partitionBy("series"))
    return (
        counts.dropna(subset="series")
        .withColumn("watched", is_series_watched)
        .filter("watched")
        .drop("watched")
    )


def province_supply(listings: DataFrame, config: DataFrame) -> DataFrame:
    """Count listings per brand, series and province, across all trims of the watched series."""
    return filter_watched_supply(count_supply(listings, config))


def get_top_trims(listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each province's top trims by listing count, including ties."""
    counts = (
        listings.dropna(subset="id_che300")
        .groupBy("province", "id_che300")
        .agg(F.count("*").alias("listings"))
    )
    return top_n_with_ties(counts, ["province"], "listings", top_n)


def rollup_by_area(listings: DataFrame) -> DataFrame:
    """Roll up listings, distinct trims and mean retention by province, region and country, per brand and overall.

    The six grouping sets each replicate the input, so it is pre-aggregated by trim and area.
    """
    per_trim = listings.groupBy("regional", "province", "brand", "id_che300").agg(
        F.count("*").alias("listings"), F.sum("quotes_p").alias("retention")
    )
    areas = [["regional", "province"], ["regional"], []]
    level = F.when(F.grouping("province") == 0, "province").when(
        F.grouping("regional") == 0, "regional"
    )
    grouped = per_trim.groupingSets(
        [*areas, *([*area, "brand"] for area in areas)], "regional", "province", "brand"
    )
    return grouped.agg(
        level.otherwise("country").alias("area_level"),
        (F.grouping("brand") == 1).alias("all_brands"),
        F.sum("listings").alias("listings"),
        F.count_distinct("id_che300").alias("trims"),
        (F.sum("retention") / F.sum("listings")).alias("mean_retention"),
    ).select(
        "area_level",
        "all_brands",
        "regional",
        "province",
        "brand",
        "listings",
        "trims",
        "mean_retention",
    )


def compute_rolling_trend(listings: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute daily listing counts per series, with metrics for the trailing window and the prior window."""
    daily = listings.groupBy("series", day_of("update_time").alias("update_day")).agg(
        F.count("*").alias("day_listings"), F.sum("quotes_p").alias("retention")
    )
    series_window = Window.partitionBy("series").orderBy("day_number")
    current_window = series_window.rangeBetween(1 - window_days, 0)
    prior_window = series_window.rangeBetween(1 - 2 * window_days, -window_days)
    window_listings = F.sum("day_listings").over(current_window)
    return daily.withColumn("day_number", F.unix_date("update_day")).select(
        "series",
        "update_day",
        "day_listings",
        window_listings.alias("window_listings"),
        (F.sum("retention").over(current_window) / window_listings).alias(
            "window_retention"
        ),
        F.zeroifnull(F.sum("day_listings").over(prior_window)).alias("prior_listings"),
    )


def find_hot_markets(listings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the (trim, city) pairs that account for at least `min_share` of listings.

    There are far fewer pairs than listings, so a single pass with partial aggregation gives exact counts.
    """
    keys = ["id_che300", "location"]
    counts = materialize(
        listings.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("listings"))
    )
    with_total = counts.withColumn(
        "total_rows", counts.select(F.sum("listings")).scalar()
    )
    return with_total.filter(F.col("listings") / F.col("total_rows") >= min_share)


def build_monthly_car_sketches(listings: DataFrame) -> DataFrame:
    """Compute the listing count and a mergeable HyperLogLog sketch of distinct cars per series and month."""
    car_hash = row_hash("id_che300", "regdate", "color", "location")
    period = F.substring(day_of("update_time").cast("string"), 1, 7).alias("period")
    return listings.groupBy("series", period).agg(
        F.count("*").alias("listings"),
        F.hll_sketch_agg(car_hash, _HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_cars(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cars per series and month, plus an 'all' period from the merged sketches."""
    overall = sketches.groupBy("series").agg(
        F.lit("all").alias("period"),
        F.sum("listings").alias("listings"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    car_count = F.least(F.hll_sketch_estimate("sketch"), "listings").alias("cars")
    return sketches.unionByName(overall).select(
        "series", "period", "listings", car_count
    )
