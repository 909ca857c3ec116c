"""Ad history. Listings have no id, so an ad is identified by a composite key of its immutable attributes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forecourt.functions.dates import day_of, epoch_micros

AD_KEY = ["car_platform", "id_che300", "regdate", "color", "location", "mile"]
AD_KEY_DDL = "car_platform string, id_che300 bigint, regdate date, color string, location string, mile double"
RELISTING_GAP = timedelta(hours=720)


def build_price_periods(clean: DataFrame) -> DataFrame:
    """Build each ad's history as periods of constant price (SCD Type 2), using the lowest price per timestamp.

    No window covers all observations of an ad. Periods are built within each day first. Only three per
    day can depend on other days and enter the ad-level window: the last, the first, and the second,
    which becomes the first if that one only continues an earlier price.
    """
    prices = clean.groupBy(*AD_KEY, F.col("update_time").alias("valid_from")).agg(
        F.min("quotes").alias("quotes")
    )
    open_periods = prices.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS valid_to",
        "CAST(NULL AS double) AS previous_quotes",
    )
    daily_periods = _merge_periods(
        open_periods.withColumn("stretch", day_of("valid_from"))
    )
    is_interior = (F.row_number().over(_stretch_window()) > 2) & F.col(
        "valid_to"
    ).isNotNull()
    periods = _merge_periods(
        daily_periods.withColumn("stretch", F.when(is_interior, F.col("stretch")))
    )
    return periods.select(
        *AD_KEY, "valid_from", "valid_to", "quotes", "previous_quotes"
    )


def _stretch_window() -> WindowSpec:
    return Window.partitionBy(*AD_KEY, "stretch").orderBy("valid_from")


def _merge_periods(periods: DataFrame) -> DataFrame:
    """Per ad and `stretch`, drop periods with an unchanged price, and fill null `previous_quotes` and `valid_to`."""
    window = _stretch_window()
    return (
        periods.withColumn(
            "previous_quotes",
            F.coalesce("previous_quotes", F.lag("quotes").over(window)),
        )
        .filter("quotes IS DISTINCT FROM previous_quotes")
        .withColumn(
            "valid_to", F.coalesce("valid_to", F.lead("valid_from").over(window))
        )
    )


def summarise_price_cuts(periods: DataFrame) -> DataFrame:
    """Summarise `build_price_periods` per site: price cut counts, and the first cut's mean delay and relative size."""
    is_cut = F.col("quotes") < F.col("previous_quotes")
    cut_time = F.when(is_cut, F.col("valid_from"))
    per_ad = periods.groupBy(*AD_KEY).agg(
        F.count_if(is_cut).alias("cuts"),
        F.datediff(F.min(cut_time), F.min("valid_from")).alias("waited"),
        F.min_by(1 - F.try_divide("quotes", "previous_quotes"), cut_time).alias(
            "first_cut"
        ),
    )
    return per_ad.groupBy("car_platform").agg(
        F.count("*").alias("ads"),
        F.count("waited").alias("ads_cut"),
        F.sum("cuts").alias("cuts"),
        F.avg("waited").alias("days_to_first_cut"),
        F.avg("first_cut").alias("first_cut_share"),
    )


def compute_survival_curve(
    clean: DataFrame, run_date: date, inactivity_days: int = 30
) -> DataFrame:
    """Compute, per series, the Kaplan-Meier estimate of the fraction of ads still listed after each duration.

    An ad has ended once it has had no updates for more than `inactivity_days`. Active ads are
    right-censored: their observed duration is only a lower bound.
    """
    day = day_of("update_time")
    durations = (
        clean.dropna(subset="series")
        .groupBy("series", *AD_KEY)
        .agg(
            F.datediff(F.max(day), F.min(day)).alias("days_listed"),
            (F.max(day) < run_date - timedelta(days=inactivity_days)).alias(
                "has_ended"
            ),
        )
        .groupBy("series", "days_listed")
        .agg(F.count("*").alias("ads"), F.count_if("has_ended").alias("ended"))
    )
    series_window = Window.partitionBy("series")
    at_risk = (
        F.sum("ads").over(series_window.orderBy(F.desc("days_listed"))).alias("at_risk")
    )
    survival_rate = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        series_window.orderBy("days_listed")
    )
    return durations.select("series", "days_listed", at_risk, "ended").withColumn(
        "still_listed", survival_rate
    )


def _with_ad_hash(df: DataFrame) -> DataFrame:
    """Add `ad_hash`, to use as the leading sort key wherever rows are sorted by the `AD_KEY` columns.

    Spark compares whole rows whenever their first sort key is equal, and `car_platform` has low cardinality.
    """
    return df.withColumn("ad_hash", F.hash(*AD_KEY))


def latest_states(states: DataFrame) -> DataFrame:
    """Deduplicate to one state per ad, preferring the latest update, then the latest load, then the lowest price.

    The result can be passed back in as input, and is unaffected by row order or duplicates.
    """
    latest_state = F.max(
        F.struct(
            "update_time", "load_time", (-F.col("quotes")).alias("cheapness"), "quotes"
        )
    )
    per_ad = _with_ad_hash(states).groupBy("ad_hash", *AD_KEY)
    deduplicated = per_ad.agg(
        F.min("first_seen").alias("first_seen"), latest_state.alias("winner")
    )
    return deduplicated.selectExpr(
        *AD_KEY, "first_seen", "winner.update_time", "winner.load_time", "winner.quotes"
    )


def merge_spells(spells: DataFrame, gap: timedelta = RELISTING_GAP) -> DataFrame:
    """Merge an ad's sessions (`spells`) that are less than `gap` apart. A single observation is also a session.

    Sessions that start in the same time bucket of length `gap` always merge. Pre-aggregating them leaves
    at most one row per bucket in the ad's window, regardless of how often the ad was observed.
    """
    start_micros = epoch_micros("first_seen")
    bucket_start = start_micros - F.pmod(
        start_micros, F.lit(gap // timedelta(microseconds=1))
    )
    # Repartition by the hash alone, so the window and the following aggregation share one shuffle.
    bucketed = _merge_sessions(
        _with_ad_hash(spells).withColumn("part", bucket_start)
    ).repartition("ad_hash")
    ad_window = Window.partitionBy("ad_hash", *AD_KEY).orderBy("first_seen")
    previous_end = F.max("last_seen").over(
        ad_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = bucketed.withColumn(
        "relisted", F.col("first_seen") >= previous_end + F.lit(gap)
    )
    return _merge_sessions(
        flagged.withColumn("part", F.count_if("relisted").over(ad_window))
    ).drop("ad_hash", "part")


def _merge_sessions(spells: DataFrame) -> DataFrame:
    keys = ["ad_hash", *AD_KEY, "part"]
    merged = spells.groupBy(*keys).agg(
        F.min(F.struct("first_seen", "first_quotes")).alias("opening"),
        F.max(F.struct("last_seen", (-F.col("last_quotes")).alias("cheapness"))).alias(
            "closing"
        ),
        F.sum("updates").alias("updates"),
    )
    price_exprs = ("opening.first_quotes", "-closing.cheapness AS last_quotes")
    return merged.selectExpr(
        *keys, "opening.first_seen", "closing.last_seen", "updates", *price_exprs
    )
