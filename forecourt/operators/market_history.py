"""Backfill market metrics for past weekly runs in a single pass over the listings."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.dates import (
    date_array,
    day_of,
    timestamp_ntz_literal,
    month_of,
)
from forecourt.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    is_clean,
    add_retention_ratio,
)
from forecourt.operators.comparables import (
    GROUP_KEY,
    MIN_SAMPLE_SIZE,
    POOL_KEY,
    mark_watched,
    thin_groups,
)
from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.workspace import materialize, prepare_lookup_for_join


def weekly_dates(first_run: date, last_run: date) -> list[date]:
    """Return dates at weekly intervals from `first_run` to `last_run`, inclusive."""
    if last_run < first_run:
        raise ValueError(
            f"The last run, {last_run}, lies before the first, {first_run}"
        )
    return [
        first_run + timedelta(weeks=week)
        for week in range((last_run - first_run).days // 7 + 1)
    ]


def compute_weekly_metrics(
    listings: DataFrame,
    config: DataFrame,
    first_run: date,
    last_run: date,
    rules: CleaningRules = DEFAULT_RULES,
    min_count: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Compute clean listing, comparable and supply counts per run (`add_date`) and series.

    Each run uses the listings loaded before its date and re-evaluates what is recent, watched and thin.
    Only the recency rule depends on the run date, so a listing is valid for a contiguous range of runs.
    Listings are aggregated by that range first, and only the counts are exploded per run.
    """
    run_dates = weekly_dates(first_run, last_run)
    clean_df = add_retention_ratio(listings).filter(
        is_clean(first_run, rules)
        & (F.col("load_time") < timestamp_ntz_literal(run_dates[-1]))
    )
    first_week = F.greatest(
        F.floor(F.datediff(day_of("load_time"), F.lit(first_run)) / 7) + 1, F.lit(0)
    )
    watched_name = F.when(F.col("watched"), F.col("model_name")).alias("model_name")
    range_cols = [
        first_week.alias("first_week"),
        month_of("update_time").alias("month"),
    ]
    counts_by_range = collapse(
        mark_watched(clean_df, config), "watched", watched_name, *POOL_KEY, *range_cols
    )

    exploded_df = (
        counts_by_range.select(
            "*", F.posexplode(date_array(run_dates)).alias("week", "add_date")
        )
        .filter("week >= first_week")
        .filter(
            F.col("month")
            >= date_array(map(rules.first_recent_day, run_dates))[F.col("week")]
        )
    )
    counts_by_run = materialize(
        collapse(exploded_df, "add_date", "watched", "model_name", *POOL_KEY)
    )
    group_counts = collapse(
        counts_by_run.filter("watched"), "add_date", *GROUP_KEY
    ).withColumnRenamed(WEIGHT_COLUMN, "cou")
    pools = (
        thin_groups(group_counts, min_count)
        .groupBy("add_date", *POOL_KEY)
        .agg(F.count("*").alias("thin_groups"))
    )

    comparable_weight = F.col("watched").cast("int") + F.zeroifnull("thin_groups")
    is_watched_series = F.bool_or("watched") & F.col("series").isNotNull()
    return (
        counts_by_run.join(
            prepare_lookup_for_join(pools), ["add_date", *POOL_KEY], "left"
        )
        .groupBy("add_date", "series")
        .agg(
            F.sum(WEIGHT_COLUMN).alias("count_s"),
            F.sum(F.col(WEIGHT_COLUMN) * comparable_weight).alias("comparable_rows"),
            F.when(is_watched_series, F.sum(WEIGHT_COLUMN))
            .otherwise(0)
            .alias("supply_total"),
        )
    )
