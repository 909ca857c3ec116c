"""Select the comparable listings used to price the dealer's trims.

A trim is *watched* if it appears in the project configuration, and its listings are *exact*
comparables. These are grouped by model name, series and gearbox. A group below the minimum sample
size is *thin* and is widened with its *fallback pool*: all listings of the same series, gearbox and
model year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.copies import WEIGHT_COLUMN, collapse, repeat, row_count
from forecourt.operators.joins import join_null_safe
from forecourt.operators.ranking import GROUP_SIZE, exact_quantiles
from forecourt.schemas import COMPARABLES
from forecourt.workspace import (
    materialize,
    prepare_lookup_for_join,
    repartition_if_small,
)

MIN_SAMPLE_SIZE = 800
GROUP_KEY = ["model_name", "series", "auto"]
POOL_KEY = ["series", "auto", "model_year"]


def get_watchlist(config: DataFrame) -> DataFrame:
    """Return the distinct trim IDs in the project configuration."""
    return config.select("id_che300").dropna().distinct()


def mark_watched(df: DataFrame, config: DataFrame) -> DataFrame:
    """Add a non-null `watched` flag indicating whether the row's trim is on the watchlist."""
    flags = prepare_lookup_for_join(
        get_watchlist(config).withColumn("watched", F.lit(True))
    )
    return df.join(flags, "id_che300", "left").withColumn(
        "watched", F.col("watched").isNotNull()
    )


def get_exact_comparables(clean_df: DataFrame, config: DataFrame) -> DataFrame:
    """Return the listings of watched trims."""
    return clean_df.join(
        prepare_lookup_for_join(get_watchlist(config)), "id_che300", "left_semi"
    )


def count_exact_comparables(clean_df: DataFrame, config: DataFrame) -> DataFrame:
    """Return the number of exact comparables in each group as `cou`."""
    return (
        get_exact_comparables(clean_df, config)
        .groupBy(*GROUP_KEY)
        .agg(row_count(clean_df).alias("cou"))
    )


def _year_from_model_name() -> Column:
    """Extract the year prefix of the model name. A name without one matches no fallback pool."""
    return F.substring("model_name", 1, 4)


def thin_groups(group_counts: DataFrame, min_count: int) -> DataFrame:
    """Return the groups with fewer than `min_count` listings, with the `model_year` of their fallback pool."""
    return group_counts.filter(F.col("cou") < min_count).withColumn(
        "model_year", _year_from_model_name()
    )


def add_fallback_group_count(
    clean_df: DataFrame, group_counts: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Add `thin_groups`, the number of thin groups whose fallback pool includes the listing."""
    pools = (
        thin_groups(group_counts, min_count)
        .groupBy(*POOL_KEY)
        .agg(F.count("*").alias("thin_groups"))
    )
    return clean_df.join(prepare_lookup_for_join(pools), POOL_KEY, "left").fillna(
        {"thin_groups": 0}
    )


def get_fallback_comparables(
    clean_df: DataFrame, group_counts: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return each listing once per thin group whose fallback pool includes it."""
    return repeat(
        add_fallback_group_count(clean_df, group_counts, min_count),
        F.col("thin_groups"),
    ).select(COMPARABLES.columns)


def comparables(
    clean_df: DataFrame,
    config: DataFrame,
    min_count: int = MIN_SAMPLE_SIZE,
    group_counts: DataFrame | None = None,
) -> DataFrame:
    """Return all comparables: each listing once if watched, plus once per group that uses it as a fallback.

    Counting a listing's occurrences takes one pass over the listings, whereas a union of exact and fallback
    comparables would take two. Pass `group_counts` to reuse the result of `count_exact_comparables`.
    """
    group_counts = (
        count_exact_comparables(clean_df, config)
        if group_counts is None
        else group_counts
    )
    flagged_df = add_fallback_group_count(
        mark_watched(repartition_if_small(clean_df), config), group_counts, min_count
    )
    return repeat(flagged_df, _comparable_weight()).select(COMPARABLES.columns)


def get_weighted_comparables(
    clean_df: DataFrame, config: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return `comparables` as weighted rows, for statistics that do not need the duplicates expanded."""
    flagged_df = add_fallback_group_count(
        mark_watched(clean_df, config),
        count_exact_comparables(clean_df, config),
        min_count,
    )
    return flagged_df.select(
        *COMPARABLES.columns, _comparable_weight().alias(WEIGHT_COLUMN)
    ).filter(F.col(WEIGHT_COLUMN) > 0)


def _comparable_weight() -> Column:
    return F.col("watched").cast("int") + F.col("thin_groups")


def get_distinct_comparables(
    clean_df: DataFrame, config: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Return the comparables and their selection reason, without the duplicates that widening adds."""
    flagged_df = add_fallback_group_count(
        mark_watched(clean_df, config),
        count_exact_comparables(clean_df, config),
        min_count,
    )
    reason = F.when(F.col("watched"), "exact").otherwise("widened").alias("chosen_as")
    return flagged_df.filter(_comparable_weight() > 0).select(
        *COMPARABLES.columns, reason, "thin_groups"
    )


def add_weights_per_run(
    clean_df: DataFrame,
    config: DataFrame,
    min_count: int = MIN_SAMPLE_SIZE,
    **run_filters: Column
) -> DataFrame:
    """Add a column per run with each listing's weight in the comparables of the rows matching that run's filter."""
    flagged_df = mark_watched(clean_df, config)
    count_exprs = [
        F.count_if(run_filter).alias(run) for run, run_filter in run_filters.items()
    ]
    counts_by_run = materialize(
        flagged_df.filter("watched").groupBy(*GROUP_KEY).agg(*count_exprs)
    )
    for run, run_filter in run_filters.items():
        group_counts = counts_by_run.select(*GROUP_KEY, F.col(run).alias("cou")).filter(
            "cou > 0"
        )
        flagged_df = add_fallback_group_count(flagged_df, group_counts, min_count)
        flagged_df = flagged_df.withColumn(
            run, F.when(run_filter, _comparable_weight()).otherwise(0)
        ).drop("thin_groups")
    return flagged_df.select(*COMPARABLES.columns, *run_filters)


def filter_watched_series(clean_df: DataFrame, group_counts: DataFrame) -> DataFrame:
    """Keep listings of any trim whose series has an exact comparable."""
    return clean_df.join(
        prepare_lookup_for_join(group_counts.select("series").distinct()),
        "series",
        "left_semi",
    )


def filter_catalog_series(
    listings: DataFrame, config: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Keep listings whose series has a watched trim in the catalog."""
    series = get_exact_comparables(catalog, config).select("series").distinct()
    return listings.join(prepare_lookup_for_join(series), "series", "left_semi").select(
        listings.columns
    )


def compute_price_bands(
    clean_df: DataFrame, config: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compute each group's sample size and exact price quartiles, including the fallback pool for thin groups.

    Thin groups are joined to the pool's counts per price rather than to individual listings.
    """
    watched_name = F.when(F.col("watched"), F.col("model_name")).alias("model_name")
    prices = materialize(
        collapse(
            mark_watched(clean_df, config), "watched", watched_name, *POOL_KEY, "quotes"
        )
    )
    exact_df = prices.filter("watched")
    group_counts = prepare_lookup_for_join(
        exact_df.groupBy(*GROUP_KEY).agg(F.sum(WEIGHT_COLUMN).alias("cou"))
    )

    fallback_df = collapse(prices, *POOL_KEY, "quotes").join(
        thin_groups(group_counts, min_count), POOL_KEY
    )
    has_pool = (
        (F.col("cou") < min_count)
        & F.col("series").isNotNull()
        & F.col("auto").isNotNull()
    )
    in_own_pool = (
        has_pool & (F.col("model_year") == _year_from_model_name())
    ).eqNullSafe(True)
    exact_only_df = join_null_safe(exact_df, group_counts, GROUP_KEY).filter(
        ~in_own_pool
    )

    columns = [*GROUP_KEY, "cou", "quotes", WEIGHT_COLUMN]
    sample = prepare_lookup_for_join(
        fallback_df.select(columns).union(exact_only_df.select(columns))
    )
    quartiles = exact_quantiles(
        sample, [*GROUP_KEY, "cou"], "quotes", q25=0.25, q50=0.5, q75=0.75
    )
    return quartiles.withColumnRenamed(GROUP_SIZE, "sample_rows")
