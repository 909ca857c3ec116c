"""Measure listing coverage for each watched trim and track changes to the comparables between runs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import row_hash
from forecourt.functions.text import parse_year
from forecourt.operators.comparables import (
    GROUP_KEY,
    MIN_SAMPLE_SIZE,
    POOL_KEY,
    get_exact_comparables,
    thin_groups,
    get_watchlist,
)
from forecourt.schemas import COMPARABLES
from forecourt.workspace import materialize, prepare_lookup_for_join


def compute_watchlist_coverage(
    flagged_df: DataFrame,
    config: DataFrame,
    catalog: DataFrame,
    min_count: int = MIN_SAMPLE_SIZE,
) -> DataFrame:
    """Count raw and clean listings for every watched trim, given the output of `flag_rule_failures`.

    A trim without clean listings forms no group and is never widened; its coverage is reported as 'none'.
    """
    is_clean = F.col("failed_rule").isNull()
    listing_stats = flagged_df.groupBy("id_che300").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(is_clean).alias("clean_rows"),
        F.max(F.when(is_clean, F.col("update_time"))).alias("last_update"),
    )
    coverage = F.when(F.col("clean_rows") == 0, "none").when(
        F.col("clean_rows") < min_count, "thin"
    )
    return (
        get_watchlist(config)
        .join(
            catalog.select("id_che300", F.lit(True).alias("in_catalog")),
            "id_che300",
            "left",
        )
        .join(listing_stats, "id_che300", "left")
        .fillna({"in_catalog": False, "raw_rows": 0, "clean_rows": 0})
        .withColumn("coverage", coverage.otherwise("enough"))
    )


def compute_widening_bias(
    clean_df: DataFrame, config: DataFrame, min_count: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Compare mean asking prices of each thin group and its fallback pool. `bias` is pool mean / group mean - 1."""
    totals = prepare_lookup_for_join(
        clean_df.groupBy("id_che300", "model_name", *POOL_KEY).agg(
            F.count("*").alias("rows"), F.sum("quotes").alias("quotes")
        )
    )

    def summarise_prices(
        df: DataFrame, keys: list[str], count_col: str, mean_col: str
    ) -> DataFrame:
        return df.groupBy(keys).agg(
            F.sum("rows").alias(count_col),
            (F.sum("quotes") / F.sum("rows")).alias(mean_col),
        )

    groups = thin_groups(
        summarise_prices(
            get_exact_comparables(totals, config), GROUP_KEY, "cou", "own_quotes"
        ),
        min_count,
    )
    joined_df = groups.join(
        summarise_prices(totals, POOL_KEY, "pool_rows", "pool_quotes"), POOL_KEY, "left"
    ).fillna({"pool_rows": 0})
    bias = (F.try_divide("pool_quotes", "own_quotes") - 1).alias("bias")
    return joined_df.select(
        *GROUP_KEY, "cou", "own_quotes", "pool_rows", "pool_quotes", bias
    )


def stepwise_widening(
    clean_df: DataFrame,
    config: DataFrame,
    catalog: DataFrame,
    min_count: int = MIN_SAMPLE_SIZE,
    max_step: int = 6,
) -> DataFrame:
    """Find the first step at which each watched catalog trim has `min_count` listings, or `max_step` if none.

    Step 0 is the trim's own listings. Step k adds those of its series and gearbox whose model year
    is less than k years away. Each count is assigned to the first step that includes it, so one
    cumulative sum covers all steps.
    """
    year = parse_year(F.col("model_year"))
    sum_exprs = [F.sum("rows").alias("rows"), F.sum("retention").alias("retention")]
    counts = prepare_lookup_for_join(
        clean_df.groupBy("id_che300", "series", "auto", year.alias("year")).agg(
            F.count("*").alias("rows"), F.sum("quotes_p").alias("retention")
        )
    )
    trims = get_exact_comparables(catalog, config).select(
        "id_che300", "series", "auto", year.alias("trim_year")
    )

    def assign_widening_step(candidates: DataFrame, join_keys: list[str]) -> DataFrame:
        year_gap = F.abs(F.col("year") - F.col("trim_year"))
        return (
            trims.join(candidates, join_keys)
            .filter(year_gap < max_step)
            .withColumn("step", year_gap.cast("int") + 1)
        )

    exact_counts = counts.join(trims, "id_che300", "left_semi")
    pool_counts = assign_widening_step(
        counts.groupBy("series", "auto", "year").agg(*sum_exprs), ["series", "auto"]
    )
    overlap_counts = assign_widening_step(counts, ["id_che300", "series", "auto"])
    step_increments = (
        trims.selectExpr(
            "id_che300",
            f"explode(sequence(0, {max_step})) AS step",
            "0L AS rows",
            "0D AS retention",
        )
        .union(exact_counts.selectExpr("id_che300", "0", "rows", "retention"))
        .union(pool_counts.selectExpr("id_che300", "step", "rows", "retention"))
        .union(overlap_counts.selectExpr("id_che300", "step", "-rows", "-retention"))
        .groupBy("id_che300", "step")
        .agg(*sum_exprs)
    )

    cumulative_window = Window.partitionBy("id_che300").orderBy("step")
    sample_size = F.sum("rows").over(cumulative_window)
    samples = step_increments.withColumns(
        {
            "enough": sample_size >= min_count,
            "sample_rows": sample_size,
            "mean_retention": F.try_divide(
                F.sum("retention").over(cumulative_window), sample_size
            ),
        }
    )
    previous_below_min = F.col("sample_rows") - F.col("rows") < min_count
    final_steps = samples.filter(
        previous_below_min & (F.col("enough") | (F.col("step") == max_step))
    )
    return final_steps.drop("rows", "retention")


def sample_per_trim(
    clean_df: DataFrame, config: DataFrame, seed: int, size: int = MIN_SAMPLE_SIZE
) -> DataFrame:
    """Sample up to `size` distinct listings per watched trim, with a `weight` that scales to the population.

    Each row's sampling key, between 0 and 1, is a seeded hash of its content. The rows with the lowest keys
    are selected, so the sample does not depend on partitioning. A prefilter on the key leaves only a small
    multiple of `size` rows per trim to rank; the probability that it leaves too few is below 1e-40.
    """
    population = materialize(get_exact_comparables(clean_df, config).distinct())
    counts = population.groupBy("id_che300").agg(F.count("*").alias("population"))
    sample_key = row_hash(*COMPARABLES.columns, seed=seed) / 2.0**64 + 0.5
    candidates = population.join(prepare_lookup_for_join(counts), "id_che300").filter(
        sample_key * F.col("population") < 2 * size + 200
    )
    rank = F.row_number().over(
        Window.partitionBy("id_che300").orderBy(sample_key, *COMPARABLES.columns)
    )
    weight = F.greatest(F.col("population") / size, F.lit(1.0)).alias("weight")
    return (
        candidates.withColumn("draw", rank)
        .filter(F.col("draw") <= size)
        .select(*clean_df.columns, weight)
    )


def changed_comparables(run_weights: DataFrame) -> DataFrame:
    """Return the added and removed rows with their `copies`, given each listing's `old` and `new` weights.

    Listings with the same weight in both runs are filtered out before the shuffle.
    """
    delta = F.sum(F.col("new") - F.col("old")).alias("surplus")
    changes = (
        run_weights.filter("old != new")
        .groupBy(*COMPARABLES.columns)
        .agg(delta)
        .filter("surplus != 0")
    )
    return changes.selectExpr(
        *COMPARABLES.columns,
        "if(surplus > 0, 'added', 'removed') AS change",
        "abs(surplus) AS copies",
    )


def summarise_changes(run_weights: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the published rows kept, added and removed per series."""
    published_counts = run_weights.filter("old > 0").selectExpr(
        "series", "old", "0L AS added", "0L AS removed"
    )
    change_counts = changes.selectExpr(
        "series",
        "0L",
        "if(change = 'added', copies, 0)",
        "if(change = 'removed', copies, 0)",
    )
    return (
        published_counts.union(change_counts)
        .groupBy("series")
        .agg(
            (F.sum("old") - F.sum("removed")).alias("kept"),
            F.sum("added").alias("added"),
            F.sum("removed").alias("removed"),
        )
    )
