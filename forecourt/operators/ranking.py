"""Top-k and exact order statistics for groups of any size."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.copies import WEIGHT_COLUMN, collapse
from forecourt.operators.joins import join_null_safe
from forecourt.workspace import is_broadcastable, materialize, prepare_lookup_for_join

GROUP_SIZE = "group_size"


def top_n_with_ties(
    df: DataFrame, keys: Sequence[str], order_col: str, n: int = 1
) -> DataFrame:
    """Return the top `n` rows per group by descending `order_col`, including ties, with the rank in `place`.

    Spark applies the rank limit within each partition before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(order_col)))
    return (
        df.filter(F.col(order_col).isNotNull())
        .withColumn("place", rank)
        .filter(F.col("place") <= n)
    )


def quantile_position(quantile: float) -> Column:
    """Return the position of a quantile in a group's sorted values, for use with `values_at`."""
    return (F.col(GROUP_SIZE) - 1) * quantile


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute each group's `group_size` and one linearly interpolated quantile per keyword argument."""
    return values_at(
        df,
        keys,
        value_col,
        {name: quantile_position(quantile) for name, quantile in quantiles.items()},
    )


def values_at(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's `group_size` and the values at the given positions in its sorted non-null values.

    Positions are zero-based expressions over `group_size`; fractional positions are interpolated.
    Spark's `percentile` holds all of a group's distinct values in one task's memory. To avoid that,
    large groups are split into range partitions and ranked in parallel.
    """
    counts = collapse(df.filter(F.col(value_col).isNotNull()), *keys, value_col)
    if is_broadcastable(counts):
        group_size = F.sum(WEIGHT_COLUMN).over(Window.partitionBy(*keys))
        ranked = counts.withColumns(
            {GROUP_SIZE: group_size, "before": _preceding_row_count(keys, value_col)}
        )
    else:
        ranked = _rank_in_range_partitions(
            counts, keys, value_col, list(positions.values())
        )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(_covers_position(F.floor(position)), F.col(value_col)))
        upper = F.max(F.when(_covers_position(F.ceil(position)), F.col(value_col)))
        return lower + (position - F.floor(position)) * (upper - lower)

    agg_exprs = [
        interpolate(position).alias(name) for name, position in positions.items()
    ]
    return ranked.groupBy(*keys, GROUP_SIZE).agg(*agg_exprs)


def _preceding_row_count(keys: Sequence[str], order_col: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(WEIGHT_COLUMN).over(cumulative_window) - F.col(WEIGHT_COLUMN)


def _covers_position(position: Column) -> Column:
    return (F.col("before") <= position) & (
        position < F.col("before") + F.col(WEIGHT_COLUMN)
    )


def _rank_in_range_partitions(
    counts: DataFrame, keys: Sequence[str], value_col: str, positions: list[Column]
) -> DataFrame:
    """Rank values only in the range partitions that contain a requested position.

    Range partitioning balances partitions regardless of the value distribution. Its boundaries are
    sampled, so the partitions are materialized before they are counted.
    """
    partitioned = materialize(
        counts.repartitionByRange(*keys, value_col).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    group_size = F.sum(WEIGHT_COLUMN).over(Window.partitionBy(*keys))
    target_partitions = (
        collapse(partitioned, *keys, "slice")
        .withColumns(
            {GROUP_SIZE: group_size, "before": _preceding_row_count(keys, "slice")}
        )
        .filter(
            reduce(
                or_,
                (
                    _covers_position(round_fn(pos))
                    for pos in positions
                    for round_fn in (F.floor, F.ceil)
                ),
            )
        )
        .drop(WEIGHT_COLUMN)
    )
    partition_keys = [*keys, "slice"]
    ranked = join_null_safe(
        partitioned, prepare_lookup_for_join(target_partitions), partition_keys
    )
    return ranked.withColumn(
        "before", F.col("before") + _preceding_row_count(partition_keys, value_col)
    )
