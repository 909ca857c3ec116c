"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.workspace import materialize, prepare_lookup_for_join

_BYTES_PER_CORE = 4 << 20


def text_or_empty(column: str = "text") -> Column:
    """Sanitise text for Python workers, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use all cores. Larger inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimated_bytes < parallelism * _BYTES_PER_CORE
        else df
    )


def lane(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash `columns` to a deterministic, uniformly distributed bucket in [0, `num_buckets`)."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets)).cast("int")


def is_finite(number: Column) -> Column:
    """Return whether `number` is finite: false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(number.cast("double")) < float("inf"), F.lit(False))


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean norm of a numeric array."""
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def with_running_total(
    df: DataFrame, group_col: str, order_by: Sequence[str | Column], amount: Column
) -> DataFrame:
    """Add `before`: the sum of `amount` over the preceding rows with the same non-null `group_col` value.

    Groups are range-partitioned so that even a large group is summed in parallel. Range boundaries come
    from sampling, so the partitions are materialized first to keep them stable.
    """
    partitioned_df = materialize(
        df.repartitionByRange(group_col, *order_by).withColumn(
            "slice", F.spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(group_col).orderBy("slice")
    partition_offsets = (
        partitioned_df.groupBy(group_col, "slice")
        .agg(F.sum(amount).alias("total"))
        .select(
            group_col,
            "slice",
            (F.sum("total").over(offset_window) - F.col("total")).alias("before"),
        )
    )
    running_window = (
        Window.partitionBy(group_col, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df_with_offsets = partitioned_df.join(
        prepare_lookup_for_join(partition_offsets), [group_col, "slice"]
    )
    return df_with_offsets.withColumn(
        "before", F.col("before") + F.sum(amount).over(running_window) - amount
    ).drop("slice")
