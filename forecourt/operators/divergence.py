"""Compare a table with its replica, using bucket checksums to avoid shuffling matching rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import row_hash
from forecourt.operators.joins import join_null_safe
from forecourt.workspace import materialize


def find_mismatched_rows(
    primary: DataFrame,
    replica: DataFrame,
    partition_cols: Sequence[str] = (),
    rows_per_part: int = 256,
) -> DataFrame:
    """Return each distinct row whose `primary_copies` and `replica_copies` differ. Nulls compare equal.

    Each table is summarised independently. Rows are bucketed by `partition_cols`, such as a snapshot
    date, and by a content hash. A bucket's summary is its row count and the exact sums of two more hashes,
    an order-independent 128-bit checksum. Only buckets whose summaries differ are compared row by row.
    """
    columns = primary.columns
    bucket_key = [*partition_cols, "part"]
    row_counts = (df.groupBy(*partition_cols).count() for df in (primary, replica))
    num_buckets = (
        DataFrame.union(*row_counts).select(F.max("count")).first()[0] or 0
    ) // rows_per_part + 1
    bucket_id = F.pmod(row_hash(*columns), F.lit(num_buckets)).alias("part")
    bucketed_dfs = [df.select(*columns, bucket_id) for df in (primary, replica)]

    checksums = [
        F.sum(row_hash(*columns, seed=seed).cast("decimal(20)")).alias(f"sum_{seed}")
        for seed in (1, 2)
    ]
    summaries = DataFrame.union(
        *(
            df.groupBy(*bucket_key).agg(F.count("*").alias("size"), *checksums)
            for df in bucketed_dfs
        )
    )
    mismatched_buckets = materialize(
        summaries.groupBy(summaries.columns)
        .count()
        .filter("count = 1")
        .select(bucket_key)
        .distinct()
    )

    primary_subset, replica_subset = (
        join_null_safe(df, mismatched_buckets, bucket_key, "left_semi")
        for df in bucketed_dfs
    )
    return (
        primary_subset.withColumn("is_primary", F.lit(True))
        .union(replica_subset.withColumn("is_primary", F.lit(False)))
        .groupBy(columns)
        .agg(
            F.count_if("is_primary").alias("primary_copies"),
            F.count_if(~F.col("is_primary")).alias("replica_copies"),
        )
        .filter("primary_copies != replica_copies")
    )
