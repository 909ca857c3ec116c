"""Utilities for materializing intermediate tables in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss, and gives Spark accurate size
statistics for choosing a join strategy. Tables that grow with the data never get a broadcast hint.
"""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.sources.files import make_temporary_folder, passing_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forecourt-"))
    return sc.getCheckpointDir()


@cache
def _create_run_folder(parent: str) -> str:
    return make_temporary_folder(SparkSession.active(), parent, prefix="forecourt-")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    return f"{_create_run_folder(get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory and delete it on exit, so streaming jobs do not accumulate scratch tables."""
    with passing_folder(spark, get_shared_folder(spark)) as folder:
        yield folder


def materialize_table(
    rows: DataFrame, name: str, output_dir: str | None, options: Mapping | None = None
) -> DataFrame:
    """Write `rows` to `<output_dir>/<name>.parquet` (or a scratch path if no `output_dir`) and read it back."""
    spark = rows.sparkSession
    path = (
        f"{output_dir}/{name}.parquet" if output_dir else make_scratch_path(spark, name)
    )
    rows.write.options(**options or {}).parquet(path, mode="overwrite")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to scratch storage and return a DataFrame that scans the result."""
    return materialize_table(rows, "table", output_dir=None)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` and unpersist on exit. Use in streaming jobs, where materialized tables would accumulate."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for `rows`. For a stored table this is the total file size; no files are opened."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def prepare_lookup_for_join(lookup_df: DataFrame) -> DataFrame:
    """Materialize an aggregated lookup before joining it to a large table, unless it is already broadcastable.

    Spark estimates an aggregate to be as large as its input, and would shuffle the other side of
    the join before learning the actual size. Materializing the lookup gives it accurate statistics:
    below the threshold it is broadcast, and above it Spark uses a regular shuffle join, in which
    adaptive query execution can split skewed keys.
    """
    return lookup_df if is_broadcastable(lookup_df) else materialize(lookup_df)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which is also the number of splits for a skewed key."""
    return int(rows.sparkSession._jconf.defaultNumShufflePartitions())


def repartition_if_small(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table across all cores before a fan-out step. Large tables are already distributed."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *keys)
        if is_broadcastable(rows)
        else rows
    )


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently, wait for all to finish, and return their results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
