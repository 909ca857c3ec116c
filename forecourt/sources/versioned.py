"""Versioned Parquet tables for incremental and streaming jobs."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.functions.numbers import row_hash
from forecourt.operators.joins import join_null_safe
from forecourt.sources.files import (
    list_folder,
    has_success_marker,
    write_with_success_marker,
)
from forecourt.workspace import cached, estimate_size_bytes, is_broadcastable

ROWS_PER_BUCKET = 250_000
_RANGES_PER_BUCKET = 16
_VERSION_PREFIX = "version="
# Segments are compacted once their total size reaches this multiple of the largest one.
_COMPACTION_GROWTH_FACTOR = 4


class _Segment(NamedTuple):
    """A folder holding the changes from version `first` to `last`. Its bucket count is a power of two.

    `rows` is the row count taken before the write. For a table with a `fold`, it excludes the last version's rows.
    """

    last: int
    first: int
    rows: int
    buckets: int

    @property
    def name(self) -> str:
        return (
            f"{_VERSION_PREFIX}{self.last:012d}-{self.first}-{self.rows}-{self.buckets}"
        )


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table whose write cost is roughly proportional to the size of the change.

    Each write adds a segment, hash-partitioned on `keys` into buckets of up to about `bucket_rows`
    rows. Key lookups read only the matching buckets. Unless the table is `ranged`, this becomes a
    full table scan once there are more keys than buckets. Each write also compacts the most recent
    segments that are not much larger than itself, so the number of live segments and the write
    amplification grow only logarithmically with table size.

    Jobs with unordered keys should set a `fold` and avoid lookups. Batches are then appended as they
    arrive, and merged with a key's earlier rows only during compaction or on read.
    Each such batch is computed once and is neither cached nor bucketed. Segments are compacted and
    bucketed once several of similar size have accumulated.

    A version is committed once its write completes and is never written again, so a job can fail at
    any point and safely retry its last step. Nothing is deleted; see `expired`.
    """

    spark: SparkSession
    path: str
    ddl: str
    keys: Sequence[str] = ()
    accumulates: bool = False
    """Whether a key's new rows are appended to its existing rows instead of replacing them."""
    bucket_rows: int = ROWS_PER_BUCKET
    ranged: bool = False
    """Whether to bucket by ranges of the first key. Suits sequential IDs that arrive together."""
    fold: Callable[[DataFrame], DataFrame] | None = None
    """Aggregates a key's new rows with its existing rows instead of replacing them. Must be associative and
    commutative: merging partial aggregates in any order must equal aggregating all rows at once."""

    def latest_version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return next((segment.last for segment in self._live()), -1)

    def holds(self, version: int) -> bool:
        """Return whether this version has been committed."""
        return version <= self.latest_version()

    def expired(self) -> list[str]:
        """List segment folders that are no longer read and can be deleted."""
        live = self._live()
        superseded = (
            segment
            for segment in self._parts()
            if live and segment.last <= live[0].last and segment not in live
        )
        return [f"{self.path}/{segment.name}" for segment in superseded]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in `only`. Key matching is null-safe."""
        live = self._live()
        if only is None:
            return self._current([self._scan(segment) for segment in live])
        keys_df = only.select(*self.keys).to(self._empty().select(*self.keys).schema)
        max_buckets = max((segment.buckets for segment in live), default=1)
        bucket_ids = (
            [
                row[0]
                for row in keys_df.select(self._bucket(max_buckets))
                .distinct()
                .collect()
            ]
            if max_buckets > 1
            else None
        )
        return self._current(
            [self._scan(segment, bucket_ids) for segment in live], keys_df
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with `df`, unless this version is already committed."""
        if not self.holds(version):
            with cached(self._as_stored(df)) as conformed_df:
                self._write(conformed_df, conformed_df.count(), first=0, last=version)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` by key (replacing, appending or aggregating), unless this version is already committed."""
        if self.holds(version):
            return
        if self.fold:
            self._fold_in(self._as_stored(df), version)
            return
        with cached(self._as_stored(df)) as updates_df:
            row_count, to_compact = updates_df.count(), []
            for segment in self._live():
                if segment.rows > 2 * (
                    row_count + sum(newer.rows for newer in to_compact)
                ):
                    break
                to_compact.append(segment)
            if not to_compact:
                self._write(updates_df, row_count, first=version, last=version)
                return
            with cached(
                self._current([updates_df, *map(self._scan, to_compact)])
            ) as merged_df:
                self._write(
                    merged_df,
                    merged_df.count(),
                    first=to_compact[-1].first,
                    last=version,
                )

    def _fold_in(self, batch_df: DataFrame, version: int) -> None:
        live = self._live()
        segment_dfs = [self._scan(segment) for segment in live]
        sizes = [estimate_size_bytes(df) for df in segment_dfs]
        eligible_counts = (
            n
            for n in range(len(live), 1, -1)
            if sum(sizes[:n]) >= _COMPACTION_GROWTH_FACTOR * max(sizes[:n])
        )
        if to_compact := segment_dfs[: next(eligible_counts, 0)]:
            existing_df = reduce(DataFrame.union, to_compact)
            merged_df = self._as_stored(batch_df.union(existing_df))
            self._write(
                merged_df,
                existing_df.count(),
                first=live[len(to_compact) - 1].first,
                last=version,
            )
        else:
            segment = _Segment(version, version, rows=0, buckets=1)
            write_with_success_marker(
                batch_df.withColumn("bucket", F.lit(0)),
                f"{self.path}/{segment.name}",
                partition_by="bucket",
            )

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return (self.fold(df) if self.fold else df).to(self._empty().schema)

    def _write(self, df: DataFrame, row_count: int, first: int, last: int) -> None:
        segment = _Segment(
            last,
            first,
            row_count,
            buckets=2 ** math.ceil(math.log2(max(row_count / self.bucket_rows, 1))),
        )
        bucketed_df = df.withColumn("bucket", self._bucket(segment.buckets)).hint(
            "rebalance", "bucket"
        )
        write_with_success_marker(
            bucketed_df, f"{self.path}/{segment.name}", partition_by="bucket"
        )

    def _bucket(self, num_buckets: int) -> Column:
        if self.ranged:
            range_id = F.call_function(
                "div",
                self.keys[0],
                F.lit(math.ceil(self.bucket_rows / _RANGES_PER_BUCKET)),
            )
            # Spread consecutive ranges evenly across buckets, and hash distant ones so that no stride causes skew.
            return F.pmod(
                range_id.bitwiseXOR(F.xxhash64(F.shiftright(range_id, 10))),
                F.lit(num_buckets),
            )
        return F.pmod(row_hash(*self.keys or self._empty().columns), F.lit(num_buckets))

    def _scan(
        self, segment: _Segment, bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read a segment, optionally pruned to the buckets that overlap `bucket_ids` from a finer partitioning."""
        folder = f"{self.path}/{segment.name}"
        bucket_dirs = {
            name
            for name in list_folder(self.spark, folder)
            if name.startswith("bucket=")
        }
        if bucket_ids is not None:
            bucket_dirs &= {
                f"bucket={bucket_id % segment.buckets}" for bucket_id in bucket_ids
            }
        paths = [f"{folder}/{name}" for name in sorted(bucket_dirs)]
        return (
            self.spark.read.schema(self.ddl).parquet(*paths) if paths else self._empty()
        )

    def _current(
        self, dfs_newest_first: list[DataFrame], keys_df: DataFrame | None = None
    ) -> DataFrame:
        layers = [
            df.withColumn("layer", F.lit(index))
            for index, df in enumerate(dfs_newest_first or [self._empty()])
        ]
        df = reduce(DataFrame.union, layers)
        if keys_df is not None:
            df = join_null_safe(df, keys_df.distinct(), self.keys, "left_semi")
        if len(layers) == 1 or self.accumulates:
            return df.drop("layer")
        updates_df = reduce(DataFrame.union, layers[:-1])
        base_df = layers[-1]
        if (
            keys_df is not None
            or not self.keys
            or is_broadcastable(base_df)
            or not is_broadcastable(updates_df)
        ):
            return self._settle(df)
        # The updates are small enough to broadcast, which avoids shuffling the unchanged base rows.
        matched_df, unchanged_df = (
            join_null_safe(base_df, updates_df, self.keys, how)
            for how in ("left_semi", "left_anti")
        )
        return self._settle(updates_df.union(matched_df)).union(
            unchanged_df.drop("layer")
        )

    def _settle(self, layered_df: DataFrame) -> DataFrame:
        """Merge layers by key: apply `fold` if set, otherwise keep the rows of each key's newest (lowest) layer."""
        if self.fold:
            return self._as_stored(layered_df.drop("layer"))
        newest_layer = F.min("layer").over(Window.partitionBy(*self.keys))
        return (
            layered_df.withColumn("top", newest_layer)
            .filter("layer = top")
            .drop("layer", "top")
        )

    def _empty(self) -> DataFrame:
        null_columns = (
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in StructType.fromDDL(self.ddl)
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    def _parts(self) -> list[_Segment]:
        suffixes = (
            name.removeprefix(_VERSION_PREFIX)
            for name in list_folder(self.spark, self.path)
            if name.startswith(_VERSION_PREFIX)
        )
        return [_Segment(*map(int, suffix.split("-"))) for suffix in suffixes]

    def _live(self) -> list[_Segment]:
        """Return the committed segments that no later segment supersedes, newest first."""
        live: list[_Segment] = []
        for segment in sorted(self._parts(), reverse=True):
            if (not live or segment.last < live[-1].first) and has_success_marker(
                self.spark, f"{self.path}/{segment.name}"
            ):
                live.append(segment)
        return live
