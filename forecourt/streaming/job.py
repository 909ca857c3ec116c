"""Shared streaming utilities: file sources, checkpointing and exactly-once batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from forecourt.schemas import Table
from forecourt.session import overriding
from forecourt.sources.files import (
    list_folder,
    has_success_marker,
    write_with_success_marker,
)
from forecourt.sources.versioned import VersionedTable

# Limit the micro-batch size so that a large backlog is processed in checkpointed increments.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Keep unbounded state on disk in RocksDB. Explicit session settings override these defaults.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataStreamReader:
    """Create a reader that ingests files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def read_parquet_stream(
    spark: SparkSession, folder: str, table: Table, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files arriving in `folder` using the table's declared schema."""
    return create_file_stream_reader(spark, max_bytes).schema(table.ddl).parquet(folder)


@dataclass(frozen=True)
class BatchLog:
    """An append-only Parquet table, partitioned by batch ID so that replaying a batch is idempotent."""

    spark: SparkSession
    path: str
    ddl: str

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been fully written."""
        return has_success_marker(self.spark, f"{self.path}/batch={batch_id}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it is already committed."""
        if not self.holds(batch_id):
            write_with_success_marker(df, f"{self.path}/batch={batch_id}")

    def read(self, batch_filter: str = "true") -> DataFrame:
        """Read the table, optionally filtered by a SQL predicate on the `batch` column."""
        if not list_folder(self.spark, self.path):
            return self.spark.createDataFrame([], self.ddl).limit(0)
        return (
            self.spark.read.schema(f"{self.ddl}, batch bigint")
            .parquet(self.path)
            .filter(batch_filter)
            .drop("batch")
        )


@dataclass(frozen=True)
class StreamJob:
    """A job that writes micro-batches of `rows` to `table` via `store`, resuming from any checkpoint in `folder`."""

    rows: DataFrame
    output_mode: str
    store: Callable[[DataFrame, int], None]
    table: BatchLog | VersionedTable
    folder: str
    large_state: bool = False
    """Whether the stream's state grows with the data."""
    partitions: int | None = None
    """Overrides the session's shuffle partitions. The state store's partition count is fixed on the first run."""

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Run the query in the background at the given trigger interval until it is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger_options) -> StreamingQuery:
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_once)
            .trigger(**trigger_options)
        )
        with overriding(self.rows.sparkSession, self._query_settings()):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _query_settings(self) -> dict[str, str]:
        """Return overrides for the session config, which the query copies at startup."""
        settings = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        if self.large_state:
            session_conf = self.rows.sparkSession.conf
            settings.update(
                {
                    key: session_conf.get(key, value)
                    for key, value in _LARGE_STATE_SETTINGS.items()
                }
            )
        return settings

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # The job stopped between the write and the checkpoint. Evaluate the batch anyway to update the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(batch_df, batch_id)
