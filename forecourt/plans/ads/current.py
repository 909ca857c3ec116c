"""A persisted table of each ad's latest state, updated incrementally from batches of raw listings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.ads import AD_KEY, AD_KEY_DDL, latest_states
from forecourt.schemas import LOADED_LISTINGS
from forecourt.sources.versioned import ROWS_PER_BUCKET, VersionedTable
from forecourt.workspace import run_concurrently

_STATE_DDL = f"{AD_KEY_DDL}, first_seen timestamp_ntz, update_time timestamp_ntz, load_time timestamp_ntz, quotes double"


class CurrentAds:
    """The current-state table and its quarantine, stored under one directory.

    Batches may arrive late, more than once or out of order. A batch's keys are spread across the whole
    table, so existing rows are not looked up. The table merges each ad's states itself, which lets a
    small batch be written without scanning a large table's files.
    """

    def __init__(
        self, spark: SparkSession, folder: str, bucket_rows: int = ROWS_PER_BUCKET
    ):
        table_options = {"bucket_rows": bucket_rows, "fold": latest_states}
        self.table = VersionedTable(
            spark, f"{folder}/table", _STATE_DDL, AD_KEY, **table_options
        )
        self.quarantine_dir = f"{folder}/quarantine"

    def merge(self, batch: DataFrame, batch_id: str) -> None:
        """Upsert a batch of ads. Rows with a null `update_time` are quarantined under `batch_id`."""
        batch = LOADED_LISTINGS.conform(batch)
        invalid_rows = batch.filter("update_time IS NULL")
        write_quarantine = partial(
            invalid_rows.write.parquet,
            f"{self.quarantine_dir}/delivery={batch_id}",
            "overwrite",
        )
        run_concurrently(
            self.table.spark,
            [
                write_quarantine,
                partial(self._upsert, batch.dropna(subset="update_time")),
            ],
        )

    def _upsert(self, valid_rows: DataFrame) -> None:
        self.table.upsert(
            valid_rows.withColumn("first_seen", F.col("update_time")),
            self.table.latest_version() + 1,
        )
