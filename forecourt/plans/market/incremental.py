"""Series counts updated incrementally from newly loaded listings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import day_of, timestamp_ntz_literal, month_of
from forecourt.operators.cleaning import DEFAULT_RULES, clean_listings
from forecourt.plans import RUN_DATE
from forecourt.schemas import LOADED_LISTINGS, Table
from forecourt.sources.files import is_folder, escape_glob
from forecourt.sources.store import FolderStore
from forecourt.workspace import materialize, make_scratch_path

MONTHLY_COUNTS = Table(
    "monthly_series_counts", "series string, update_month date, count_s bigint"
)
# Per-file watermark: rows loaded before `taken_before` have been processed; null means the whole file has.
_PROCESSED_FILES = Table("taken_files", "file string, size bigint, taken_before date")
_LISTINGS_WITH_FILE = Table(LOADED_LISTINGS.name, f"{LOADED_LISTINGS.ddl}, file string")


class MonthlySeriesCounts:
    """Persisted counts of clean listings per series and update month.

    The job's checkpoint is the list of processed files, which is committed together with the counts.
    A run reads only files with unprocessed rows, so late-arriving files are counted regardless of their
    load times, and old files may be deleted from the source at any time. Source files must not be
    rewritten or renamed. A run date earlier than the last one is rejected if it needs expired months.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = FolderStore(spark, folder)

    def read(self) -> DataFrame:
        """Return the counts as of the last completed run."""
        return self.store.read_or_empty(MONTHLY_COUNTS)

    def update(
        self, listings_path: str, run_date: date, loaded_before: date | None = None
    ) -> None:
        """Add unprocessed listings from the Parquet files to the counts, and drop expired months."""
        self._refuse_expired_months(run_date)
        pinned_store = self.store.pinned()
        cutoff = F.lit(loaded_before).cast("date")
        processed_files_df = pinned_store.read_or_empty(_PROCESSED_FILES)
        pending_files_df = self._due_files(listings_path, processed_files_df, cutoff)
        counts_df = pinned_store.read_or_empty(MONTHLY_COUNTS)
        if paths := [
            escape_glob(path) for (path,) in pending_files_df.select("path").collect()
        ]:
            new_listings_df = clean_listings(
                self._arrivals(listings_path, paths, pending_files_df, loaded_before),
                run_date,
            )
            counts_df = counts_df.union(
                new_listings_df.select("series", month_of("update_time"), F.lit(1))
            )
        recent_df = counts_df.filter(
            F.col("update_month") >= DEFAULT_RULES.first_recent_day(run_date)
        )
        tables = {
            MONTHLY_COUNTS: recent_df.groupBy("series", "update_month").agg(
                F.sum("count_s").alias("count_s")
            ),
            _PROCESSED_FILES: processed_files_df.join(
                pending_files_df, "file", "left_anti"
            ).union(pending_files_df.select("file", "size", cutoff)),
        }
        self.store.release(MONTHLY_COUNTS.name, tables, run_date)

    def _refuse_expired_months(self, run_date: date) -> None:
        """Raise if the run needs expired months: their counts were dropped and their rows will not be reprocessed."""
        for last_run_date in self.store.release_dates(MONTHLY_COUNTS.name)[:1]:
            if DEFAULT_RULES.first_recent_day(
                run_date
            ) < DEFAULT_RULES.first_recent_day(last_run_date):
                raise ValueError(
                    f"A run for {run_date} needs months that expired in the run for {last_run_date}"
                )

    def _due_files(
        self, listings_path: str, processed_files_df: DataFrame, cutoff: Column
    ) -> DataFrame:
        """Return the files with unprocessed rows. `taken_before` is null for new files."""
        source_files_df = self.store.spark.read.format("binaryFile").load(listings_path)
        checkpoint_df = processed_files_df.withColumnRenamed("size", "taken_size")
        files_df = source_files_df.selectExpr(
            "_metadata.file_path AS file", "path", "length AS size"
        ).join(checkpoint_df, "file", "left")
        is_behind_cutoff = F.col("taken_before") < F.coalesce(cutoff, F.lit(date.max))
        pending_files_df = materialize(
            files_df.filter(
                is_behind_cutoff | ~F.col("size").eqNullSafe(F.col("taken_size"))
            )
        )
        if modified_file := pending_files_df.filter("size != taken_size").first():
            raise ValueError(
                f"{modified_file.file} was rewritten after its rows had been counted"
            )
        return pending_files_df

    def _arrivals(
        self,
        base_path: str,
        paths: Sequence[str],
        pending_files_df: DataFrame,
        loaded_before: date | None,
    ) -> DataFrame:
        # Subdirectory names may encode partition columns.
        options = (
            {"basePath": base_path} if is_folder(self.store.spark, base_path) else {}
        )
        raw_df = self.store.spark.read.options(**options).parquet(*paths)
        listings_df = _LISTINGS_WITH_FILE.conform(
            raw_df.withColumn("file", F.col("_metadata.file_path"))
        )
        if loaded_before:
            listings_df = listings_df.filter(
                F.col("load_time") < timestamp_ntz_literal(loaded_before)
            )
        return listings_df.join(pending_files_df, "file").filter(
            F.isnull("taken_before") | (day_of("load_time") >= F.col("taken_before"))
        )


def series_counts_incremental(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    weeks_back: Sequence[int] = (3, 2, 0, 0),
    output_dir: str | None = None,
) -> DataFrame:
    """Update the stored monthly series counts over a sequence of incremental runs, and return them.

    `weeks_back` gives each run's offset from `run_date`: by default two past runs, the current run, and a retry.
    A past run processes only the rows loaded before its date.
    """
    counts = MonthlySeriesCounts(
        spark, output_dir or make_scratch_path(spark, "series-counts")
    )
    listings_path = FolderStore(spark, data_dir).path(LOADED_LISTINGS)
    for weeks in weeks_back:
        batch_date = run_date - timedelta(weeks=weeks)
        counts.update(
            listings_path, batch_date, loaded_before=batch_date if weeks else None
        )
    return counts.read()
