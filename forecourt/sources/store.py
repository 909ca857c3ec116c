"""Table storage backends. The same store can be a job's source or one of its targets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial, reduce
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schemas import Table
from forecourt.sources.commit_log import CommitLog
from forecourt.sources.files import list_folder, exists, write_compact
from forecourt.workspace import run_concurrently, is_broadcastable

SNAPSHOT_COLUMN = "add_date"
_UNPARTITIONED_KEY = "whole"
# A table's data folders, keyed by snapshot date. Rows outside any snapshot use `_UNPARTITIONED_KEY`.
_PartitionFolders = dict[str, list[str]]


class Store(Protocol):
    """Interface that jobs use to access tables in a folder or a database."""

    spark: SparkSession

    def name_of(self, table: Table) -> str:
        """Return the table's physical name in this store."""

    def read(self, table: Table, **since: date) -> DataFrame:
        """Read the table and validate its schema.

        A keyword such as `update_time=day` filters out rows with an earlier or null date at the source.
        """

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, creating it if necessary."""

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`. On failure, the existing data is preserved."""

    def replace_snapshot(self, table: Table, df: DataFrame, run_date: date) -> None:
        """Overwrite the run date's snapshot with `df`, even if `df` is empty. Other dates are unaffected."""

    def replace_snapshots(
        self, table: Table, df: DataFrame, run_dates: Sequence[date]
    ) -> None:
        """Overwrite each date's snapshot with the rows that have that `add_date`, in one pass."""

    def release(
        self, name: str, tables: Mapping[Table, DataFrame], run_date: date
    ) -> None:
        """Atomically overwrite several tables. On failure, all of them keep their existing data."""


@dataclass(frozen=True)
class FolderStore:
    """Parquet tables in a folder. External tables, written by other tools, are at `<folder>/<name>.parquet`.

    `tables` overrides table names, and `text_dates` accepts dates and timestamps stored as strings.

    Each write stages its rows in a new folder under `_data` and commits by referencing that folder in a small
    manifest under `_log`, so readers see either the old or the new table even if the write fails. Data files are
    never moved, modified or deleted; see `expired`. Only one application may write to a store at a time.

    Snapshots from one large write share data files. When some of them are overwritten, the manifest
    marks their dates as dropped from that folder, and reads filter those rows out.
    """

    spark: SparkSession
    folder: str
    tables: Mapping[str, str] = field(default_factory=dict, kw_only=True)
    text_dates: bool = field(default=False, kw_only=True)
    version: int | None = field(default=None, kw_only=True)
    """The manifest version to read. Defaults to the latest at the time of each read."""

    def name_of(self, table: Table) -> str:
        return self.tables.get(table.name, table.name)

    def path(self, table: Table) -> str:
        """Return the external table's path, which is read until the store writes its own table of that name."""
        return f"{self.folder}/{self.name_of(table)}.parquet"

    def pinned(self) -> "FolderStore":
        """Return the store pinned to its current version, for consistent reads across tables despite later writes."""
        return replace(self, version=self._log.read(self.version)["version"])

    def read(self, table: Table, **since: date) -> DataFrame:
        if not (entry := self._entry(table)):
            stored_df = self.spark.read.parquet(self.path(table))
        elif _list_data_folders(entry):
            stored_df = self._current_rows(entry)
        else:
            stored_df = Table(table.name, entry["ddl"]).empty(self.spark)
        df = table.conform(stored_df, self.text_dates)
        for column, start_date in since.items():
            df = df.filter(
                F.col(column) >= F.lit(start_date.isoformat()).cast(table.types[column])
            )
        return df

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        table_exists = self._entry(table) or exists(self.spark, self.path(table))
        return self.read(table) if table_exists else table.empty(self.spark)

    def append(self, table: Table, df: DataFrame) -> None:
        self._amend(table, self._write(table, df))

    def replace(self, table: Table, df: DataFrame) -> None:
        entry = {"ddl": table.ddl, "parts": self._write(table, df)}
        with self._log.changing() as manifest:
            manifest.setdefault("tables", {})[self.name_of(table)] = entry

    def replace_snapshot(self, table: Table, df: DataFrame, run_date: date) -> None:
        staged = self._write(
            replace(table, dated=False), df.withColumn(SNAPSHOT_COLUMN, F.lit(run_date))
        )
        self._amend(table, {str(run_date): staged[_UNPARTITIONED_KEY]}, [run_date])

    def replace_snapshots(
        self, table: Table, df: DataFrame, run_dates: Sequence[date]
    ) -> None:
        self._amend(
            table,
            self._write(table, df.filter(F.col(SNAPSHOT_COLUMN).isin(*run_dates))),
            run_dates,
        )

    def release(
        self, name: str, tables: Mapping[Table, DataFrame], run_date: date
    ) -> None:
        staged = run_concurrently(
            self.spark,
            [partial(self._write, table, df) for table, df in tables.items()],
        )
        entries = {
            self.name_of(table): {"ddl": table.ddl, "parts": parts}
            for table, parts in zip(tables, staged)
        }
        with self._log.changing() as manifest:
            current_release = manifest.setdefault("releases", {}).get(name)
            is_rerun = current_release and current_release["run_date"] == str(run_date)
            prior_version = (
                current_release["previous"] if is_rerun else manifest["version"]
            )
            manifest["releases"][name] = {
                "run_date": str(run_date),
                "tables": list(entries),
                "previous": prior_version,
            }
            manifest.setdefault("tables", {}).update(entries)

    def release_dates(self, name: str) -> list[date]:
        """Return the release's current run date, followed by the date it can be rolled back to, if any."""
        return [
            date.fromisoformat(manifest["releases"][name]["run_date"])
            for manifest in self._releases(name)
        ]

    def roll_back(self, name: str) -> date:
        """Roll back a release's tables to the previous release and return its run date.

        Reruns of one date count as one release. Only one rollback step is retained, and other tables are unaffected.
        """
        with self._log.changing() as manifest:
            if len(history := self._releases(name)) < 2:
                raise LookupError(f"{self.folder} keeps no earlier {name} release")
            prior_release = history[1]["releases"][name]
            manifest["tables"].update(
                {
                    table: history[1]["tables"][table]
                    for table in prior_release["tables"]
                }
            )
            manifest["releases"][name] = {**prior_release, "previous": 0}
        return date.fromisoformat(prior_release["run_date"])

    def expired(self) -> list[str]:
        """List data folders not needed for reads or rollbacks. They can be deleted while no job is running."""
        manifest = self._log.read()
        entries = list(manifest.get("tables", {}).values())
        for name in manifest.get("releases", ()):
            for prior_manifest in self._releases(name)[1:]:
                entries += [
                    prior_manifest["tables"][table]
                    for table in prior_manifest["releases"][name]["tables"]
                ]
        referenced = {
            folder.partition("/")[0]
            for entry in entries
            for folder in _list_data_folders(entry)
        }
        return [
            self._data(name)
            for name in list_folder(self.spark, self._data(""))
            if name not in referenced
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_log")

    def _data(self, name: str) -> str:
        return f"{self.folder}/_data/{name}"

    def _entry(self, table: Table) -> dict | None:
        return self._log.read(self.version).get("tables", {}).get(self.name_of(table))

    def _scan(self, ddl: str, *folders: str) -> DataFrame:
        return self.spark.read.schema(ddl).parquet(*map(self._data, folders))

    def _current_rows(self, entry: Mapping) -> DataFrame:
        dropped = entry.get("dropped", {})
        snapshot_date = F.col(SNAPSHOT_COLUMN)
        intact_folders = [
            folder for folder in _list_data_folders(entry) if folder not in dropped
        ]
        scans = [self._scan(entry["ddl"], *intact_folders)] if intact_folders else []
        for folder, dropped_dates in dropped.items():
            is_current = snapshot_date.isNull() | ~snapshot_date.isin(
                *map(date.fromisoformat, dropped_dates)
            )
            scans.append(self._scan(entry["ddl"], folder).filter(is_current))
        return reduce(DataFrame.union, scans)

    def _releases(self, name: str) -> list[dict]:
        """Return the manifests of the current and previous release, where they exist."""
        manifest = self._log.read()
        if name not in manifest.get("releases", ()):
            return []
        prior_manifest = self._log.read(manifest["releases"][name]["previous"])
        return (
            [manifest, prior_manifest]
            if name in prior_manifest.get("releases", ())
            else [manifest]
        )

    def _write(self, table: Table, df: DataFrame) -> _PartitionFolders:
        """Stage rows in a new data folder that is not yet visible to readers."""
        name = f"{self.name_of(table)}-{uuid4().hex}"
        df = table.conform(df)
        if not table.dated:
            write_compact(df, self._data(name))
            return {_UNPARTITIONED_KEY: [name]}
        return (
            self._write_by_date(name, df)
            if is_broadcastable(df)
            else self._write_together(name, table, df)
        )

    def _write_by_date(self, name: str, df: DataFrame) -> _PartitionFolders:
        rebalanced_df = df.withColumn("snapshot", F.col(SNAPSHOT_COLUMN)).hint(
            "rebalance", "snapshot"
        )
        write_compact(rebalanced_df, self._data(name), partition_by="snapshot")
        partition_dirs = (
            child
            for child in list_folder(self.spark, self._data(name))
            if child.startswith("snapshot=")
        )
        return {
            child.removeprefix("snapshot="): [f"{name}/{child}"]
            for child in partition_dirs
        }

    def _write_together(
        self, name: str, table: Table, df: DataFrame
    ) -> _PartitionFolders:
        """Write rows unpartitioned, since shuffling by date would need several times the space of the output."""
        write_compact(df, self._data(name))
        dates_df = self._scan(table.ddl, name).select(SNAPSHOT_COLUMN).distinct()
        return {
            day or _UNPARTITIONED_KEY: [name]
            for (day,) in dates_df.select(
                F.col(SNAPSHOT_COLUMN).cast("string")
            ).collect()
        }

    def _amend(
        self,
        table: Table,
        new_partitions: _PartitionFolders,
        dates_to_drop: Sequence[date] = (),
    ) -> None:
        """Drop snapshots and add partitions in one commit. An external table is first copied into the store, once."""
        if not self._entry(table) and exists(self.spark, self.path(table)):
            self.replace(table, self.read(table))
        with self._log.changing() as manifest:
            entry = manifest.setdefault("tables", {}).setdefault(
                self.name_of(table), {"ddl": table.ddl, "parts": {}}
            )
            dropped = entry.get("dropped", {})
            for day in map(str, dates_to_drop):
                for folder in entry["parts"].pop(day, ()):
                    dropped.setdefault(folder, []).append(day)
            entry["dropped"] = {
                folder: dropped[folder]
                for folder in _list_data_folders(entry)
                if folder in dropped
            }
            for key, folders in new_partitions.items():
                entry["parts"].setdefault(key, []).extend(folders)


def _list_data_folders(entry: Mapping) -> list[str]:
    return list(
        dict.fromkeys(
            folder for folders in entry["parts"].values() for folder in folders
        )
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a Parquet folder and validate its schema."""
    return FolderStore(spark, data_dir).read(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables from a Parquet folder and validate their schemas."""
    return [read_table(spark, data_dir, table) for table in tables]
