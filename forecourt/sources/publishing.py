"""Publish result tables to a CSV export and replicate the same rows to every target."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import RELEASES, Table
from forecourt.sources.csv_files import write_csv
from forecourt.sources.journal import (
    CAUGHT_UP,
    EXPORT_TARGET,
    ON_TIME,
    RESTORED,
    WITHDRAWN,
    Result,
    RunJournal,
)
from forecourt.sources.store import FolderStore, Store
from forecourt.workspace import run_concurrently, make_scratch_path

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Destination:
    """Output locations for results: a CSV export folder and named targets, the first of which is the primary.

    A failed target does not block the others. Its error is raised after they complete, and its missed
    deliveries stay pending in the journal, which is stored in `journal_dir` (default: `<export_dir>/_journal`).

    Uncompressed, the export is several times larger than all other copies of a result combined, so it is
    gzipped by default. Disable `gzip_export` for consumers that cannot read gzip.
    """

    export_dir: str
    targets: Mapping[str, Store]
    journal_dir: str | None = None
    gzip_export: bool = True

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str | None = None) -> "Destination":
        """Set up exports, a primary and a replica under `folder`, defaulting to scratch space for a trial run."""
        folder = folder or make_scratch_path(spark, "published")
        targets = {
            name: FolderStore(spark, f"{folder}/{name}")
            for name in ("primary", "replica")
        }
        return cls(f"{folder}/export", targets)

    @property
    def primary(self) -> Store:
        return next(iter(self.targets.values()))

    @property
    def journal(self) -> RunJournal:
        return RunJournal(
            self.primary.spark, self.journal_dir or f"{self.export_dir}/_journal"
        )

    def publish(self, results: Mapping[Table, DataFrame], run_date: date) -> None:
        """Publish tables concurrently, writing each one to the targets sequentially."""
        self.publish_in_phases([results], run_date)

    def publish_in_phases(
        self, phases: Sequence[Mapping[Table, DataFrame]], run_date: date
    ) -> None:
        """Publish phases in order. A target receives a phase only after it has received the previous one.

        All results are materialized before any target is written, so a failed computation
        leaves the targets unchanged and all targets receive identical rows.
        """
        self._deliver(self.journal.record(phases, run_date, self._recipients), ON_TIME)

    def resume(self, run_date: date, tables: Collection[Table]) -> bool:
        """Resume the date's latest run of these tables from stored results. Return False if there is none to resume."""
        latest_by_table = {
            result.table: result
            for result in self.journal.results()
            if result.run_date == run_date
        }
        results = [
            latest_by_table[table] for table in tables if table in latest_by_table
        ]
        results = [
            result for result in results if WITHDRAWN not in result.outcomes.values()
        ]
        is_complete_run = (
            len(results) == len(tables) and len({result.run for result in results}) == 1
        )
        return is_complete_run and bool(self._deliver(results, CAUGHT_UP))

    def catch_up(self) -> list[Result]:
        """Deliver and return all pending results without reading any source. Superseded results are skipped."""
        return self._deliver(self.journal.results(), CAUGHT_UP)

    def roll_back(self, release: str) -> date:
        """Roll back a release for all recipients without reading any source, and return the restored run date.

        A folder store that retains the previous release only updates its manifest. Databases, the export and targets
        that missed it are reloaded from stored results. If one is down, call `catch_up` instead of rolling back again.
        """
        restored = self.journal.withdraw(RELEASES[release])
        run_date = restored[0].run_date
        for name, target in self.targets.items():
            if isinstance(target, FolderStore) and target.release_dates(release)[
                1:
            ] == [run_date]:
                target.roll_back(release)
                self.journal.acknowledge(restored, name, RESTORED)
        folders = {result.folder for result in restored}
        self._deliver(
            [result for result in self.journal.results() if result.folder in folders],
            RESTORED,
        )
        return run_date

    @property
    def _recipients(self) -> list[str]:
        return [*self.targets, EXPORT_TARGET]

    def _deliver(self, results: Sequence[Result], outcome: str) -> list[Result]:
        pending = sorted(
            (
                result
                for result in results
                if any(map(result.is_owed_to, self._recipients))
            ),
            key=_publish_order,
        )
        failures: dict[str, Exception] = {}

        def publish_batch(batch: Sequence[Result], recipients: Sequence[str]) -> None:
            for name in recipients:
                if to_publish := [
                    result for result in batch if result.is_owed_to(name)
                ]:
                    try:
                        self._write(to_publish, name)
                    except Exception as error:
                        failures.setdefault(name, error)
                        _log.error(
                            "Could not publish %s to %s", _describe(to_publish), name
                        )
                    else:
                        self.journal.acknowledge(to_publish, name, outcome)
                        _log.info("Published %s to %s", _describe(to_publish), name)

        for phase in (list(group) for _, group in groupby(pending, _publish_order)):
            healthy_targets = [name for name in self.targets if name not in failures]
            load_tasks = [
                partial(publish_batch, batch, healthy_targets)
                for batch in _group_by_release(phase)
            ]
            run_concurrently(
                self.primary.spark,
                [*load_tasks, partial(publish_batch, phase, [EXPORT_TARGET])],
            )
        if error := next(iter(failures.values()), None):
            for name in failures:
                undelivered = [
                    result
                    for result in self.journal.results()
                    if result.is_owed_to(name)
                ]
                error.add_note(
                    f"{name} is still owed {_describe(undelivered)}. Catch up once it is back."
                )
            raise error
        return pending

    def _write(self, results: Sequence[Result], recipient: str) -> None:
        tables = {result.table: self.journal.rows(result) for result in results}
        run_date = results[0].run_date
        if recipient == EXPORT_TARGET:
            export_csv = partial(write_csv, gzip=self.gzip_export)
            export_tasks = [
                partial(export_csv, df, f"{self.export_dir}/{table.name}")
                for table, df in tables.items()
            ]
            run_concurrently(self.primary.spark, export_tasks)
            return
        target = self.targets[recipient]
        if release := next(
            (
                name
                for name, members in RELEASES.items()
                if tables.keys() == set(members)
            ),
            None,
        ):
            target.release(release, tables, run_date)
            return
        for table, df in tables.items():
            if table.dated:
                target.replace_snapshot(table, df, run_date)
            else:
                target.replace(table, df)


def _publish_order(result: Result) -> tuple[int, int]:
    return result.run, result.phase


def _group_by_release(results: Sequence[Result]) -> list[list[Result]]:
    """Group results into one batch per release. A table outside any release gets its own batch."""
    release_by_table = {
        table: name for name, members in RELEASES.items() for table in members
    }
    batches: dict[str | Table, list[Result]] = {}
    for result in results:
        batches.setdefault(release_by_table.get(result.table, result.table), []).append(
            result
        )
    return list(batches.values())


def _describe(results: Sequence[Result]) -> str:
    return ", ".join(f"{result.table.name} of {result.run_date}" for result in results)


def publish_table(
    table: Table, df: DataFrame, run_date: date, destination: Destination | None
) -> DataFrame:
    """Publish one table and read it back from the primary. Use scratch space if no destination is given."""
    destination = destination or Destination.in_folder(df.sparkSession)
    destination.publish({table: df}, run_date)
    return destination.primary.read(table)
