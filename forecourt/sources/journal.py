"""Publication journal that tracks each run's stored results and their delivery status per recipient."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from itertools import chain, product
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import Table
from forecourt.sources.commit_log import CommitLog
from forecourt.sources.files import list_folder, write_compact
from forecourt.workspace import run_concurrently

OWED = "owed"
ON_TIME = "on_time"
CAUGHT_UP = "caught_up"
SUPERSEDED = "superseded"
WITHDRAWN, RESTORED = "withdrawn", "restored"
# Recipient name for the CSV export. Unlike a target store, it does not retain earlier snapshots.
EXPORT_TARGET = "CSV export"
_RUNS_REMEMBERED = 12


@dataclass(frozen=True)
class Result:
    """A table produced by one `run`, with its delivery outcome for each recipient."""

    run: int
    run_date: date
    phase: int
    table: Table
    folder: str
    outcomes: dict[str, str]

    def is_owed_to(self, recipient: str) -> bool:
        return self.outcomes.get(recipient) == OWED

    def replaces(self, previous: "Result", recipient: str) -> bool:
        is_other_snapshot = (
            self.table.dated
            and self.run_date != previous.run_date
            and recipient != EXPORT_TARGET
        )
        return self.table.name == previous.table.name and not is_other_snapshot


@dataclass(frozen=True)
class RunJournal:
    """Log of runs and deliveries. A run commits once all its results are stored and no longer needs its sources.

    A delivery is acknowledged after it completes. Each overwrites a whole table or snapshot, so retrying an
    unacknowledged delivery is idempotent. Old results with no pending deliveries are pruned; see `expired`.
    """

    spark: SparkSession
    folder: str

    def record(
        self,
        phases: Sequence[Mapping[Table, DataFrame]],
        run_date: date,
        recipients: Sequence[str],
    ) -> list[Result]:
        """Compute and store a run's results and mark them pending, superseding the pending results they replace."""
        conformed = {
            table: table.conform(df)
            for results in phases
            for table, df in results.items()
        }
        folders = {
            table: f"{run_date}-{table.name}-{uuid4().hex}" for table in conformed
        }
        write_tasks = [
            partial(write_compact, df, self._path(folders[table]))
            for table, df in conformed.items()
        ]
        run_concurrently(self.spark, write_tasks)

        with self._log.changing() as journal:
            existing = _parse_results(journal)
            run = max((result.run for result in existing), default=0) + 1
            added = [
                Result(
                    run,
                    run_date,
                    phase,
                    table,
                    folders[table],
                    dict.fromkeys(recipients, OWED),
                )
                for phase, tables in enumerate(phases)
                for table in tables
            ]
            for old, new, recipient in product(existing, added, recipients):
                if old.is_owed_to(recipient) and new.replaces(old, recipient):
                    old.outcomes[recipient] = SUPERSEDED
            retained = [
                old
                for old in existing
                if old.run > run - _RUNS_REMEMBERED or OWED in old.outcomes.values()
            ]
            journal["results"] = [
                {**asdict(result), "run_date": str(result.run_date)}
                for result in retained + added
            ]
        return added

    def withdraw(self, tables: Sequence[Table]) -> list[Result]:
        """Withdraw these tables' results for the latest run date, then requeue and return the previous run's."""
        with self._log.changing() as journal:
            runs: dict[int, list[Result]] = {}
            for result in _parse_results(journal):
                if result.table in tables and WITHDRAWN not in result.outcomes.values():
                    runs.setdefault(result.run, []).append(result)
            latest_date = runs[max(runs)][0].run_date if runs else None
            prior_runs = [
                run
                for run in runs.values()
                if len(run) == len(tables) and run[0].run_date != latest_date
            ]
            if not prior_runs:
                raise LookupError("The journal keeps no earlier run of these tables")
            for result in chain.from_iterable(runs.values()):
                if result.run_date == latest_date or result in prior_runs[-1]:
                    result.outcomes.update(
                        dict.fromkeys(
                            result.outcomes,
                            OWED if result in prior_runs[-1] else WITHDRAWN,
                        )
                    )
        return prior_runs[-1]

    def acknowledge(
        self, results: Sequence[Result], recipient: str, outcome: str
    ) -> None:
        """Record that the results were delivered to a recipient."""
        folders = {result.folder for result in results}
        with self._log.changing() as journal:
            for result in _parse_results(journal):
                if result.folder in folders:
                    result.outcomes[recipient] = outcome

    def results(self) -> list[Result]:
        """Return the results of recent runs and any that are still pending, oldest first."""
        return _parse_results(self._log.read())

    def rows(self, result: Result) -> DataFrame:
        return self.spark.read.schema(result.table.ddl).parquet(
            self._path(result.folder)
        )

    def expired(self) -> list[str]:
        """List result folders that the journal no longer references. They can be deleted while no job is running."""
        referenced = {result.folder for result in self.results()}
        return [
            self._path(name)
            for name in list_folder(self.spark, self._path(""))
            if name not in referenced
        ]

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/log")

    def _path(self, name: str) -> str:
        return f"{self.folder}/results/{name}"


def _parse_results(journal: Mapping) -> list[Result]:
    """Parse the journal's results. Their `outcomes` are shared by reference, so mutating them updates the journal."""
    return [
        Result(
            **{
                **entry,
                "run_date": date.fromisoformat(entry["run_date"]),
                "table": Table(**entry["table"]),
            }
        )
        for entry in journal.get("results", ())
    ]
