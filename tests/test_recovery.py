"""Tests for target outages, catch-up, release rollback and resyncing one target from another."""

from dataclasses import dataclass, field, replace
from datetime import date

import pytest

from forecourt.plans.recovery import build_delivery_report, resync
from forecourt.plans.refresh import CONTROL_COLUMNS
from forecourt.schemas import (
    ADHOC_VALUATION,
    CAR_VALUATION,
    MARKET_RELEASE,
    MARKET_TABLES,
    SERIES_COUNTS,
)
from forecourt.sources.publishing import Destination
from forecourt.sources.store import FolderStore
from tests.rows import assert_rows, to_multiset, make_df

RUN_DATES = [date(2018, 9, day) for day in range(1, 6)]
TABLES = (*MARKET_TABLES, CAR_VALUATION, ADHOC_VALUATION)


@dataclass(frozen=True)
class SpyStore(FolderStore):
    """Store that records each table write, or raises ConnectionError if `is_down` is set."""

    written: list = field(default_factory=list)
    is_down: bool = False

    def _write(self, table, df):
        if self.is_down:
            raise ConnectionError
        self.written.append(table.name)
        return super()._write(table, df)


@pytest.fixture
def healthy(spark, tmp_path):
    targets = {
        name: SpyStore(spark, f"{tmp_path}/{name}") for name in ("primary", "replica")
    }
    return Destination(f"{tmp_path}/export", targets)


def with_failing_target(destination, name):
    failing_target = replace(destination.targets[name], is_down=True)
    return replace(destination, targets={**destination.targets, name: failing_target})


def publish(destination, run_date, control_value, tables=TABLES):
    results = {
        table: make_df(
            table.ddl, [{CONTROL_COLUMNS[table]: control_value, "add_date": run_date}]
        )
        for table in tables
    }
    market_results = {
        table: results.pop(table) for table in MARKET_TABLES if table in results
    }
    destination.publish_in_phases([market_results, results], run_date)


def read_control_values(target, tables=TABLES):
    return [
        sorted(to_multiset(target.read(table), CONTROL_COLUMNS[table]).elements())
        for table in tables
    ]


@pytest.mark.parametrize(
    ("down", "up"), [("replica", "primary"), ("primary", "replica")]
)
def test_catch_up_writes_only_pending_results_to_recovered_target(healthy, down, up):
    for run_date, control_value in (
        (RUN_DATES[0], 1),
        (RUN_DATES[1], 2),
        (RUN_DATES[1], 3),
    ):
        with pytest.raises(
            ConnectionError, match=f"{down} is still owed .*car_valuation of {run_date}"
        ):
            publish(with_failing_target(healthy, down), run_date, control_value)
    assert read_control_values(healthy.targets[up]) == [[3]] * 4 + [[1, 3]]

    assert len(healthy.catch_up()) == 6 and healthy.catch_up() == []
    assert (len(healthy.targets[down].written), len(healthy.targets[up].written)) == (
        6,
        15,
    )
    assert read_control_values(healthy.targets[down]) == read_control_values(
        healthy.targets[up]
    )
    assert_rows(
        build_delivery_report(healthy, down).filter(
            "table_name LIKE '%valuation' AND total != 2"
        ),
        (RUN_DATES[0], "car_valuation", "superseded", 1, 1, 1, 3),
        (RUN_DATES[0], "adhoc_valuation", "caught_up", 1, 1, 1, 1),
        (RUN_DATES[1], "car_valuation", "caught_up", 1, 3, 1, 3),
        (RUN_DATES[1], "adhoc_valuation", "caught_up", 1, 3, 1, 3),
    )


def test_resume_requires_incomplete_run_with_same_date_and_tables(healthy):
    with pytest.raises(ConnectionError):
        publish(with_failing_target(healthy, "replica"), RUN_DATES[0], 1, MARKET_TABLES)
    assert not healthy.resume(RUN_DATES[1], MARKET_TABLES) and not healthy.resume(
        RUN_DATES[0], TABLES
    )
    assert healthy.resume(RUN_DATES[0], MARKET_TABLES) and not healthy.resume(
        RUN_DATES[0], MARKET_TABLES
    )
    assert [len(target.written) for target in healthy.targets.values()] == [3, 3]


def test_rolled_back_run_is_not_resumed(healthy):
    publish(healthy, RUN_DATES[0], 1, MARKET_TABLES)
    with pytest.raises(ConnectionError):
        publish(with_failing_target(healthy, "replica"), RUN_DATES[1], 2)
    healthy.roll_back(MARKET_RELEASE)
    assert not healthy.resume(RUN_DATES[1], TABLES)


def test_retrying_unacknowledged_delivery_is_idempotent(healthy, monkeypatch):
    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setattr(
            "forecourt.sources.journal.RunJournal.acknowledge", simulate_crash
        )
        publish(healthy, RUN_DATES[0], 1, [ADHOC_VALUATION])
    assert healthy.resume(RUN_DATES[0], [ADHOC_VALUATION])
    assert [
        read_control_values(target, [ADHOC_VALUATION])
        for target in healthy.targets.values()
    ] == [[[1]]] * 2


def test_journal_expires_completed_runs_and_retains_pending_runs(healthy, monkeypatch):
    monkeypatch.setattr("forecourt.sources.journal._RUNS_REMEMBERED", 1)
    with pytest.raises(ConnectionError):
        publish(
            with_failing_target(healthy, "replica"), RUN_DATES[0], 1, [ADHOC_VALUATION]
        )
    for run_date in RUN_DATES[1:3]:
        publish(healthy, run_date, 2, [ADHOC_VALUATION])
    assert [result.run_date for result in healthy.journal.results()] == [
        RUN_DATES[0],
        RUN_DATES[2],
    ]
    assert [str(RUN_DATES[1]) in path for path in healthy.journal.expired()] == [True]
