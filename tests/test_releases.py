"""Folder tables commit atomically through a manifest file, and releases can be rolled back."""

from datetime import date
from pathlib import Path

import pytest

from forecourt.schemas import FINANCIALS, INVENTORY, SERIES_COUNTS, Table
from forecourt.sources import files
from forecourt.sources.commit_log import CommitLog
from forecourt.sources.store import FolderStore
from tests.comparison import write_tables
from tests.rows import to_multiset, financials, make_df, inventory

HISTORY = Table("history", "id bigint, add_date date", dated=True)
RUN_DATES = [date(2018, 9, day) for day in (4, 11, 18)]


@pytest.fixture
def store(spark, tmp_path):
    return FolderStore(spark, str(tmp_path))


def release(store, car_id, run_date):
    store.release(
        "cars",
        {
            FINANCIALS: financials({"car_id": car_id}),
            INVENTORY: inventory({"car_id": car_id}),
        },
        run_date,
    )


def cars(store):
    return [
        car_id
        for table in (FINANCIALS, INVENTORY)
        for car_id in to_multiset(store.read(table), "car_id").elements()
    ]


def get_data_file_mtimes(store):
    return {
        path: path.stat().st_mtime_ns for path in Path(store.folder).rglob("*.parquet")
    }


@pytest.mark.parametrize("is_committed", [False, True])
def test_commit_is_atomic_on_crash_and_moves_no_data_files(
    store, monkeypatch, is_committed
):
    release(store, 1, RUN_DATES[0])
    store.replace_snapshot(
        HISTORY, make_df(HISTORY.ddl, [(1, RUN_DATES[0])]), RUN_DATES[0]
    )
    original_move = files.move
    moved_suffixes = []
    mtimes_before = get_data_file_mtimes(store)

    def failing_move(spark, source, target):
        moved_suffixes.append(Path(target).suffix)
        if is_committed:
            original_move(spark, source, target)
        raise ConnectionError

    with monkeypatch.context() as patch:
        patch.setattr(files, "move", failing_move)
        with pytest.raises(ConnectionError):
            release(store, 2, RUN_DATES[1])
        with pytest.raises(ConnectionError):
            store.replace_snapshots(
                HISTORY, make_df(HISTORY.ddl, [(2, RUN_DATES[1])]), RUN_DATES[:2]
            )
    assert [*cars(store), *to_multiset(store.read(HISTORY), "id")] == [
        1 + is_committed
    ] * 3
    release(store, 3, RUN_DATES[1])
    assert (
        cars(store) == [3, 3]
        and moved_suffixes == [".json"] * 2
        and mtimes_before.items() <= get_data_file_mtimes(store).items()
    )


def test_pinned_reader_ignores_later_releases(store):
    release(store, 1, RUN_DATES[0])
    reader = store.pinned()
    release(store, 2, RUN_DATES[1])
    assert (cars(reader), cars(store)) == ([1, 1], [2, 2])


def test_rollback_skips_reruns_writes_no_data_and_preserves_other_tables(store):
    for car_id, run_date in enumerate([*RUN_DATES, RUN_DATES[2]]):
        release(store, car_id, run_date)
    store.replace(SERIES_COUNTS, make_df(SERIES_COUNTS.ddl, [("later", 1)]))
    mtimes_before = get_data_file_mtimes(store)
    assert store.roll_back("cars") == RUN_DATES[1]
    assert (
        cars(store) == [1, 1]
        and store.read(SERIES_COUNTS).count() == 1
        and get_data_file_mtimes(store) == mtimes_before
    )
    with pytest.raises(LookupError):
        store.roll_back("cars")


def test_expires_only_data_not_needed_for_reads_or_rollback(spark, store):
    for car_id, run_date in enumerate(RUN_DATES):
        release(store, car_id, run_date)
    store.replace_snapshots(
        HISTORY, make_df(HISTORY.ddl, [(1, RUN_DATES[0]), (2, RUN_DATES[1])]), RUN_DATES
    )
    store.replace_snapshot(HISTORY, make_df(HISTORY.ddl, []), RUN_DATES[0])
    assert [
        to_multiset(spark.read.parquet(path), "car_id") for path in store.expired()
    ] == [{0: 1}] * 2


def test_large_history_is_written_without_shuffle_or_date_partitioning(
    spark, store, monkeypatch, nothing_is_small
):
    history_df = spark.range(0, 600, 1, 2).selectExpr(
        "id", "DATE '2018-09-18' - int(id % 52) * 7 AS add_date"
    )
    plans = []

    def spy_write(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        files.write_compact(df, *args, **kwargs)

    monkeypatch.setattr("forecourt.sources.store.write_compact", spy_write)
    store.append(HISTORY, history_df)
    assert [plan.count("Exchange") for plan in plans] == [0] and len(
        get_data_file_mtimes(store)
    ) == 2
    assert to_multiset(store.read(HISTORY)) == to_multiset(history_df)


def test_snapshots_written_together_can_be_replaced_individually(
    store, nothing_is_small
):
    store.append(
        HISTORY,
        make_df(
            HISTORY.ddl,
            [
                (1, RUN_DATES[0]),
                (2, RUN_DATES[1]),
                (3, RUN_DATES[2]),
                (3, RUN_DATES[2]),
                (4, None),
            ],
        ),
    )
    store.append(HISTORY, make_df(HISTORY.ddl, [(5, RUN_DATES[0]), (6, RUN_DATES[1])]))
    reader = store.pinned()
    mtimes_before = get_data_file_mtimes(store)
    store.replace_snapshot(
        HISTORY, make_df(HISTORY.ddl, [(7, RUN_DATES[0])]), RUN_DATES[0]
    )
    assert (
        sorted(to_multiset(store.read(HISTORY), "id").elements()) == [2, 3, 3, 4, 6, 7]
        and not store.expired()
    )
    store.replace_snapshots(
        HISTORY,
        make_df(HISTORY.ddl, [(8, RUN_DATES[1]), (9, RUN_DATES[2])]),
        RUN_DATES[1:],
    )
    assert (
        sorted(to_multiset(store.read(HISTORY), "id").elements()) == [4, 7, 8, 9]
        and len(store.expired()) == 1
    )
    store.replace_snapshots(HISTORY, make_df(HISTORY.ddl, []), RUN_DATES[:2])
    store.append(HISTORY, make_df(HISTORY.ddl, [(10, RUN_DATES[1])]))
    assert sorted(to_multiset(store.read(HISTORY), "id").elements()) == [4, 9, 10]
    assert (
        reader.read(HISTORY).count() == 7
        and mtimes_before.items() < get_data_file_mtimes(store).items()
    )


def test_date_partitioned_history_can_be_read_and_updated(spark, store):
    history_df = make_df(
        HISTORY.ddl, [(1, RUN_DATES[0]), (2, RUN_DATES[1])]
    ).selectExpr("*", "add_date AS snapshot")
    history_df.write.parquet(f"{store.folder}/_data/history-0", partitionBy="snapshot")
    with CommitLog(spark, f"{store.folder}/_log").changing() as manifest:
        partitions = {
            str(run_date): [f"history-0/snapshot={run_date}"]
            for run_date in RUN_DATES[:2]
        }
        manifest["tables"] = {"history": {"ddl": HISTORY.ddl, "parts": partitions}}
    store.replace_snapshots(
        HISTORY,
        make_df(HISTORY.ddl, [(3, RUN_DATES[1]), (4, RUN_DATES[2])]),
        RUN_DATES[1:],
    )
    assert to_multiset(store.read(HISTORY), "id") == {1: 1, 3: 1, 4: 1}


def test_append_to_externally_written_table_preserves_original_file(store, tmp_path):
    write_tables(tmp_path, financials=financials({}))
    mtimes_before = get_data_file_mtimes(store)
    store.append(FINANCIALS, financials({"car_id": 2}))
    assert (
        to_multiset(store.read(FINANCIALS), "car_id") == {1: 1, 2: 1}
        and mtimes_before.items() < get_data_file_mtimes(store).items()
    )
