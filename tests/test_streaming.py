"""Each input batch is processed by a new streaming query, so the tests also cover checkpoint recovery."""

import os
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forecourt.models.scoring import RateCard
from forecourt.schemas import ADHOC_REQUESTS, FINANCIALS, INVENTORY, LOADED_LISTINGS
from forecourt.sources.versioned import VersionedTable
from forecourt.streaming import dealer
from forecourt.streaming import listings as jobs
from forecourt.streaming.job import read_parquet_stream
from forecourt.workspace import make_scratch_path
from tests.damage import unreadable
from tests.rows import (
    RUN_DATE,
    to_multiset,
    catalog,
    financials,
    inventory,
    listings,
    rates,
    make_config_for_trims,
)

START = datetime(2018, 1, 1)


class InputFolder:
    def __init__(self, spark, path, table):
        path.mkdir()
        self.path = str(path)
        self.feed = read_parquet_stream(spark, self.path, table)

    def deliver(self, df):
        df.coalesce(1).write.parquet(self.path, mode="append")


@pytest.fixture
def inbox(spark, tmp_path):
    return InputFolder(spark, tmp_path / "listings", LOADED_LISTINGS)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def process_batch(job, inbox, *overrides):
    inbox.deliver(listings(*overrides))
    job.catch_up()
    return job.table.read()


def crash_before_commit(job, after_storing):
    """Run the pending micro-batch and fail before Spark commits it to the checkpoint."""

    def failing_store(batch_df, batch_id):
        if after_storing:
            job.store(batch_df, batch_id)
        else:
            batch_df.count()
        raise ConnectionError

    with pytest.raises(StreamingQueryException, match="ConnectionError"):
        replace(job, store=failing_store).catch_up()


@pytest.mark.parametrize("after_storing", [False, True])
def test_distinct_listings_are_written_exactly_once_after_crash(
    inbox, folder, after_storing
):
    job = jobs.distinct_clean_listings(inbox.feed, RUN_DATE, folder)
    assert job.table.read().isEmpty()
    inbox.deliver(listings({}, {}, {"color": None}, {"mile": 0}))
    crash_before_commit(job, after_storing)
    stored_df = process_batch(
        job,
        inbox,
        {"load_time": datetime(2020, 1, 1)},
        {"color": None},
        {"color": "red"},
    )
    assert to_multiset(stored_df, "color") == {"white": 1, None: 1, "red": 1}


def test_deduplication_state_contains_only_digests(spark, inbox, folder):
    job = jobs.distinct_clean_listings(inbox.feed, RUN_DATE, folder)
    later_update = {"update_time": datetime(2018, 6, 1, microsecond=1)}
    assert (
        process_batch(job, inbox, {}, {}, later_update, {"color": "x" * 5000}).count()
        == 3
    )
    state_df = spark.read.format("statestore").load(f"{folder}/checkpoint")
    assert to_multiset(
        state_df.select("key.*").select(F.size(F.array("*")), F.length("digest"))
    ) == {(1, 32): 3}


def test_newly_watched_series_includes_earlier_listings(inbox, folder):
    job = jobs.province_supply(
        inbox.feed, make_config_for_trims(1, 1), RUN_DATE, folder
    )
    assert process_batch(
        job, inbox, {"id_che300": 2}, {"id_che300": 2, "province": None}
    ).isEmpty()
    assert set(to_multiset(process_batch(job, inbox, {}), "province", "count_n")) == {
        ("North", 2),
        (None, 1),
    }


def test_processes_files_with_old_modification_times(inbox, folder):
    job = jobs.province_supply(inbox.feed, make_config_for_trims(1), RUN_DATE, folder)
    process_batch(job, inbox, {})
    earlier_files = set(Path(inbox.path).iterdir())
    inbox.deliver(listings({}))
    for path in set(Path(inbox.path).iterdir()) - earlier_files:
        os.utime(path, (START.timestamp(),) * 2)
    job.catch_up()
    assert to_multiset(job.table.read(), "count_n") == {2: 1}


@pytest.mark.parametrize("other_weeks", [9, 0], ids=["changes only", "whole table"])
def test_late_listing_updates_its_event_time_week(inbox, folder, other_weeks):
    job = jobs.watched_weekly_prices(
        inbox.feed, make_config_for_trims(1, 3), RUN_DATE, folder
    )
    other_listings = (
        {"id_che300": 3, "update_time": START + timedelta(weeks=week)}
        for week in range(other_weeks)
    )
    process_batch(
        job,
        inbox,
        {"update_time": START},
        {"update_time": datetime(2030, 1, 7)},
        {"id_che300": 2},
        *other_listings,
    )
    weekly_df = process_batch(
        job, inbox, {"update_time": datetime(2018, 1, 7, 23, 59), "quotes": 30}
    ).filter("id_che300 != 3")
    assert to_multiset(weekly_df) == {
        (1, date(2018, 1, 1), 2, 30, 40, 50): 1,
        (1, date(2030, 1, 7), 1, 50, 50, 50): 1,
    }


def test_feed_health_shortens_outage_when_late_rows_arrive(inbox, folder):
    def make_load_record(day_offset, **lag):
        load_time = START + timedelta(days=day_offset)
        return {
            "load_time": load_time,
            "update_time": load_time - timedelta(**lag) if lag else None,
        }

    job = jobs.feed_health(inbox.feed, folder)
    initial_df = process_batch(
        job,
        inbox,
        make_load_record(0, hours=168),
        make_load_record(0, hours=168, seconds=1),
        make_load_record(10, seconds=-1),
    )
    assert set(to_multiset(initial_df, "silent_days")) == {0, 9}
    updated_df = process_batch(job, inbox, make_load_record(4)).drop("car_platform")
    assert set(to_multiset(updated_df)) == {
        (date(2018, 1, 1), 2, 1, 0, 0, 0),
        (date(2018, 1, 5), 1, 0, 0, 1, 3),
        (date(2018, 1, 11), 1, 0, 1, 0, 5),
    }


def test_late_event_merges_two_listing_sessions(inbox, folder):
    def at_hour(hours):
        return START + timedelta(hours=hours)

    def make_event(hours, price):
        return {"color": None, "update_time": at_hour(hours), "quotes": price}

    job = jobs.ad_spells(inbox.feed, RUN_DATE, folder)
    columns = "first_seen", "last_seen", "updates", "first_quotes", "last_quotes"
    sessions_df = process_batch(
        job,
        inbox,
        make_event(0, 60),
        make_event(720, 55),
        make_event(1439, 50),
        make_event(3000, 40),
    )
    last_session = (at_hour(3000), at_hour(3000), 1, 40, 40)
    assert set(to_multiset(sessions_df, *columns)) == {
        (at_hour(0), at_hour(0), 1, 60, 60),
        (at_hour(720), at_hour(1439), 2, 55, 50),
        last_session,
    }

    inbox.deliver(
        listings(
            make_event(300, 58),
            make_event(0, 59),
            make_event(720, 55),
            make_event(1439, 51),
        )
    )
    crash_before_commit(job, after_storing=True)
    job.catch_up()
    assert to_multiset(job.table.read(), *columns) == {
        (at_hour(0), at_hour(1439), 4, 59, 50): 1,
        last_session: 1,
    }


def test_bargain_alerts_are_not_deduplicated_across_batches(inbox, folder):
    job = jobs.bargain_alerts(
        inbox.feed, make_config_for_trims(1, 1), rates({}), RUN_DATE, folder
    )
    query = job.start(every="100 milliseconds")
    try:
        inbox.deliver(
            listings(
                {"quotes": 47}, {"quotes": 49}, {"quotes": 9, "province": "Unrated"}
            )
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        process_batch(job, inbox, {"quotes": 47}, {"quotes": 9, "id_che300": 2}),
        "quotes",
    ) == {47: 2}


def test_each_request_produces_one_output_row(spark, tmp_path, folder):
    requests_dir = tmp_path / "requests"
    requests_dir.mkdir()
    job = dealer.request_quotes(
        str(requests_dir), catalog({}), RateCard(catalog({}), rates({})), folder
    )
    file_contents = [
        "select_model_id,select_regdate,select_mile,select_partition_month\n1,2017/1/1,10,2019/1/1\n7,,,\n",
        "select_partition_month,select_regdate,select_mile,select_model_id\n2019-1-1,2017-1-1,10,1\n,2017/1/1,?,1\n",
    ]
    for i, text in enumerate(file_contents):
        (requests_dir / f"{i}.csv").write_text(text)
        job.catch_up()
    actual = to_multiset(job.table.read(), "problem", "fb_price", "pm_price")
    assert actual == {
        (None, 60, 54): 2,
        ("trim", None, None): 1,
        ("mile", None, None): 1,
    }


def test_rejected_file_is_logged_and_later_files_are_processed(spark, tmp_path, folder):
    requests_dir = tmp_path / "requests"
    scratch_dir = Path(make_scratch_path(spark, "probe").removeprefix("file:")).parent
    requests_dir.mkdir()
    header = ",".join(ADHOC_REQUESTS.columns)
    scratch_paths_before = set(scratch_dir.iterdir())
    file_contents = [
        f"{header}\n1,2017/1/1,10,2019/1/1\n",
        "select_model_id,mileage\n1,2\n",
        f"{header}\n1,2017/1/1,20,2019/1/1\n",
    ]
    for i, text in enumerate(file_contents):
        (requests_dir / f"{i}.csv").write_text(text)
        job = dealer.request_quotes(
            str(requests_dir), catalog({}), RateCard(catalog({}), rates({})), folder
        )
        job.catch_up()
    assert to_multiset(job.table.read(), "fb_price") == {60: 1, 50: 1}
    ((rejected_file, missing_columns),) = (
        dealer.get_rejected_files_log(spark, folder).read().collect()
    )
    assert (
        rejected_file.endswith("1.csv")
        and missing_columns == "select_regdate, select_mile, select_partition_month"
    )
    assert set(scratch_dir.iterdir()) == scratch_paths_before


@pytest.fixture
def rows_looked_at(spark, monkeypatch) -> list[int]:
    """Record the total row count of the input files for each VersionedTable.read call."""
    original_read = VersionedTable.read
    row_counts = []

    def spy_read(table, only=None):
        df = original_read(table, only)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in df.inputFiles())
        )
        return df

    monkeypatch.setattr(VersionedTable, "read", spy_read)
    return row_counts


def test_batch_with_scattered_keys_does_not_read_stored_sessions(inbox, folder):
    job = jobs.ad_spells(inbox.feed, RUN_DATE, folder, bucket_rows=100)
    process_batch(
        job, inbox, *({"id_che300": trim_id, "quotes": 50} for trim_id in range(3000))
    )
    with unreadable(job.table.path):
        process_batch(
            job,
            inbox,
            *({"id_che300": trim_id, "quotes": 49} for trim_id in range(0, 3000, 3)),
        )
    assert to_multiset(job.table.read(), "updates", "last_quotes") == {
        (1, 50): 2000,
        (1, 49): 1000,
    }


def test_small_sales_batch_scans_few_stored_rows(
    spark, tmp_path, folder, rows_looked_at
):
    inventory_source = InputFolder(spark, tmp_path / "cars", INVENTORY)
    financials_source = InputFolder(spark, tmp_path / "money", FINANCIALS)
    job = dealer.sales_ledger(
        inventory_source.feed, financials_source.feed, folder, bucket_rows=100
    )
    for inventory_ids, financials_ids in (
        (range(3000), range(3000, 6000)),
        ([3000], [0]),
    ):
        rows_looked_at.clear()
        inventory_source.deliver(
            inventory(*({"car_id": car_id} for car_id in inventory_ids))
        )
        financials_source.deliver(
            financials(*({"car_id": car_id} for car_id in financials_ids))
        )
        job.catch_up()
    assert 0 < max(rows_looked_at) < 150 and to_multiset(
        job.table.read(), "car_id"
    ) == {0: 1, 3000: 1}


def test_sales_ledger_joins_streams_regardless_of_arrival_order(
    spark, tmp_path, folder
):
    inventory_source = InputFolder(spark, tmp_path / "cars", INVENTORY)
    financials_source = InputFolder(spark, tmp_path / "money", FINANCIALS)
    job = dealer.sales_ledger(inventory_source.feed, financials_source.feed, folder)
    inventory_source.deliver(
        inventory({}, {"car_id": 3}, {"car_id": 4, "is_sold": 0}, {"car_id": None})
    )
    financials_source.deliver(
        financials(
            {"car_id": 2, "cost": None}, {"car_id": 3}, {"car_id": 4}, {"car_id": None}
        )
    )
    crash_before_commit(job, after_storing=True)
    inventory_source.deliver(inventory({"car_id": 2}, {"car_id": 3}))
    financials_source.deliver(financials({}, {"car_id": 3}))
    job.catch_up()
    assert to_multiset(job.table.read(), "car_id", "margin") == {
        (1, 3000): 1,
        (2, None): 1,
        (3, 3000): 4,
    }
