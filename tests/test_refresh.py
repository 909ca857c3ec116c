from dataclasses import dataclass, field
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from forecourt import schemas
from forecourt.plans import refresh
from forecourt.plans.ads.current import CurrentAds
from forecourt.plans.market.backfill import market_history_backfill
from forecourt.plans.market.incremental import MonthlySeriesCounts
from forecourt.schemas import SchemaError
from forecourt.sources.publishing import Destination
from forecourt.sources.store import FolderStore, read_table
from forecourt.statements import load_sql
from tests.comparison import assert_same_rows, run_sql, write_tables
from tests.rows import RUN_DATE, to_multiset, make_df, listings

pytestmark = pytest.mark.usefixtures("spark")


@dataclass(frozen=True)
class FlakyStore(FolderStore):
    """Store that records write attempts and raises ConnectionError on the first planned forecast write."""

    received: list = field(default_factory=list)

    def replace(self, table, df):
        self.received.append(table)
        super().replace(table, df)

    def release(self, name, tables, run_date):
        self.received.extend(tables)
        super().release(name, tables, run_date)

    def replace_snapshot(self, table, df, run_date):
        self.received.append(table)
        if table == schemas.PLANNED_FORECAST and self.received.count(table) == 1:
            raise ConnectionError
        super().replace_snapshot(table, df, run_date)


def load_published_sql(table):
    if table == schemas.ADHOC_VALUATION:
        return (
            f"SELECT *, DATE '{RUN_DATE}' AS add_date FROM ({load_sql('adhoc_prices')})"
        )
    return load_sql(table.name)


def test_invalid_valuation_input_aborts_weekly_refresh_before_publishing(
    spark, small_dir, tmp_path
):
    (tmp_path / "requests.csv").write_text("select_model_id\n1\n")
    destination = Destination.in_folder(spark, f"{tmp_path}/published")
    with pytest.raises(SchemaError):
        refresh.refresh_week(
            RUN_DATE,
            FolderStore(spark, small_dir),
            f"{tmp_path}/requests.csv",
            destination,
        )
    assert not (tmp_path / "published").exists()


def test_failed_computation_leaves_targets_unchanged(spark):
    destination = Destination.in_folder(spark)
    destination.publish(
        {schemas.SERIES_COUNTS: make_df(schemas.SERIES_COUNTS.ddl, [("old", 1)])},
        RUN_DATE,
    )
    failing_df = make_df(schemas.PROVINCE_SUPPLY.ddl, [("b", "s", "p", 1)]).filter(
        "boolean(raise_error('broken'))"
    )
    with pytest.raises(Exception, match="broken"):
        destination.publish(
            {
                schemas.SERIES_COUNTS: make_df(schemas.SERIES_COUNTS.ddl, [("new", 2)]),
                schemas.PROVINCE_SUPPLY: failing_df,
            },
            RUN_DATE,
        )
    assert destination.primary.read(schemas.SERIES_COUNTS).collect() == [("old", 1)]


@pytest.mark.parametrize("order", [("may", "june"), ("june", "may", "june")])
def test_current_ads_merge_is_independent_of_batch_order(spark, tmp_path, order):
    may, june, july = (datetime(2018, month, 1) for month in (5, 6, 7))
    batches = {
        "may": [
            {"update_time": may, "load_time": july, "quotes": 10},
            {"color": None, "quotes": 1},
        ],
        "june": [
            *({"quotes": price, "load_time": july} for price in (None, 45, 40)),
            {"quotes": 30},
            {"color": None, "quotes": None, "load_time": july},
            {"update_time": None},
        ],
    }
    current_ads = CurrentAds(spark, str(tmp_path))
    for batch_name in order:
        current_ads.merge(listings(*batches[batch_name]), batch_name)
    actual = to_multiset(
        current_ads.table.read(),
        "color",
        "first_seen",
        "update_time",
        "load_time",
        "quotes",
    )
    assert actual == {
        ("white", may, june, july, 40): 1,
        (None, june, june, july, None): 1,
    }
    assert to_multiset(spark.read.parquet(current_ads.quarantine_dir), "delivery") == {
        "june": 1
    }


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def test_monthly_counts_process_each_listing_once_and_expire_old_months(
    spark, tmp_path, inbox
):
    september_listing = {
        "update_time": datetime(2017, 9, 9),
        "load_time": datetime(2017, 9, 10),
    }

    def run_update(run_date, loaded_before=None):
        counts = MonthlySeriesCounts(spark, f"{tmp_path}/counts")
        counts.update(str(inbox), run_date, loaded_before)
        return dict(counts.read().select("update_month", "count_s").collect())

    assert run_update(date(2018, 8, 21)) == {}
    write_tables(
        inbox,
        first=listings(september_listing, {}, {"load_time": datetime(2018, 8, 28)}),
    )
    august = date(2018, 8, 28)
    assert run_update(august, loaded_before=august) == {
        date(2017, 9, 1): 1,
        date(2018, 6, 1): 1,
    }
    assert (
        run_update(RUN_DATE)
        == run_update(RUN_DATE)
        == run_update(RUN_DATE, loaded_before=august)
        == {date(2018, 6, 1): 2}
    )
    with pytest.raises(ValueError, match="2018-08-28 needs months that expired"):
        run_update(august)
    write_tables(inbox, first=listings({}))
    with pytest.raises(ValueError, match="first.parquet was rewritten"):
        run_update(RUN_DATE)


@pytest.mark.parametrize("fate", ["kept", "purged", "unreadable"])
def test_counts_with_late_batch_match_full_recompute_regardless_of_processed_file_state(
    spark, small_dir, tmp_path, inbox, fate
):
    listings_df = read_table(spark, small_dir, schemas.LOADED_LISTINGS)
    counts = MonthlySeriesCounts(spark, f"{tmp_path}/counts")
    processed_file = inbox / "punctual.parquet"
    write_tables(inbox, punctual=listings_df.filter(F.hash("mile") % 5 != 0))
    counts.update(str(inbox), date(2018, 8, 28))
    if fate == "purged":
        processed_file.unlink()
    if fate == "unreadable":
        # Corrupt the file to verify that processed files are not read again.
        processed_file.write_bytes(bytes(processed_file.stat().st_size))
    write_tables(inbox, late=listings_df.filter(F.hash("mile") % 5 == 0))
    for _ in range(2):
        counts.update(str(inbox), RUN_DATE)
        assert_same_rows(
            counts.read(), run_sql(small_dir, load_sql("series_counts_incremental"))
        )


def test_overlapping_backfills_match_single_full_backfill(spark, small_dir, tmp_path):
    history_store = FolderStore(spark, str(tmp_path))
    for start_date, end_date in (
        (date(2018, 3, 6), RUN_DATE),
        (date(2017, 9, 26), date(2018, 3, 25)),
    ):
        result_df = market_history_backfill(
            spark, small_dir, end_date, start_date, history_store
        )
    assert_same_rows(result_df, run_sql(small_dir, load_sql("market_history_backfill")))
