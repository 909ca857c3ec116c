import pytest

from forecourt.cli import main
from forecourt.operators.valuation import Corrections
from forecourt.plans.ads.current import CurrentAds
from forecourt.plans.market.incremental import MonthlySeriesCounts
from forecourt.schemas import ADHOC_REQUESTS, SERIES_COUNTS
from forecourt.settings import RefreshSettings
from forecourt.sources.store import FolderStore, read_table
from tests.comparison import write_tables
from tests.rows import (
    to_multiset,
    catalog,
    financials,
    make_df,
    inventory,
    listings,
    rates,
    make_config_for_trims,
)

pytestmark = pytest.mark.usefixtures("spark")

REQUEST_HEADER = ",".join(ADHOC_REQUESTS.columns)


def test_list_prints_queries_and_streams(capsys):
    main(["list"])
    entries = {tuple(line.split()[:2]) for line in capsys.readouterr().out.splitlines()}
    assert {
        ("query", "comparables"),
        ("query", "deal_price_model"),
        ("stream", "sales_ledger"),
    } <= entries


def test_query_respects_run_date(spark, tmp_path):
    folder = write_tables(tmp_path, listings=listings({}))
    for run_date, expected_count in (("2018-09-18", 1), ("2019-09-18", 0)):
        main(
            [
                "query",
                "clean_listings",
                folder,
                "--run-date",
                run_date,
                "--output",
                f"{tmp_path}/{run_date}",
            ]
        )
        assert spark.read.parquet(f"{tmp_path}/{run_date}").count() == expected_count


def test_market_job_runs_without_valuation_inputs(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        listings=listings({}, {"mile": 70}),
        project_config=make_config_for_trims(1),
    )
    settings_path = tmp_path / "weekly.toml"
    settings_path.write_text(f"""
        export_dir = "{tmp_path}/export"
        source.folder = "{folder}"
        targets.lake.folder = "{tmp_path}/lake"
        cleaning.mileage = [0, 80]
        """)
    main(
        ["refresh", str(settings_path), "--only", "market", "--run-date", "2018-09-18"]
    )
    assert read_table(spark, f"{tmp_path}/lake", SERIES_COUNTS).collect() == [
        ("Line", 2)
    ]


def test_settings_read_secrets_from_environment_and_reject_unknown_keys(
    spark, tmp_path, monkeypatch
):
    # The URL and password are dummy test values.
    monkeypatch.setenv("PRICING_PASSWORD", "made-up")
    settings_toml = """
        export_dir = "export"
        source.folder = "tables"
        targets.office = { url = "jdbc:mysql://db.example/prices", properties.password = "$PRICING_PASSWORD" }
        corrections.keep_odometer = true
    """
    settings_path = tmp_path / "weekly.toml"
    settings_path.write_text(settings_toml)
    settings = RefreshSettings.read(spark, settings_path)
    assert settings.destination.primary.properties == {
        "password": "made-up"
    } and "made-up" not in repr(settings)
    assert settings.corrections == Corrections(keep_odometer=True)
    settings_path.write_text(f"min_sampel = 5\n{settings_toml}")
    with pytest.raises(TypeError, match="min_sampel"):
        RefreshSettings.read(spark, settings_path)


def test_rejected_listings_are_written_to_keep_directory(spark, tmp_path):
    folder = write_tables(
        tmp_path, listings=listings({}, {"mile": 0}, {"mile": 0, "quotes": None})
    )
    main(
        [
            "query",
            "listing_rejects",
            folder,
            "--run-date",
            "2018-09-18",
            "--keep",
            folder,
        ]
    )
    rejected_df = spark.read.parquet(f"{folder}/rejected_listings.parquet")
    assert to_multiset(rejected_df, "failed_rule") == {"mileage": 1, "retention": 1}


def test_published_and_incremental_queries_respect_run_date_and_keep_options(
    spark, tmp_path
):
    folder = write_tables(tmp_path, listings=listings({}))
    main(
        [
            "query",
            "series_counts",
            folder,
            "--run-date",
            "2018-09-18",
            "--keep",
            f"{folder}/published",
        ]
    )
    assert read_table(
        spark, f"{folder}/published/replica", SERIES_COUNTS
    ).collect() == [("Line", 1)]
    main(
        [
            "query",
            "series_counts_incremental",
            folder,
            "--run-date",
            "2019-09-17",
            "--keep",
            f"{folder}/counts",
        ]
    )
    assert MonthlySeriesCounts(spark, f"{folder}/counts").read().isEmpty()


@pytest.mark.parametrize(
    "arguments",
    [
        "query unmapped_projects tables --run-date 2018-09-18",
        "query clean_listings tables --keep folder",
        "query clean_listings tables --since 2018-09-11",
        "stream feed_health tables inbox job --run-date 2018-09-18",
        "stream sales_ledger tables inbox job --encoding GBK",
    ],
)
def test_inapplicable_option_is_rejected(arguments):
    with pytest.raises(SystemExit, match=f"{arguments.split()[-2]} does not apply"):
        main(arguments.split())


def test_compare_targets_fails_on_mismatch(spark, tmp_path, capsys):
    for name, count in (("first", 5), ("second", 5), ("third", 777)):
        FolderStore(spark, f"{tmp_path}/{name}").replace(
            SERIES_COUNTS, make_df(SERIES_COUNTS.ddl, [("Line", count)])
        )
    targets = "".join(
        f'targets.{name}.folder = "{tmp_path}/{name}"\n'
        for name in ("first", "second", "third")
    )
    (tmp_path / "weekly.toml").write_text(
        f'export_dir = "export"\nsource.folder = "tables"\n{targets}'
    )
    with pytest.raises(SystemExit, match="series_counts differs in third$"):
        main(["compare-targets", f"{tmp_path}/weekly.toml", "series_counts"])
    assert "777" in capsys.readouterr().out


def test_release_rollback_status_and_resync(spark, tmp_path, capsys):
    folder = write_tables(
        tmp_path, listings=listings({}), project_config=make_config_for_trims(1)
    )
    targets = "".join(
        f'targets.{name}.folder = "{folder}/{name}"\n' for name in ("first", "second")
    )
    settings_path = f"{folder}/weekly.toml"
    (tmp_path / "weekly.toml").write_text(
        f'export_dir = "{folder}/export"\nsource.folder = "{folder}"\n{targets}'
    )
    for run_date in ("2018-09-18", "2020-09-15"):
        main(["refresh", settings_path, "--only", "market", "--run-date", run_date])
    for command in ("roll-back", "catch-up", "status"):
        main([command, settings_path])
    stdout = capsys.readouterr().out
    assert (
        "again those of 2018-09-18" in stdout
        and "second: withdrawn" in stdout
        and stdout.count("expired") == 6
    )

    replica = FolderStore(spark, f"{folder}/second")
    replica.replace(SERIES_COUNTS, make_df(SERIES_COUNTS.ddl, [("Line", 777)]))
    main(
        [
            "resync",
            settings_path,
            "series_counts",
            "--sound",
            "first",
            "--damaged",
            "second",
        ]
    )
    assert "replaced" in capsys.readouterr().out and to_multiset(
        replica.read(SERIES_COUNTS)
    ) == {("Line", 1): 1}


def test_import_csv_creates_or_appends_to_table(spark, tmp_path):
    (tmp_path / "dump.csv").write_bytes("series,count_s\n朗逸,3\n".encode("GBK"))
    for options in ([], ["--append", "--by-position"]):
        main(
            [
                "import-csv",
                f"{tmp_path}/dump.csv",
                "series_counts",
                f"{tmp_path}/lake",
                "--encoding",
                "GBK",
                *options,
            ]
        )
    assert to_multiset(read_table(spark, f"{tmp_path}/lake", SERIES_COUNTS)) == {
        ("朗逸", 3): 2
    }


def test_check_requests_prints_invalid_requests(tmp_path, capsys):
    folder = write_tables(tmp_path, trim_catalog=catalog({}))
    (tmp_path / "asked.csv").write_text(
        f"{REQUEST_HEADER}\n1,2017/1/1,4,2018/1/1\n777,2017/1/1,4,2018/1/1\n"
    )
    main(["check-requests", folder, f"{tmp_path}/asked.csv"])
    assert "777" in capsys.readouterr().out


def test_incremental_tables_are_updated(spark, tmp_path):
    folder = write_tables(tmp_path, listings=listings({}, {}))
    main(["merge-ads", f"{folder}/listings.parquet", f"{folder}/ads"])
    main(["update-counts", folder, f"{folder}/counts", "--run-date", "2018-09-18"])
    assert CurrentAds(spark, f"{folder}/ads").table.read().count() == 1
    assert to_multiset(
        MonthlySeriesCounts(spark, f"{folder}/counts").read(), "count_s"
    ) == {2: 1}


@pytest.mark.parametrize(
    "name",
    [
        "feed_health",
        "ad_spells",
        "province_supply",
        "bargain_alerts",
        "sales_ledger",
        "request_quotes",
    ],
)
def test_stream_processes_available_data_and_stops(spark, tmp_path, name):
    folder = write_tables(
        tmp_path,
        project_config=make_config_for_trims(1),
        price_rates=rates({}),
        trim_catalog=catalog({}),
    )
    stream_inputs = {
        "listings": listings({"quotes": 20}),
        "inventory": inventory({}),
        "financials": financials({}),
    }
    for table, df in stream_inputs.items():
        df.write.parquet(f"{folder}/inbox/{table}")
    (tmp_path / "inbox/adhoc_requests").mkdir()
    (tmp_path / "inbox/adhoc_requests/1.csv").write_text(
        f"{REQUEST_HEADER}\n1,2017/1/1,4,2018/1/1\n"
    )
    run_date_args = (
        ["--run-date", "2018-09-18"]
        if name in ("ad_spells", "province_supply", "bargain_alerts")
        else []
    )
    main(["stream", name, folder, f"{folder}/inbox", f"{folder}/job", *run_date_args])
    assert spark.read.parquet(f"{folder}/job/table").count() == 1
