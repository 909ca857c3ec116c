"""Publish the weekly tables, run a query, or incrementally update a table from incoming data."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path, PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.ads.current import CurrentAds
from forecourt.plans.catalog import find_queries
from forecourt.plans.inputs import read_rate_card
from forecourt.plans.market.incremental import MonthlySeriesCounts
from forecourt.plans.recovery import resync
from forecourt.plans.refresh import compare_targets
from forecourt.plans.valuation.tables import check_request_file
from forecourt.schemas import (
    ADHOC_REQUESTS,
    FINANCIALS,
    INPUT_TABLES,
    INVENTORY,
    LOADED_LISTINGS,
    MARKET_RELEASE,
    PRICE_RATES,
    PROJECT_CONFIG,
    PUBLISHED_TABLES,
    Table,
)
from forecourt.session import build_session
from forecourt.settings import JOBS, RefreshSettings
from forecourt.sources.dumps import DUMP, append_dump, import_dump
from forecourt.sources.publishing import Destination
from forecourt.sources.store import FolderStore
from forecourt.streaming import dealer, listings
from forecourt.streaming.job import StreamJob, read_parquet_stream

_STREAM_JOBS = {
    job.__name__: job
    for job in (
        listings.distinct_clean_listings,
        listings.province_supply,
        listings.watched_weekly_prices,
        listings.feed_health,
        listings.ad_spells,
        listings.bargain_alerts,
        dealer.request_quotes,
        dealer.sales_ledger,
    )
}
_PUBLISHED_TABLES = {table.name: table for table in PUBLISHED_TABLES}
_IMPORTABLE_TABLES = {
    table.name: table for table in (*INPUT_TABLES, *PUBLISHED_TABLES)
} | {"loaded_listings": LOADED_LISTINGS}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        _list_jobs()
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(build_session(options.master), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser(
        "list", help="Describe the queries and streams."
    ).set_defaults(command=None)

    def add_command(
        name: str,
        handler: Callable[[SparkSession, Namespace], None],
        with_run_date: bool = True,
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if with_run_date:
            subparser.add_argument(
                "--run-date", type=date.fromisoformat, help="default: today"
            )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit names one"
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument(
        "settings", type=Path, help="TOML file that names the source and the targets"
    )
    refresh_parser.add_argument(
        "--only", choices=JOBS, help="run just one of the two jobs"
    )
    refresh_parser.add_argument(
        "--recompute",
        action="store_true",
        help="start afresh even if this date's run is unfinished",
    )

    for name, handler in (
        ("status", _status),
        ("catch-up", _catch_up),
        ("roll-back", _roll_back),
    ):
        add_command(name, handler, with_run_date=False).add_argument(
            "settings", type=Path, help="TOML file that names the targets"
        )

    resync_parser = add_command("resync", _resync, with_run_date=False)
    resync_parser.add_argument(
        "settings", type=Path, help="TOML file that names the targets"
    )
    resync_parser.add_argument("table", choices=_PUBLISHED_TABLES)
    resync_parser.add_argument("--sound", required=True, help="the target to copy from")
    resync_parser.add_argument("--damaged", required=True, help="the target to repair")

    import_parser = add_command("import-csv", _import_csv, with_run_date=False)
    import_parser.add_argument("dump", help="CSV file of any size, or a folder of them")
    import_parser.add_argument("table", choices=_IMPORTABLE_TABLES)
    import_parser.add_argument("folder", help="where the table is kept")
    import_parser.add_argument("--encoding", default="UTF-8")
    import_parser.add_argument(
        "--by-position",
        action="store_true",
        help="skip the header instead of matching its names",
    )
    import_parser.add_argument(
        "--append", action="store_true", help="add to the table instead of replacing it"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=find_queries(), metavar="name", help="see 'list'"
    )
    query_parser.add_argument("data_dir", help="folder with the input tables")
    query_parser.add_argument(
        "--output",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    query_parser.add_argument(
        "--keep",
        help="folder for the model, quarantine or tables that the query stores",
    )
    query_parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="the earlier run, for a query that spans several",
    )

    compare_parser = add_command(
        "compare-targets", _compare_targets, with_run_date=False
    )
    compare_parser.add_argument(
        "settings", type=Path, help="TOML file that names the targets"
    )
    compare_parser.add_argument("table", choices=_PUBLISHED_TABLES)

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument(
        "name", choices=_STREAM_JOBS, metavar="name", help="see 'list'"
    )
    stream_parser.add_argument("data_dir", help="folder with the static tables")
    stream_parser.add_argument(
        "inbox", help="folder with one subfolder of arriving files per table"
    )
    stream_parser.add_argument(
        "folder", help="where the job keeps its table and its checkpoint"
    )
    stream_parser.add_argument(
        "--every",
        help="interval such as '5 minutes'; without it the job stops once it has caught up",
    )
    stream_parser.add_argument(
        "--encoding", help="of arriving CSV files; default: UTF-8"
    )

    check_parser = add_command("check-requests", _check_requests, with_run_date=False)
    check_parser.add_argument("data_dir", help="folder with the trim catalog")
    check_parser.add_argument("requests_csv", help="CSV file or folder of requests")
    check_parser.add_argument("--encoding", default="UTF-8")

    merge_parser = add_command("merge-ads", _merge_ads, with_run_date=False)
    merge_parser.add_argument(
        "delivery",
        help="Parquet file or folder of listings, whose name identifies the delivery",
    )
    merge_parser.add_argument(
        "folder", help="where the table and its quarantine are kept"
    )

    counts_parser = add_command("update-counts", _update_counts)
    counts_parser.add_argument("data_dir", help="folder with the listings")
    counts_parser.add_argument("folder", help="where the counts are kept")
    return parser


def _list_jobs() -> None:
    for kind, functions in (("query", find_queries()), ("stream", _STREAM_JOBS)):
        for name, function in functions.items():
            print(f"{kind:7}{name:29}{inspect.getdoc(function).splitlines()[0]}")


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Publish the weekly tables."""
    jobs = [options.only] if options.only else list(JOBS)
    RefreshSettings.read(spark, options.settings).refresh(
        options.run_date or date.today(), jobs, options.recompute
    )


def _status(spark: SparkSession, options: Namespace) -> None:
    """Show the publish status of recent runs for each target and list expired data."""
    destination = RefreshSettings.read(spark, options.settings).destination
    for result in destination.journal.results():
        outcomes = ", ".join(
            f"{name}: {outcome}" for name, outcome in result.outcomes.items()
        )
        print(f"{result.run_date} {result.table.name:19}{outcomes}")
    folder_stores = [
        target
        for target in destination.targets.values()
        if isinstance(target, FolderStore)
    ]
    for store in (destination.journal, *folder_stores):
        for path in store.expired():
            print("expired", path)


def _catch_up(spark: SparkSession, options: Namespace) -> None:
    """Publish stored run results to any targets that missed them."""
    RefreshSettings.read(spark, options.settings).destination.catch_up()


def _roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back the market tables in every target to the previous release."""
    run_date = RefreshSettings.read(spark, options.settings).destination.roll_back(
        MARKET_RELEASE
    )
    print("The market tables are again those of", run_date)


def _resync(spark: SparkSession, options: Namespace) -> None:
    """Repair a table in one target by copying mismatched snapshots from another target."""
    targets = RefreshSettings.read(spark, options.settings).destination.targets
    if unknown_targets := {options.sound, options.damaged} - targets.keys():
        raise SystemExit(
            f"The settings name no target {', '.join(sorted(unknown_targets))}"
        )
    report = resync(
        targets[options.sound],
        targets[options.damaged],
        _PUBLISHED_TABLES[options.table],
    ).toPandas()
    print(report.sort_values("add_date").to_string(index=False))
    if not report["agrees"].all():
        raise SystemExit(f"{options.table} still differs in {options.damaged}")


def _import_csv(spark: SparkSession, options: Namespace) -> None:
    """Import an external CSV dump into a typed table."""
    dialect = replace(DUMP, encoding=options.encoding, by_position=options.by_position)
    load = append_dump if options.append else import_dump
    load(
        options.dump,
        _IMPORTABLE_TABLES[options.table],
        FolderStore(spark, options.folder),
        dialect,
    )


def _compare_targets(spark: SparkSession, options: Namespace) -> None:
    """Compare a table in each replica against the first target, show the differences, and fail if any exist."""
    (_, primary), *replicas = RefreshSettings.read(
        spark, options.settings
    ).destination.targets.items()
    diffs = {
        name: compare_targets(primary, target, _PUBLISHED_TABLES[options.table])
        for name, target in replicas
    }
    if mismatched_targets := [
        name for name, diff_df in diffs.items() if not diff_df.isEmpty()
    ]:
        for name in mismatched_targets:
            diffs[name].withColumnRenamed("replica_copies", f"{name}_copies").show()
        raise SystemExit(f"{options.table} differs in {', '.join(mismatched_targets)}")


def _select_supported_arguments(
    function: Callable, option: str, option_value: object, kwargs: Mapping[str, object]
) -> dict[str, object]:
    """Return the `kwargs` that `function` accepts. Exit if the option was set but none of them apply."""
    supported_kwargs = {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(function).parameters
    }
    if option_value and not supported_kwargs:
        raise SystemExit(f"{option} does not apply to {function.__name__}")
    return supported_kwargs


def _run_date_arguments(function: Callable, options: Namespace) -> dict[str, object]:
    return _select_supported_arguments(
        function,
        "--run-date",
        options.run_date,
        {"run_date": options.run_date or date.today()},
    )


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run one query."""
    query = find_queries()[options.name]
    kwargs = _run_date_arguments(query, options)
    kwargs |= _select_supported_arguments(
        query,
        "--since",
        options.since,
        dict.fromkeys(["earlier_run", "first_run"], options.since),
    )
    if folder := options.keep:
        storage_kwargs = {
            **dict.fromkeys(["output_dir", "model_dir", "export_dir"], folder),
            **dict.fromkeys(["history", "target"], FolderStore(spark, folder)),
            "destination": Destination.in_folder(spark, folder),
        }
        kwargs |= _select_supported_arguments(query, "--keep", folder, storage_kwargs)
    result = query(spark, options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _check_requests(spark: SparkSession, options: Namespace) -> None:
    """Validate a manually maintained request file, showing counts by problem and the first invalid rows."""
    checked_df = check_request_file(
        spark, options.data_dir, options.requests_csv, options.encoding
    )
    checked_df.groupBy("problem").count().show()
    checked_df.dropna(subset="problem").show()


def _merge_ads(spark: SparkSession, options: Namespace) -> None:
    """Merge one batch of listings into the current ads table."""
    CurrentAds(spark, options.folder).merge(
        spark.read.parquet(options.delivery), PurePosixPath(options.delivery).name
    )


def _update_counts(spark: SparkSession, options: Namespace) -> None:
    """Add the newly loaded listings to the monthly series counts."""
    listings_path = FolderStore(spark, options.data_dir).path(LOADED_LISTINGS)
    MonthlySeriesCounts(spark, options.folder).update(
        listings_path, options.run_date or date.today()
    )


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run one streaming job."""
    job = _build_stream_job(spark, options)
    if options.every:
        job.start(options.every).awaitTermination()
    else:
        job.catch_up()


def _build_stream_job(spark: SparkSession, options: Namespace) -> StreamJob:
    def read_stream(table: Table) -> DataFrame:
        return read_parquet_stream(spark, f"{options.inbox}/{table.name}", table)

    read_static = FolderStore(spark, options.data_dir).read
    build_job = _STREAM_JOBS[options.name]
    kwargs = _run_date_arguments(build_job, options)
    kwargs |= _select_supported_arguments(
        build_job,
        "--encoding",
        options.encoding,
        {"encoding": options.encoding or "UTF-8"},
    )
    match build_job:
        case (
            listings.feed_health | listings.distinct_clean_listings | listings.ad_spells
        ):
            inputs = [read_stream(LOADED_LISTINGS)]
        case listings.province_supply | listings.watched_weekly_prices:
            inputs = [read_stream(LOADED_LISTINGS), read_static(PROJECT_CONFIG)]
        case listings.bargain_alerts:
            inputs = [
                read_stream(LOADED_LISTINGS),
                read_static(PROJECT_CONFIG),
                read_static(PRICE_RATES),
            ]
        case dealer.sales_ledger:
            inputs = [read_stream(INVENTORY), read_stream(FINANCIALS)]
        case dealer.request_quotes:
            model = read_rate_card(spark, options.data_dir)
            inputs = [f"{options.inbox}/{ADHOC_REQUESTS.name}", model.catalog, model]
    return build_job(*inputs, folder=options.folder, **kwargs)
