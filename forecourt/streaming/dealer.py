"""Streaming jobs for dealer data. Each job stores its output table and checkpoint under `folder`."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.scoring import PriceModel
from forecourt.operators.requests import REQUEST_COLUMNS, validate_requests
from forecourt.operators.valuation import attach_prices, predict
from forecourt.schemas import ADHOC_REQUESTS
from forecourt.sources.csv_records import Dialect, list_files, read_records
from forecourt.sources.files import escape_glob
from forecourt.sources.request_files import get_rejected_files, extract_raw_requests
from forecourt.sources.versioned import ROWS_PER_BUCKET, VersionedTable
from forecourt.streaming.job import BatchLog, StreamJob, create_file_stream_reader
from forecourt.workspace import cached, scratch_folder

_QUOTE_DDL = (
    "select_model_id bigint, select_regdate date, select_mile double, select_partition_month date, problem string,"
    " fb_price double, pm_price double"
)
_SALE_DDL = "car_id bigint, project_name string, sell_time timestamp_ntz"
_AMOUNTS_DDL = "cost double, deal_price double"

_log = logging.getLogger(__name__)


def get_rejected_files_log(spark: SparkSession, folder: str) -> BatchLog:
    """Return the log of files rejected by `request_quotes`, with each file's `missing` columns."""
    return BatchLog(spark, f"{folder}/refused", "file string, missing string")


def request_quotes(
    inbox: str,
    catalog: DataFrame,
    model: PriceModel,
    folder: str,
    encoding: str = "UTF-8",
) -> StreamJob:
    """Build a job that writes prices or a validation error for each request in the CSV files arriving in `inbox`.

    Files missing a required column are recorded in `get_rejected_files_log` and do not fail the job.
    """
    spark = catalog.sparkSession
    dialect = Dialect(encoding)
    table = BatchLog(spark, f"{folder}/table", _QUOTE_DDL)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(path) for (path,) in files_df.collect()]
        with (
            scratch_folder(spark) as work_dir,
            cached(
                read_records(
                    spark, paths, ADHOC_REQUESTS.columns, dialect, work_dir=work_dir
                )
            ) as parsed_df,
        ):
            if first_rejected := get_rejected_files(parsed_df).first():
                _log.warning(
                    "Refused request files, such as %s, which lacks %s", *first_rejected
                )
                get_rejected_files_log(spark, folder).append(
                    get_rejected_files(parsed_df), batch_id
                )
            requests = validate_requests(extract_raw_requests(parsed_df), catalog)
            quotes = attach_prices(requests, predict(requests, model))
            table.append(
                quotes.select(*REQUEST_COLUMNS, "problem", "fb_price", "pm_price"),
                batch_id,
            )

    return StreamJob(
        list_files(create_file_stream_reader(spark), inbox).select("path"),
        "append",
        process_batch,
        table,
        folder,
    )


def sales_ledger(
    inventory: DataFrame,
    financials: DataFrame,
    folder: str,
    bucket_rows: int = ROWS_PER_BUCKET,
) -> StreamJob:
    """Build a job that records each sold car's margin once both its sale and its financial record have arrived.

    Either side can be arbitrarily late, so both are stored, bucketed by car ID range. Each batch joins
    new sales to all financials so far and new financials to earlier sales, reading only the buckets
    for its own car IDs. Batch joins let Spark split skewed keys, whereas a stream-stream join
    permanently assigns each key to one task.
    """
    spark = inventory.sparkSession
    sale_events = inventory.filter("is_sold = 1").selectExpr(
        "car_id", "true AS is_sale", "project_name", "sell_time"
    )
    financial_events = financials.selectExpr(
        "car_id", "false AS is_sale", "cost", "deal_price"
    )
    events = sale_events.unionByName(financial_events, allowMissingColumns=True).dropna(
        subset="car_id"
    )
    table = BatchLog(
        spark, f"{folder}/table", f"{_SALE_DDL}, {_AMOUNTS_DDL}, margin double"
    )
    table_options = {"accumulates": True, "bucket_rows": bucket_rows, "ranged": True}
    sales_table, financials_table = (
        VersionedTable(spark, f"{folder}/{name}", ddl, ["car_id"], **table_options)
        for name, ddl in (
            ("sales", f"{_SALE_DDL}, batch bigint"),
            ("money", f"car_id bigint, {_AMOUNTS_DDL}"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            new_sales = cached_df.filter("is_sale").select(
                "car_id", "project_name", "sell_time"
            )
            new_financials = cached_df.filter("NOT is_sale").select(
                "car_id", "cost", "deal_price"
            )
            sales_table.upsert(new_sales.withColumn("batch", F.lit(batch_id)), batch_id)
            financials_table.upsert(new_financials, batch_id)
            earlier_sales = (
                sales_table.read(only=new_financials)
                .filter(F.col("batch") < batch_id)
                .drop("batch")
            )
            matched_df = new_sales.join(
                financials_table.read(only=new_sales), "car_id"
            ).union(earlier_sales.join(new_financials, "car_id"))
            table.append(
                matched_df.withColumn("margin", F.col("deal_price") - F.col("cost")),
                batch_id,
            )

    return StreamJob(events, "append", process_batch, table, folder)
