"""Ingest manually maintained CSV files of valuation requests.

Columns are resolved by name from each file's header, regardless of column count. Line endings may be mixed, and
a stray quote or invalid byte corrupts only one cell, not other rows. Files do not need to fit in memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import parse_id
from forecourt.schemas import ADHOC_REQUESTS, SchemaError
from forecourt.sources.csv_records import BLOCK_BYTES, Dialect, read_records
from forecourt.workspace import materialize


def read_requests(
    spark: SparkSession,
    path: str,
    encoding: str = "UTF-8",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read and materialize a file or folder of requests. Dates and mileages are left as raw strings.

    Raises a `SchemaError` naming the file if a required column is missing.
    """
    records_df = read_records(
        spark, path, ADHOC_REQUESTS.columns, Dialect(encoding), block_bytes
    )
    materialized_df = materialize(records_df.drop("record_no"))
    if rejected := get_rejected_files(materialized_df).first():
        raise SchemaError(f"{rejected.file} lacks {rejected.missing}")
    return extract_raw_requests(materialized_df)


def extract_raw_requests(records_df: DataFrame) -> DataFrame:
    """Return the requests from valid files, parsing only `select_model_id`."""
    requests_df = records_df.filter("refused_file IS NULL").select(
        ADHOC_REQUESTS.columns
    )
    return requests_df.withColumn("select_model_id", parse_id(F.col("select_model_id")))


def get_rejected_files(records_df: DataFrame) -> DataFrame:
    """Return each rejected `file` with its `missing` columns."""
    return records_df.filter("refused_file IS NOT NULL").selectExpr(
        "refused_file AS file", "missing"
    )
