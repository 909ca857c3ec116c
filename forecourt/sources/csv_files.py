"""CSV exports for downstream systems.

Exports are split into files of bounded size, and each file is read back by a single task. See `dumps`
for reading exports from other systems, which may consist of one very large file.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import Table
from forecourt.sources.store import Store

ROWS_PER_FILE = 1_000_000

_EXPORT_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": "NA",
    "escape": '"',
}
_EXPORT_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_FAST_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "FOUR"}


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Overwrite `path` with UTF-8 CSV files that have a header, CRLF line endings and NA for null.

    Values are quoted as needed. As in any text-mode file, a line feed inside a value is also written
    as CRLF; `read_csv` converts it back. With `gzip`, the same content is compressed into `.csv.gz` files.
    """
    rows.write.options(
        **_EXPORT_CSV_OPTIONS,
        **_EXPORT_TIMESTAMP_OPTIONS,
        **(_FAST_GZIP_OPTIONS if gzip else {}),
        lineSep="\r\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, mode="overwrite")


def read_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV export by column position. Malformed records fail the job instead of being parsed as nulls."""
    reader = spark.read.schema(table.ddl).options(**_EXPORT_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, mode="FAILFAST")


def load_csv(path: str, table: Table, target: Store) -> None:
    """Append a CSV export to a table, matching columns by position."""
    target.append(table, read_csv(target.spark, path, table))
