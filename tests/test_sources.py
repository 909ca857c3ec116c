from dataclasses import replace
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from forecourt.schemas import (
    CAR_LEDGER,
    FINANCIALS,
    INVENTORY,
    LISTINGS,
    SchemaError,
    Table,
)
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.store import FolderStore
from tests.rows import (
    PLACEHOLDER_DATE,
    to_multiset,
    financials,
    make_df,
    inventory,
    listings,
)

pytestmark = pytest.mark.usefixtures("spark")

NOTES = Table(
    "notes",
    "note string, id bigint, amount double, noted date, seen timestamp_ntz, remark string",
)
HISTORY = Table("history", "id bigint, add_date date", dated=True)
# Synthetic strings that break naive CSV quoting.
EDGE_CASE_STRINGS = [
    "a,b",
    '"q"x',
    '"',
    "b\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    " x ",
    "",
    "#c",
    "北京🚗",
    "z" * 40_000,
    None,
]


def make_edge_case_notes():
    timestamp = datetime(2018, 6, 1, 0, 30, 0, 123456)
    rows = [
        (text, 2**53 + i, 0.1 + 0.2, PLACEHOLDER_DATE, timestamp, text)
        for i, text in enumerate(EDGE_CASE_STRINGS)
    ]
    return make_df(NOTES.ddl, [*rows, rows[0], (None,) * 6])


def test_conform_widens_types_and_ignores_case_and_extra_columns():
    source_df = make_df(
        "DEAL_PRICE int, extra string, Car_Id int, cost float", [(3, "x", 1, 2.5)]
    )
    conformed_df = FINANCIALS.conform(source_df)
    assert conformed_df.dtypes == list(FINANCIALS.types.items())
    assert conformed_df.first() == (1, 2.5, 3)


def test_conform_reports_all_schema_errors():
    invalid_df = listings({}).drop("mile").withColumn("quotes", F.lit("50"))
    with pytest.raises(
        SchemaError, match="listings: mile is missing; quotes is string, not double"
    ):
        LISTINGS.conform(invalid_df)


def test_string_date_parsing_is_opt_in_and_invalid_dates_become_null():
    table = Table("moments", "noted date, seen timestamp_ntz")
    date_strings = [
        "1899-12-31",
        "2018-10-21 00:30:00.25",
        "0000-00-00",
        "0000-01-01",
        "2018-02-30",
        "2018",
        "",
        None,
    ]
    source_df = make_df(
        "noted string, seen string", ((text, text) for text in date_strings)
    )
    with pytest.raises(SchemaError, match="noted is string, not date"):
        table.conform(source_df)
    assert to_multiset(table.conform(source_df, text_dates=True)) == {
        (PLACEHOLDER_DATE, datetime(1899, 12, 31)): 1,
        (date(2018, 10, 21), datetime(2018, 10, 21, 0, 30, 0, 250_000)): 1,
        (None, None): 6,
    }


def test_export_format(tmp_path):
    write_csv(
        make_df("city string, price double", [("北京", None), ("a,b", 1.5)]).coalesce(
            1
        ),
        str(tmp_path / "export"),
    )
    (csv_path,) = tmp_path.glob("export/*.csv")
    assert csv_path.read_bytes() == 'city,price\r\n北京,NA\r\n"a,b",1.5\r\n'.encode()


def test_read_csv_rejects_malformed_records(spark, tmp_path):
    # Synthetic malformed record: the cost is not numeric.
    (tmp_path / "part.csv").write_bytes(b"car_id,cost,deal_price\r\n1,much,3\r\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_csv(spark, str(tmp_path), FINANCIALS).collect()
