"""Tests for reading manually maintained request CSVs. All data, including malformed input, is synthetic."""

import csv
import random

import pytest

from forecourt.operators.requests import validate_requests
from forecourt.schemas import ADHOC_REQUESTS, SchemaError
from forecourt.session import overriding
from forecourt.sources.request_files import read_requests
from tests.rows import to_multiset, catalog

HEADER = ",".join(ADHOC_REQUESTS.columns).encode()
VALID_ROW = b"1,2017/1/1,4,2018-01-01"


@pytest.fixture(params=["whole", "in blocks"])
def read(spark, tmp_path, request):
    def read_files(*contents: bytes, encoding: str = "UTF-8"):
        for i, content in enumerate(contents):
            (tmp_path / f"{i}.csv").write_bytes(content)
        if request.param == "whole":
            return read_requests(spark, str(tmp_path), encoding)
        return read_requests(
            spark,
            str(tmp_path),
            encoding,
            block_bytes=max(map(len, contents)) // 20 + 1,
        )

    return read_files


def get_validation_errors(requests_df):
    return to_multiset(validate_requests(requests_df, catalog({})), "problem")


def test_columns_are_resolved_from_each_file_header(read):
    first_csv = b"\xef\xbb\xbfselect_model_id,select_regDate,select_mile,select_partition_month\r\n"
    first_csv += b'1,2015-01-01,"6,5\n""?""",2018-01-01\r\n'
    second_csv = b'select_partition_month,asked by, select_mile ,"select_regdate",select_model_id\n'
    second_csv += b"2018/2/2,Li,3,2016/2/2,2\nsoon,Li\n"
    assert set(to_multiset(read(first_csv, second_csv))) == {
        (1, "2015-01-01", '6,5\n"?"', "2018-01-01"),
        (2, "2016/2/2", "3", "2018/2/2"),
        (None, None, None, "soon"),
    }


@pytest.mark.parametrize("others", [36, 5000])
def test_ignores_any_number_of_leading_extra_columns(read, others):
    assert get_validation_errors(
        read(b"note," * others + HEADER + b"\n" + b'"x,y",' * others + VALID_ROW)
    ) == {None: 1}


@pytest.mark.parametrize(
    ("after_header", "after_rows"),
    [(b"\r\n", b"\n"), (b"\n", b"\r\n"), (b"\r", b"\r\n\n")],
)
def test_reads_mixed_line_endings(read, after_header, after_rows):
    assert get_validation_errors(
        read(HEADER + after_header + (VALID_ROW + after_rows) * 10_000)
    ) == {None: 10_000}


@pytest.mark.parametrize(
    "last_row",
    [VALID_ROW, b'1,"2017/1/1",4,"2018-01-01"'],
    ids=["alone", "before other quotes"],
)
def test_unclosed_quote_corrupts_only_its_own_field(read, last_row):
    rows = [HEADER, b'1,2017/1/1,"3,2018-01-01', *[VALID_ROW] * 98, last_row]
    assert get_validation_errors(read(b"\n".join(rows))) == {"mile": 1, None: 99}


def test_standard_csv_quoting_round_trips(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (
            i,
            *(
                "".join(rng.choices('a" ,\r\n万', k=rng.randint(1, 6)))
                for _ in range(3)
            ),
        )
        for i in range(3000)
    ]
    rows.append((-1, "long", '"\n' * 100_000, "cell"))
    with (tmp_path / "requests.csv").open("w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([ADHOC_REQUESTS.columns, *rows])
    assert to_multiset(read_requests(spark, str(tmp_path))) == dict.fromkeys(rows, 1)


def test_empty_files_add_no_rows_and_repeated_header_is_flagged(read):
    assert get_validation_errors(
        read(b"", b"\r\n", HEADER, b"\n".join([HEADER, VALID_ROW, HEADER]))
    ) == {None: 1, "trim": 1}


def test_result_is_independent_of_file_partitioning(spark, read):
    with overriding(spark, {"spark.sql.files.minPartitionNum": "1"}):
        requests_df = read(*(HEADER + b"\n%d,,,\n" % i for i in range(6)))
    assert to_multiset(requests_df, "select_model_id") == dict.fromkeys(range(6), 1)


@pytest.mark.parametrize("encoding", ["GBK", "UTF-8"])
def test_invalid_byte_corrupts_only_its_own_field_in_gbk_and_utf_8(read, encoding):
    content = HEADER + "\n1,明年,3万,待定\n".encode(encoding) + b"2,\xff,3,x\n"
    assert set(to_multiset(read(content, encoding=encoding))) == {
        (1, "明年", "3万", "待定"),
        (2, "\N{REPLACEMENT CHARACTER}", "3", "x"),
    }


def test_reads_utf_16_files(read):
    content = f"{HEADER.decode()}\r\n1,明年,3万,待定".encode("utf-16")
    assert to_multiset(read(content, encoding="UTF-16")) == {
        (1, "明年", "3万", "待定"): 1
    }


@pytest.mark.parametrize("rows", [b"", b"1,2015/1/1,2018/1/1\n"])
def test_missing_column_error_names_file_and_column(read, rows):
    with pytest.raises(SchemaError, match="1.csv lacks select_mile"):
        read(
            HEADER + b"\n" + VALID_ROW,
            b"select_model_id,select_regdate,select_partition_month\n" + rows,
        )
