"""Strict parsers for numbers and dates in string columns. Invalid input becomes null.

Spark's built-in casts are too lenient for manually entered data: they accept '2016' as a date and
'NaN' or '3d' as a number.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *-?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
_DOUBLE_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_MILEAGE_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
_DATE_PATTERN = r"\A *(?!0000)[0-9]{4}([-/])[0-9]{1,2}\1[0-9]{1,2} *\z"
_ISO_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)? *\z"


def parse_id(text: Column) -> Column:
    """Parse a 64-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_year(text: Column) -> Column:
    """Parse a model year as a decimal number, ignoring surrounding whitespace. Four-digit years skip the regex."""
    integer_year = F.when(F.octet_length(text) == 4, text.try_cast("int"))
    return F.coalesce(
        integer_year, F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    )


def parse_number(text: Column) -> Column:
    """Parse a number in decimal or scientific notation."""
    return F.when(text.rlike(_DOUBLE_PATTERN), text.try_cast("double"))


def parse_mileage(text: Column) -> Column:
    """Parse a finite number with an optional minus sign and an optional fractional part."""
    number = text.try_cast("double")
    return F.when(text.rlike(_MILEAGE_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date formatted like 2018-07-01 or 2018/7/1."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.translate(text, "/", "-").try_cast("date")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with an optional time and no time zone, such as 2018-07-01 or 2018-07-01 07:30:00.5."""
    return F.when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def loose_label(text: Column, spaces: str = " ") -> Column:
    """Normalize a label by removing `spaces` and lowercasing ASCII letters. Other characters are unchanged."""
    return F.translate(text, string.ascii_uppercase + spaces, string.ascii_lowercase)
