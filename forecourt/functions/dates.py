"""Date arithmetic that is independent of the session time zone and the system clock."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a `timestamp_ntz` literal. Dates are interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def date_array(dates: Iterable[date]) -> Column:
    """Return a literal of type `array<date>`, even for empty input."""
    return F.lit([day.isoformat() for day in dates]).cast("array<date>")


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(timestamp_col).cast("date")


def month_of(timestamp_col: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(day_of(timestamp_col), "month")


def epoch_micros(timestamp_col: str) -> Column:
    """Return wall-clock microseconds since 1970-01-01, unaffected by daylight saving time."""
    seconds = (F.col(timestamp_col) - timestamp_ntz_literal(date(1970, 1, 1))).cast(
        "decimal(18, 6)"
    )
    return (seconds * 1_000_000).cast("bigint")


def age_years(end_col: str, start_col: str) -> Column:
    """Return the difference between two date columns in 365-day years."""
    return F.datediff(end_col, start_col) / DAYS_PER_YEAR


def next_month_start(day: date) -> date:
    """Return the first day of the month following `day`."""
    return (day.replace(day=1) + timedelta(days=31)).replace(day=1)
