"""Date helpers. ERP timestamps are in local time, so no time zone conversion is applied."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstock.vocabulary import WEEKDAYS

_TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATE_PATTERN = (
    rf"\A *((?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})([ T]{_TIME_PATTERN})? *\z"
)


def as_date(value: date | str) -> date:
    """Convert a date, datetime or ``yyyy-MM-dd`` string to a date."""
    if isinstance(value, str):
        return date.fromisoformat(value)
    return value.date() if isinstance(value, datetime) else value


def day_key(column: str) -> Column:
    """Cast a date or timestamp column to a date."""
    return F.expr(f"cast(`{column}` as date)")


def parse_day(column: Column | str) -> Column:
    """Parse a ``yyyy-MM-dd`` string with an optional time as a date, or null if invalid."""
    return F.regexp_extract(column, _DATE_PATTERN, 1).try_cast("date")


def is_time_of_day(column: str) -> Column:
    """Check whether a string is exactly an ``HH:mm:ss`` time. Null input returns null."""
    return F.col(column).rlike(rf"\A{_TIME_PATTERN}\z")


def month_start(column: str = "day") -> Column:
    """Truncate a date to the first day of its month, aliased as ``month_start``."""
    return F.expr(f"trunc({column}, 'month') as month_start")


def weekday_name(weekday_index: Column | str) -> Column:
    """Return the weekday name for an index from 0 (Monday) to 6 (Sunday)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday_index)
