"""Date and time arithmetic that is independent of the session time zone."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    date_add,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    sequence,
    trunc,
    when,
)

from playledger.functions import ColumnOrName, as_column

MILLISECOND_US = 1_000
SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US
WEEK_US = 7 * DAY_US

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def epoch_micros(timestamp: datetime) -> int:
    """Convert a timezone-aware datetime to microseconds since the Unix epoch."""
    return (timestamp - _EPOCH) // timedelta(microseconds=1)


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Apply exact integer floor division, so timestamps before 1970 are bucketed correctly."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def utc_date(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return date_from_unix_date(floor_div(micros, DAY_US).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(day, "week")


def week_sequence(first_monday: ColumnOrName, last_monday: ColumnOrName) -> Column:
    """Return an array of Mondays from ``first_monday`` to ``last_monday``, inclusive."""
    return sequence(first_monday, last_monday, expr("INTERVAL 7 DAYS"))


def parse_strict_date(date_str: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid.

    A plain cast would also accept padding, single-digit months and trailing times.
    """
    date_str = as_column(date_str)
    return when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))


def format_shard_name(day: date) -> str:
    """Format a date as a ``yyyyMMdd`` gameplay shard name."""
    return day.isoformat().replace("-", "")


def parse_shard_date(shard_name: ColumnOrName) -> Column:
    """Parse the date from a shard name that is known to be valid.

    This runs on every row of the largest feed, where arithmetic is about three times as fast
    as format-based parsing.
    """
    date_int = as_column(shard_name).try_cast("int")
    year = (date_int / 10_000).cast("int")
    month = (date_int / 100).cast("int") % 100
    day = date_int % 100
    month_start = add_months(lit(_EPOCH.date()), (year - _EPOCH.year) * 12 + month - 1)
    return date_add(month_start, day - 1)
