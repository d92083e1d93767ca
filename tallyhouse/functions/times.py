"""Column expressions for timezone-naive timestamps.

Several built-ins (``date_trunc``, ``date_format``, ``unix_timestamp``) convert through the session
time zone and shift timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    make_dt_interval,
    make_ym_interval,
    rpad,
    sequence,
    substring,
    trunc,
)

from tallyhouse.functions.columns import ColumnOrName, as_column
from tallyhouse.schemas import DATE, TEXT, TIMESTAMP

EPOCH = datetime(1970, 1, 1)
LOAD_INTERVAL_HOURS = 6


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timezone-naive timestamp literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast(TIMESTAMP)


def truncate_to_date(value: ColumnOrName) -> Column:
    """Truncate a timestamp to its date."""
    return as_column(value).cast(DATE)


def truncate_to_period(value: ColumnOrName, period: str) -> Column:
    """Return the start date of the day, week, month, quarter or year containing ``value``."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    return (
        truncate_to_date(value)
        if period == "day"
        else trunc(truncate_to_date(value), period)
    )


def truncate_to_month(value: ColumnOrName) -> Column:
    """Return the first day of the month containing ``value``."""
    return truncate_to_period(value, "month")


def add_years(value: ColumnOrName, years: int) -> Column:
    """Add calendar years, preserving the day and time. 29 February maps to 28 February in non-leap years."""
    return as_column(value) + make_ym_interval(lit(years))


def month_sequence(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    return sequence(start, end, expr("INTERVAL 1 MONTH"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end`` minus ``start`` in seconds, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def format_timestamp(value: ColumnOrName) -> Column:
    """A timestamp written like ``2024-01-31 09:05:00.000000``."""
    with_decimal_point = rpad(as_column(value).cast(TEXT), 20, ".")
    fraction = rpad(substring(as_column(value).cast(TEXT), 21, 6), 6, "0")
    return concat(with_decimal_point, fraction)


def truncate_to_load_window(
    value: ColumnOrName, hours: int = LOAD_INTERVAL_HOURS
) -> Column:
    """Truncate ``value`` to the start of its load window. Windows start every ``hours`` hours from midnight."""
    if 24 % hours:
        raise ValueError("loads must start at the same hours every day")
    hour = F.hour(value)
    return truncate_to_date(value).cast(TIMESTAMP) + make_dt_interval(
        hours=hour - hour % hours
    )
