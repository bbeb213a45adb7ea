"""Column expressions for season weeks, calendar weeks and their labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    extract,
    format_string,
    greatest,
    hour,
    lit,
    minute,
    trunc,
    unix_date,
)

from fanpulse.functions.columns import as_column, integer_divide


def window_start(week: Column | str, window_size: Column | int) -> Column:
    """Return the first week of the trailing window ending in ``week``, clamped to week 1."""
    return greatest(as_column(week) - window_size + 1, lit(1))


def iso_week_start(day: Column | str) -> Column:
    """Truncate a date or timestamp to the Monday of its ISO week."""
    return trunc(as_column(day).cast("date"), "week")


def completed_week_start(as_of: Column | str) -> Column:
    """Return the Monday of the last week completed before ``as_of``."""
    return date_sub(iso_week_start(as_of), 7)


def week_end(week_start: Column | str) -> Column:
    """Return the last day of the week starting on ``week_start``."""
    return date_add(week_start, 6)


def iso_date(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM-dd")


def compact_date(day: Column | str) -> Column:
    """Format a date as ``yyyyMMdd``, the format used in feed requests."""
    return date_format(day, "yyyyMMdd")


def week_label(week: Column | str) -> Column:
    """Format a season week as its export name, such as ``week_07``."""
    return format_string("week_%02d", week)


def utc_microseconds(timestamp: Column | str) -> Column:
    """Convert a naive UTC timestamp to epoch microseconds. A cast would apply the session time zone."""
    timestamp = as_column(timestamp)
    minutes = (
        unix_date(timestamp.cast("date")).cast("long") * 1440
        + hour(timestamp) * 60
        + minute(timestamp)
    )
    return minutes * 60_000_000 + (extract(lit("second"), timestamp) * 1_000_000).cast(
        "long"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds elapsed between two naive UTC timestamps."""
    return integer_divide(
        utc_microseconds(end) - utc_microseconds(start), lit(1_000_000)
    )
