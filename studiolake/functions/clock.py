"""UTC date and time helpers.

All functions operate on epoch values, so results do not depend on the session time zone.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    format_string,
    lit,
    pmod,
    split,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

from studiolake.functions.rates import integer_divide

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return month_start(utc_date(timestamp))


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def utc_midnight(day: Column | str | date) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    day = lit(day) if isinstance(day, date) else day
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def minute_of_day(timestamp: Column | str) -> Column:
    """Return the whole minutes since midnight UTC (0 to 1439)."""
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / 60).cast("int")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour (0 to 23)."""
    return (minute_of_day(timestamp) / 60).cast("int")


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add elapsed minutes to a timestamp. ``minutes`` may be negative."""
    offset_micros = lit(minutes).cast("long") * MICROS_PER_MINUTE
    return timestamp_micros(unix_micros(timestamp) + offset_micros)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp. ``hours`` may be negative."""
    return add_minutes(timestamp, hours * 60)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def days_until(day: Column | str, end: date) -> Column:
    """Return the number of days from ``day`` to ``end``; negative if ``day`` is later."""
    return datediff(lit(end), day)


def format_interval(seconds: Column) -> Column:
    """Format whole seconds as a SQL interval string, ``[-]HH:MM:SS``. Hours do not wrap at 24."""
    abs_seconds = F.abs(seconds)
    formatted = format_string(
        "%s%02d:%02d:%02d",
        when(seconds < 0, "-").otherwise(""),
        integer_divide(abs_seconds, 3600),
        integer_divide(abs_seconds, 60) % 60,
        abs_seconds % 60,
    )
    return when(seconds.isNotNull(), formatted)


def parse_interval_seconds(text: Column) -> Column:
    """Parse a string produced by :func:`format_interval` into whole seconds."""
    hours, minutes, seconds = (
        F.abs(split(text, ":")[i].cast("long")) for i in range(3)
    )
    return when(text.startswith("-"), -1).otherwise(1) * (
        hours * 3600 + minutes * 60 + seconds
    )
