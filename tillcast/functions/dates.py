"""Calendar expressions for dates and timezone-naive timestamps.

All expressions are independent of the session time zone. Spark's ``date_trunc``, ``date_format`` and
``timestampdiff`` are avoided because they first convert a ``timestamp_ntz`` to an instant, which shifts
timestamps that fall in a daylight-saving gap.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
CALENDAR_COLUMNS = ("year", "month", "day", "DoW", "date")


def format_iso_date(date_col: str) -> Column:
    """Format a date column as a ``yyyy-MM-dd`` string."""
    return F.col(date_col).cast("string")


def weekday_name(date_col: str) -> Column:
    """Return the full English weekday name for a date column."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(date_col))


def calendar_parts(date_col: str = "event_date") -> list[Column]:
    """Derive the five ``CALENDAR_COLUMNS`` from a date column. All are null if the date is null."""
    parts = (
        F.year(date_col),
        F.month(date_col),
        F.dayofmonth(date_col),
        weekday_name(date_col),
        format_iso_date(date_col),
    )
    return [part.alias(name) for part, name in zip(parts, CALENDAR_COLUMNS)]


def month_start(date_col: str = "event_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def week_number(date_col: str = "event_date") -> Column:
    """Return a sequential index of Monday-to-Sunday weeks, where week 0 starts on 1969-12-29."""
    return F.floor((F.unix_date(date_col) + 3) / 7).cast("int")


def week_start(week_col: str) -> Column:
    """Convert a ``week_number`` to the date of that week's Monday."""
    return F.date_from_unix_date(F.col(week_col) * 7 - 3)


def hour_number(timestamp_col: str = "timestamp") -> Column:
    """Return the number of whole hours since 1970-01-01 00:00, counting every day as 24 hours."""
    return F.unix_date(F.col(timestamp_col).cast("date")) * 24 + F.hour(timestamp_col)


def hour_number_to_date(hour_col: Column) -> Column:
    """Convert an ``hour_number`` to its calendar date."""
    return F.date_from_unix_date(F.floor(hour_col / 24).cast("int"))


def hour_start(hour_col: str) -> Column:
    """Convert an ``hour_number`` to the ``timestamp_ntz`` at the start of that hour."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(
        hours=F.col(hour_col)
    )


def interval(duration: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal for timestamp arithmetic and comparisons."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_seconds(duration: Column) -> Column:
    """Convert a timestamp difference to fractional seconds."""
    return duration.cast("decimal(18, 6)").cast("double")
