"""Calendar fields, week conventions, period arithmetic and time conversions.

A `week` runs from Sunday to Saturday and an `isoweek` from Monday to Sunday. Spark's built-in `week`
unit is the ISO week, so use `period_start` and `periods_between` rather than `date_trunc`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    date_trunc,
    dayname,
    dayofmonth,
    dayofweek,
    dayofyear,
    lit,
    monthname,
    next_day,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    to_date,
    trunc,
    unix_seconds,
    weekday,
    weekofyear,
)

from martwright.functions.columns import ColumnOrName, column

PERIODS = (
    "second",
    "minute",
    "hour",
    "day",
    "week",
    "isoweek",
    "month",
    "quarter",
    "year",
)
DATE_KEY_FORMAT = "yyyyMMdd"


def date_key(date: ColumnOrName) -> Column:
    """Format a date as `yyyyMMdd`, the fact table's foreign key to the day dimension."""
    return date_format(date, DATE_KEY_FORMAT)


def date_from_key(key: ColumnOrName) -> Column:
    """Parse a `date_key` into a date."""
    return to_date(key, DATE_KEY_FORMAT)


def day_of_month(date: ColumnOrName) -> Column:
    """Return the day of the month (1-31)."""
    return dayofmonth(date)


def day_of_year(date: ColumnOrName) -> Column:
    """Return the day of the year (1-366)."""
    return dayofyear(date)


def day_of_week(date: ColumnOrName, isoweek: bool = True) -> Column:
    """Return the day of the week (1-7), starting from Monday if `isoweek` and from Sunday otherwise."""
    return weekday(date) + 1 if isoweek else dayofweek(date)


def day_name(date: ColumnOrName, short: bool = True) -> Column:
    """Return the English day name, such as `Sun` or `Sunday`, regardless of the system locale."""
    return dayname(date) if short else date_format(date, "EEEE")


def month_name(date: ColumnOrName, short: bool = True) -> Column:
    """Return the English month name, such as `Nov` or `November`, regardless of the system locale."""
    return monthname(date) if short else date_format(date, "MMMM")


def week_start(date: ColumnOrName) -> Column:
    """Return the Sunday on or before the date."""
    return date_sub(week_end(date), 6)


def week_end(date: ColumnOrName) -> Column:
    """Return the Saturday on or after the date."""
    return next_day(date_sub(date, 1), "Saturday")


def week_of_year(date: ColumnOrName) -> Column:
    """Return the Sunday-based week number. Days before the year's first Sunday are in week 0."""
    return ((dayofyear(date) + 7 - dayofweek(date)) / 7).cast("int")


def iso_week_start(date: ColumnOrName) -> Column:
    """Return the Monday on or before the date."""
    return trunc(date, "week")


def iso_week_end(date: ColumnOrName) -> Column:
    """Return the Sunday on or after the date."""
    return date_add(iso_week_start(date), 6)


def iso_week_of_year(date: ColumnOrName) -> Column:
    """Return the ISO 8601 week number (1-53)."""
    return weekofyear(date)


def date_part(part: str, date: ColumnOrName) -> Column:
    """Extract a date or timestamp field, such as `year`, `hour`, `dayofyear`, `week` or `isoweek`."""
    custom_extractors = {
        "dayofyear": day_of_year,
        "week": week_of_year,
        "isoweek": iso_week_of_year,
    }
    extractor = custom_extractors.get(part.lower())
    return extractor(date) if extractor else F.date_part(lit(part), column(date))


def _spark_unit(period: str) -> str:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}; got {period!r}")
    return "week" if period == "isoweek" else period


def period_start(period: str, timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its period."""
    if period == "week":
        return week_start(timestamp).cast("timestamp")
    return date_trunc(_spark_unit(period), timestamp)


def period_last_day(period: str, date: ColumnOrName) -> Column:
    """Return the last day of the week, month, quarter or year containing the date."""
    return date_sub(add_periods(period, 1, period_start(period, date)), 1)


def add_periods(period: str, count: Column | int, timestamp: ColumnOrName) -> Column:
    """Add `count` periods to a timestamp, clamping to the last day of the target month if needed."""
    return timestamp_add(_spark_unit(period), lit(count), timestamp)


def periods_elapsed(period: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete periods from `start` to `end`: January 31 to February 1 is 0 months."""
    return timestamp_diff(_spark_unit(period), start, end)


def periods_between(period: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the period boundaries crossed from `start` to `end`: January 31 to February 1 is 1 month."""
    return periods_elapsed(
        period, period_start(period, start), period_start(period, end)
    )


def convert_timezone(
    timestamp: ColumnOrName, target_tz: str, source_tz: str = "UTC"
) -> Column:
    """Convert a wall-clock timestamp from `source_tz` to `target_tz`."""
    return F.convert_timezone(
        lit(source_tz), lit(target_tz), column(timestamp).cast("timestamp_ntz")
    )


def from_unixtimestamp(epoch_time: ColumnOrName, unit: str = "seconds") -> Column:
    """Convert seconds, milliseconds or microseconds since the Unix epoch to a timestamp."""
    converters = {
        "seconds": timestamp_seconds,
        "milliseconds": timestamp_millis,
        "microseconds": timestamp_micros,
    }
    if unit not in converters:
        raise ValueError(f"unit must be one of {', '.join(converters)}; got {unit!r}")
    return converters[unit](epoch_time)


def to_unixtimestamp(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch, rounded down."""
    return unix_seconds(column(timestamp).cast("timestamp"))


def round_timestamp(timestamp: ColumnOrName) -> Column:
    """Round a timestamp to the nearest midnight; noon rounds up."""
    return period_start("day", add_periods("hour", 12, timestamp))
