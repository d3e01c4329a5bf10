"""Add calendar columns derived from a date or timestamp column. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trunc, when

from martwright.functions import dates
from martwright.functions.clock import Clock
from martwright.functions.columns import ColumnOrName, column


def with_calendar_parts(df: DataFrame, timestamp: ColumnOrName) -> DataFrame:
    """Add the date parts of a timestamp, along with its English day and month names."""
    return df.withColumns(
        {
            "year": dates.date_part("year", timestamp),
            "quarter": dates.date_part("quarter", timestamp),
            "month": dates.date_part("month", timestamp),
            "day_of_month": dates.day_of_month(timestamp),
            "day_of_year": dates.day_of_year(timestamp),
            "hour": dates.date_part("hour", timestamp),
            "day_of_week": dates.day_of_week(timestamp, isoweek=False),
            "day_of_week_iso": dates.day_of_week(timestamp),
            "day_name": dates.day_name(timestamp, short=False),
            "day_name_short": dates.day_name(timestamp),
            "month_name": dates.month_name(timestamp, short=False),
            "month_name_short": dates.month_name(timestamp),
        }
    )


def with_week_buckets(df: DataFrame, date: ColumnOrName) -> DataFrame:
    """Add the start, end and number of the Sunday-based week and the ISO week containing a date."""
    return df.withColumns(
        {
            "week_start": dates.week_start(date),
            "week_end": dates.week_end(date),
            "week_of_year": dates.week_of_year(date),
            "iso_week_start": dates.iso_week_start(date),
            "iso_week_end": dates.iso_week_end(date),
            "iso_week_of_year": dates.iso_week_of_year(date),
        }
    )


def with_normalized_time(
    df: DataFrame,
    epoch: ColumnOrName,
    prefix: str,
    unit: str = "seconds",
    timezones: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert a Unix epoch value to the timestamp `<prefix>_at` and add its `nearest_midnight` in UTC.

    `timezones` maps labels to time zones. Each entry adds the local time `<prefix>_<label>` and the local
    `nearest_<label>_midnight`.
    """
    utc_ts = dates.from_unixtimestamp(epoch, unit)
    new_columns = {
        f"{prefix}_at": utc_ts,
        "nearest_midnight": dates.round_timestamp(utc_ts),
    }
    for label, timezone in (timezones or {}).items():
        local_ts = dates.convert_timezone(utc_ts, timezone)
        new_columns[f"{prefix}_{label}"] = local_ts
        new_columns[f"nearest_{label}_midnight"] = dates.round_timestamp(local_ts).cast(
            "timestamp_ntz"
        )
    return df.withColumns(new_columns)


def with_relative_periods(
    df: DataFrame,
    date: ColumnOrName,
    clock: Clock = Clock(),
    offset_days: int = 30,
    near_weeks: int = 4,
    near_months: int = 3,
) -> DataFrame:
    """Add columns describing a date relative to today: elapsed periods, last/this/next labels and proximity flags.

    The `near_*` flags cover the start of the period N back up to, but excluding, the start of the period N ahead.
    """
    date = column(date)
    weeks_since = clock.periods_since(date, "week")
    months_since = clock.periods_since(date, "month")
    in_last_month = months_since == 1
    in_next_month = months_since == -1
    return df.withColumns(
        {
            "day_before": clock.yesterday(date),
            "day_after": clock.tomorrow(date),
            f"days_{offset_days}_before": clock.n_days_ago(offset_days, date),
            f"days_{offset_days}_after": clock.n_days_away(offset_days, date),
            "days_since": clock.periods_since(date, "day").cast("int"),
            "weeks_since": weeks_since.cast("int"),
            "months_since": months_since.cast("int"),
            "week_label": _relative_period_label(
                dates.week_start(date), clock.last_week(), clock.next_week()
            ),
            "month_label": _relative_period_label(
                trunc(date, "month"), clock.last_month(), clock.next_month()
            ),
            "adjacent_month_name": when(in_last_month, clock.last_month_name()).when(
                in_next_month, clock.next_month_name()
            ),
            "adjacent_month_number": when(
                in_last_month, clock.last_month_number()
            ).when(in_next_month, clock.next_month_number()),
            "near_weeks": (date >= clock.n_weeks_ago(near_weeks))
            & (date < clock.n_weeks_away(near_weeks)),
            "near_months": (date >= clock.n_months_ago(near_months))
            & (date < clock.n_months_away(near_months)),
        }
    )


def _relative_period_label(start: Column, last: Column, following: Column) -> Column:
    """Label a period "last", "this" or "next" by comparing its start to the previous and next period starts."""
    return (
        when(start == last, "last")
        .when(start == following, "next")
        .when(start.between(last, following), "this")
    )
