"""Date expressions relative to the current time, such as yesterday, last week or three months ahead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import add_months, current_timestamp, date_add, month, trunc

from martwright.functions import dates
from martwright.functions.columns import ColumnOrName, TimestampLike, as_timestamp


@dataclass(frozen=True)
class Clock:
    """Builds date expressions relative to the current time in time zone `tz`.

    `as_of` is a UTC timestamp that overrides the system clock to make runs reproducible.
    """

    as_of: TimestampLike | None = None
    tz: str = "UTC"

    def now(self) -> Column:
        """Return the current local time as a timestamp without time zone."""
        utc_now = (
            current_timestamp() if self.as_of is None else as_timestamp(self.as_of)
        )
        return dates.convert_timezone(utc_now, self.tz)

    def today(self) -> Column:
        """Return the current local date."""
        return self.now().cast("date")

    def n_days_away(self, n: int, date: ColumnOrName | None = None) -> Column:
        """Return the date `n` days after `date`, which defaults to today."""
        return date_add(self.today() if date is None else date, n)

    def n_days_ago(self, n: int, date: ColumnOrName | None = None) -> Column:
        """Return the date `n` days before `date`, which defaults to today."""
        return self.n_days_away(-n, date)

    def tomorrow(self, date: ColumnOrName | None = None) -> Column:
        """Return the day after `date`, which defaults to today."""
        return self.n_days_away(1, date)

    def yesterday(self, date: ColumnOrName | None = None) -> Column:
        """Return the day before `date`, which defaults to today."""
        return self.n_days_away(-1, date)

    def n_weeks_away(self, n: int) -> Column:
        """Return the first day (Sunday) of the week `n` weeks from now."""
        return date_add(dates.week_start(self.today()), 7 * n)

    def n_weeks_ago(self, n: int) -> Column:
        """Return the first day (Sunday) of the week `n` weeks ago."""
        return self.n_weeks_away(-n)

    def next_week(self) -> Column:
        """Return the first day (Sunday) of next week."""
        return self.n_weeks_away(1)

    def last_week(self) -> Column:
        """Return the first day (Sunday) of last week."""
        return self.n_weeks_away(-1)

    def n_months_away(self, n: int) -> Column:
        """Return the first day of the month `n` months from now."""
        return add_months(trunc(self.today(), "month"), n)

    def n_months_ago(self, n: int) -> Column:
        """Return the first day of the month `n` months ago."""
        return self.n_months_away(-n)

    def next_month(self) -> Column:
        """Return the first day of next month."""
        return self.n_months_away(1)

    def last_month(self) -> Column:
        """Return the first day of last month."""
        return self.n_months_away(-1)

    def next_month_name(self, short: bool = True) -> Column:
        """Return the English name of next month."""
        return dates.month_name(self.next_month(), short)

    def last_month_name(self, short: bool = True) -> Column:
        """Return the English name of last month."""
        return dates.month_name(self.last_month(), short)

    def next_month_number(self) -> Column:
        """Return next month's number (1-12)."""
        return month(self.next_month())

    def last_month_number(self) -> Column:
        """Return last month's number (1-12)."""
        return month(self.last_month())

    def periods_since(self, timestamp: ColumnOrName, period: str = "day") -> Column:
        """Count the period boundaries between `timestamp` and now; negative for future periods."""
        return dates.periods_between(period, timestamp, self.now())
