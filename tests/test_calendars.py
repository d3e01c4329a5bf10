"""Test date functions, the clock, date spines and fiscal calendars."""

from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from martwright.functions import dates, money
from martwright.functions.clock import Clock
from martwright.operators import calendars
from martwright.operators.frames import create_single_row_df
from tests.support import create_dataframe, collect_sorted_rows


def evaluate(spark, *expressions):
    (row,) = collect_sorted_rows(
        create_single_row_df(spark).select(
            *(expr.alias(f"c{n}") for n, expr in enumerate(expressions))
        )
    )
    return row


def test_sunday_starts_non_iso_week_and_ends_iso_week(spark):
    sunday = lit(date(2020, 11, 29))
    boundary_funcs = (
        dates.week_start,
        dates.week_end,
        dates.iso_week_start,
        dates.iso_week_end,
    )
    assert evaluate(spark, *(func(sunday) for func in boundary_funcs)) == (
        date(2020, 11, 29),
        date(2020, 12, 5),
        date(2020, 11, 23),
        date(2020, 11, 29),
    )
    assert evaluate(
        spark, dates.day_of_week(sunday), dates.day_of_week(sunday, isoweek=False)
    ) == (7, 1)


def test_date_parts_at_year_boundary(spark):
    parts = ("year", "dayofyear", "week", "isoweek", "minute")
    new_year = lit("2021-01-01 10:20:30").cast("timestamp")
    assert evaluate(spark, *(dates.date_part(part, new_year) for part in parts)) == (
        2021,
        1,
        0,
        53,
        20,
    )


def test_epoch_conversion_timezone_conversion_and_day_rounding(spark):
    utc = dates.from_unixtimestamp(lit(1623076520))
    pacific = dates.convert_timezone(utc, "America/Los_Angeles")
    assert evaluate(
        spark,
        dates.from_unixtimestamp(lit(1623076520_000_001), "microseconds"),
        pacific,
        dates.convert_timezone(
            pacific, "America/New_York", source_tz="America/Los_Angeles"
        ),
        dates.round_timestamp(utc),
        dates.round_timestamp(pacific),
        dates.to_unixtimestamp(lit("1969-12-31 23:59:59.5")),
    ) == (
        datetime(2021, 6, 7, 14, 35, 20, 1),
        datetime(2021, 6, 7, 7, 35, 20),
        datetime(2021, 6, 7, 10, 35, 20),
        datetime(2021, 6, 8),
        datetime(2021, 6, 7),
        -1,
    )
    with pytest.raises(ValueError):
        dates.from_unixtimestamp("epochs", "days")


def test_clock_relative_dates_on_local_new_years_eve(spark):
    clock = Clock(datetime(2021, 1, 1, 3), "America/Los_Angeles")
    cases = [
        (clock.now(), datetime(2020, 12, 31, 19)),
        (clock.today(), date(2020, 12, 31)),
        (clock.yesterday(), date(2020, 12, 30)),
        (clock.tomorrow(), date(2021, 1, 1)),
        (clock.n_days_ago(31), date(2020, 11, 30)),
        (clock.n_days_away(2, lit(date(2020, 2, 28))), date(2020, 3, 1)),
        (clock.last_week(), date(2020, 12, 20)),
        (clock.next_week(), date(2021, 1, 3)),
        (clock.n_weeks_ago(2), date(2020, 12, 13)),
        (clock.n_weeks_away(0), date(2020, 12, 27)),
        (clock.last_month(), date(2020, 11, 1)),
        (clock.next_month(), date(2021, 1, 1)),
        (clock.n_months_ago(10), date(2020, 2, 1)),
        (clock.n_months_away(2), date(2021, 2, 1)),
        (clock.last_month_name(short=False), "November"),
        (clock.next_month_name(), "Jan"),
        (clock.last_month_number(), 11),
        (clock.next_month_number(), 1),
        (clock.periods_since(lit(date(2020, 12, 26)), "week"), 1),
        (clock.periods_since(lit(date(2021, 1, 1)), "year"), -1),
    ]
    expressions, expected = zip(*cases)
    assert evaluate(spark, *expressions) == expected


def test_date_spines_are_end_exclusive_and_may_be_empty(spark):
    assert collect_sorted_rows(
        calendars.date_spine(spark, "month", "2020-01-31", date(2020, 4, 1))
    ) == [
        (1, datetime(2020, 1, 31)),
        (2, datetime(2020, 2, 29)),
        (3, datetime(2020, 3, 31)),
    ]
    assert calendars.date_spine(spark, "day", "2020-01-02", "2020-01-02").isEmpty()
    assert calendars.base_dates(spark, "2020-01-02", "2020-01-01").isEmpty()
    assert (
        calendars.base_dates(spark, "2020-01-01", "2020-01-04", period="second").count()
        == 3 * 86_400
    )
    recent_dates_df = calendars.base_dates(
        spark, periods_back=1, clock=Clock("2020-03-01 08:00:00")
    )
    assert collect_sorted_rows(recent_dates_df) == [
        (1, datetime(2020, 2, 29)),
        (2, datetime(2020, 3, 1)),
    ]
    with pytest.raises(ValueError):
        calendars.base_dates(spark, "2020-01-01", periods_back=3)


def test_generate_series_starts_at_one(spark):
    assert collect_sorted_rows(calendars.generate_series(spark, 3)) == [
        (1,),
        (2,),
        (3,),
    ]
    with pytest.raises(ValueError):
        calendars.generate_series(spark, 0)


@pytest.mark.parametrize(
    "year_end_month, week_start_day, shift_year",
    [(1, 1, 1), (12, 1, 1), (2, 2, 0), (9, 7, 0)],
)
def test_fiscal_years_end_with_the_week_nearest_the_month_end(
    spark, year_end_month, week_start_day, shift_year
):
    def get_fiscal_year_end(year):
        month_end = date(
            year + year_end_month // 12, year_end_month % 12 + 1, 1
        ) - timedelta(1)
        candidate_dates = (month_end + timedelta(offset) for offset in range(-3, 4))
        return next(
            day
            for day in candidate_dates
            if (day + timedelta(1)).isoweekday() % 7 + 1 == week_start_day
        )

    year_bounds = {
        year: (get_fiscal_year_end(year - 1) + timedelta(1), get_fiscal_year_end(year))
        for year in range(2000, 2032)
    }
    expected = [
        (
            year - shift_year,
            start,
            end,
            (end - start).days + 1,
            ((end - start).days + 1) // 7,
            12,
        )
        for year, (start, end) in year_bounds.items()
        if start >= date(2000, 1, 1) and end < date(2030, 1, 1)
    ]
    dates_df = calendars.date_dimension(spark, "2000-01-01", "2030-01-01")
    fiscal_years_df = (
        calendars.fiscal_periods(dates_df, year_end_month, week_start_day, shift_year)
        .groupBy("fiscal_year_number", "fiscal_year_start_date", "fiscal_year_end_date")
        .agg(count("*"), F.max("fiscal_week_of_year"), F.max("fiscal_period_number"))
    )
    assert collect_sorted_rows(fiscal_years_df) == expected


def test_share_avoids_double_rounding(spark):
    # Each numerator puts the share as close below a ninth-decimal rounding midpoint as its total allows.
    totals = [100_003, 7_654_321, 99_999_999_977]
    cents = [
        (sign * pow(-2 * 10**9, -1, total), total)
        for total in totals
        for sign in (1, -1)
    ]
    amounts = [
        (Decimal(part) / 100, Decimal(total) / 100)
        for part, total in [*cents, (1, 1024), (-1, 1024)]
    ]
    shares_df = create_dataframe(
        spark, amounts, f"part {money.AMOUNT_TYPE}, whole {money.AMOUNT_TYPE}"
    ).select(money.share("part", "whole"))
    assert [share for (share,) in shares_df.collect()] == [
        (part / total).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        for part, total in amounts
    ]
