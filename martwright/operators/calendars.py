"""Date spines, the date dimension, and the 4-5-4 retail calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    element_at,
    least,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    when,
    year,
)

from martwright.functions import dates
from martwright.functions.clock import Clock
from martwright.functions.columns import (
    ColumnOrName,
    TimestampLike,
    column,
    as_timestamp,
)
from martwright.operators.frames import repeated, create_single_row_df, with_summary

FISCAL_YEAR_COLUMNS = (
    "fiscal_year_number",
    "fiscal_year_start_date",
    "fiscal_year_end_date",
    "week_start_date",
    "week_end_date",
    "fiscal_week_of_year",
)


def generate_series(spark: SparkSession, upper_bound: int | Column) -> DataFrame:
    """Return `generated_number` from 1 to `upper_bound`. A constant Column expression below 1 yields no rows."""
    if isinstance(upper_bound, int) and upper_bound <= 0:
        raise ValueError(f"upper_bound must be positive; got {upper_bound}")
    return repeated(create_single_row_df(spark), lit(upper_bound), "step").select(
        (col("step") + 1).alias("generated_number")
    )


def date_spine(
    spark: SparkSession, period: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Generate `date_<period>` timestamps one period apart from `start`, with a 1-based `position`.

    There is one row per period boundary between `start` and `end`, so the period containing `end` is excluded.
    """
    start = as_timestamp(start)
    end = as_timestamp(end)
    positions = generate_series(spark, dates.periods_between(period, start, end)).toDF(
        "position"
    )
    return positions.withColumn(
        f"date_{period}", dates.add_periods(period, col("position") - 1, start)
    )


def get_lookback_range(
    period: str, periods_back: int, clock: Clock = Clock()
) -> tuple[Column, Column]:
    """Return the start and end of a date spine from `periods_back` periods before today until tomorrow."""
    return dates.add_periods(period, -periods_back, clock.today()), clock.tomorrow()


def base_dates(
    spark: SparkSession,
    start: TimestampLike | None = None,
    end: TimestampLike | None = None,
    periods_back: int | None = None,
    period: str = "day",
    clock: Clock = Clock(),
) -> DataFrame:
    """Build a `date_spine` from `start` to `end`, or over the last `periods_back` periods (`get_lookback_range`)."""
    if periods_back is not None and start is None and end is None:
        start, end = get_lookback_range(period, periods_back, clock)
    elif periods_back is not None or start is None or end is None:
        raise ValueError("give either start and end, or periods_back")
    return date_spine(spark, period, start, end)


def date_dimension(
    spark: SparkSession, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Build a date dimension with 35 attributes and one row per `date_day` from `start` to `end` (exclusive).

    Prior-year weeks are offset by 364 days to align weekdays; prior-year months are offset by a calendar year.
    """
    day = col("date_day")
    prior_year_date = add_months(day, -12)
    prior_year_same_weekday = date_sub(day, 364)
    attributes = {
        "prior_date_day": date_sub(day, 1),
        "next_date_day": date_add(day, 1),
        "prior_year_date_day": prior_year_date,
        "prior_year_over_year_date_day": prior_year_same_weekday,
        "day_of_week": dates.day_of_week(day, isoweek=False),
        "day_of_week_iso": dates.day_of_week(day),
        "day_of_week_name": dates.day_name(day, short=False),
        "day_of_week_name_short": dates.day_name(day),
        "day_of_month": dates.day_of_month(day),
        "day_of_year": dates.day_of_year(day),
        **_period_bounds("week", "week", day),
        **_period_bounds("prior_year_week", "week", prior_year_same_weekday),
        "week_of_year": dates.week_of_year(day),
        **_period_bounds("iso_week", "isoweek", day),
        **_period_bounds("prior_year_iso_week", "isoweek", prior_year_same_weekday),
        "iso_week_of_year": dates.iso_week_of_year(day),
        "prior_year_week_of_year": dates.week_of_year(prior_year_same_weekday),
        "prior_year_iso_week_of_year": dates.iso_week_of_year(prior_year_same_weekday),
        "month_of_year": month(day),
        "month_name": dates.month_name(day, short=False),
        "month_name_short": dates.month_name(day),
        **_period_bounds("month", "month", day),
        **_period_bounds("prior_year_month", "month", prior_year_date),
        "quarter_of_year": quarter(day),
        **_period_bounds("quarter", "quarter", day),
        "year_number": year(day),
        **_period_bounds("year", "year", day),
    }
    return (
        date_spine(spark, "day", start, end)
        .select(day.cast("date"))
        .withColumns(attributes)
    )


def _period_bounds(prefix: str, period: str, day: Column) -> dict[str, Column]:
    return {
        f"{prefix}_start_date": dates.period_start(period, day).cast("date"),
        f"{prefix}_end_date": dates.period_last_day(period, day),
    }


def with_fiscal_year(
    df: DataFrame,
    date: ColumnOrName,
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Add `FISCAL_YEAR_COLUMNS` for a date, computed per row to avoid a calendar join.

    A fiscal year has 52 or 53 full weeks and ends with the week that ends nearest to the last day of
    `year_end_month`. Its number is that month's calendar year minus `shift_year`. Weeks start on
    `week_start_day` (1 = Sunday).
    """
    if not (1 <= year_end_month <= 12 and 1 <= week_start_day <= 7):
        raise ValueError("year_end_month must be 1 to 12, and week_start_day 1 to 7")

    def get_week_start(day: Column) -> Column:
        return date_sub(day, pmod(dayofweek(day) - week_start_day, lit(7)))

    def get_next_fiscal_year_start(closing_year: Column) -> Column:
        return get_week_start(
            add_months(make_date(closing_year, lit(year_end_month), lit(4)), 1)
        )

    # As with ISO years, a week belongs to the year containing its fourth day.
    week_start = col("week_start_date")
    closing_year = col("_closing_year")
    year_start = get_next_fiscal_year_start(closing_year - 1)
    return (
        df.withColumn("week_start_date", get_week_start(column(date)))
        .withColumn(
            "_closing_year",
            year(add_months(date_add(week_start, 3), 12 - year_end_month)),
        )
        .withColumns(
            {
                "week_end_date": date_add(week_start, 6),
                "fiscal_year_number": closing_year - shift_year,
                "fiscal_year_start_date": year_start,
                "fiscal_year_end_date": date_sub(
                    get_next_fiscal_year_start(closing_year), 1
                ),
                "fiscal_week_of_year": (datediff(week_start, year_start) / 7).cast(
                    "int"
                )
                + 1,
            }
        )
        .drop("_closing_year")
    )


def with_fiscal_period(df: DataFrame) -> DataFrame:
    """Add 4-5-4 period and quarter columns based on `fiscal_week_of_year`. Week 53 extends the last period."""
    week = col("fiscal_week_of_year")
    quarter_index = least(((week - 1) / 13).cast("int"), lit(3))
    week_of_quarter = week - 13 * quarter_index
    period_of_quarter = (
        when(week_of_quarter <= 4, 1).when(week_of_quarter <= 9, 2).otherwise(3)
    )
    return df.withColumns(
        {
            "fiscal_week_of_period": week_of_quarter
            - element_at(lit([0, 4, 9]), period_of_quarter),
            "fiscal_period_number": 3 * quarter_index + period_of_quarter,
            "fiscal_quarter_number": quarter_index + 1,
            "fiscal_period_of_quarter": period_of_quarter,
        }
    )


def fiscal_year_dates(
    dates_df: DataFrame,
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Return the fiscal year and week of each `date_day`, keeping only fiscal years fully covered by `dates_df`."""
    dates_df = dates_df.select("date_day")
    date_range = dates_df.agg(
        F.min("date_day").alias("first_day"), F.max("date_day").alias("last_day")
    )
    return (
        with_summary(
            with_fiscal_year(
                dates_df, "date_day", year_end_month, week_start_day, shift_year
            ),
            date_range,
        )
        .filter(
            "fiscal_year_start_date >= first_day AND fiscal_year_end_date <= last_day"
        )
        .select("date_day", *FISCAL_YEAR_COLUMNS)
    )


def fiscal_periods(
    dates_df: DataFrame,
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Return `fiscal_year_dates` with each day's 4-5-4 period and quarter."""
    return with_fiscal_period(
        fiscal_year_dates(dates_df, year_end_month, week_start_day, shift_year)
    )
