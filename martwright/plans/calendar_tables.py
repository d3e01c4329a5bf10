"""Calendar tables: the full date dimension, and a retail calendar whose fiscal year closes at the end of January."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.operators import calendars

# Default date range for the calendars. The end date is exclusive.
CALENDAR_START = date(2015, 1, 1)
CALENDAR_END = date(2022, 12, 31)


def build_day_calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build a date dimension with week, month, quarter, year and prior-year attributes."""
    return calendars.date_dimension(spark, start, end)


def build_retail_calendar(
    spark: SparkSession,
    start: date = CALENDAR_START,
    end: date = CALENDAR_END,
    year_end_month: int = 1,
    week_start_day: int = 1,
) -> DataFrame:
    """Build a daily calendar of the complete fiscal years in the date range, with fiscal weeks and 4-5-4 periods."""
    dates_df = calendars.date_spine(spark, "day", start, end).select(
        col("date_day").cast("date")
    )
    return calendars.fiscal_periods(dates_df, year_end_month, week_start_day)
