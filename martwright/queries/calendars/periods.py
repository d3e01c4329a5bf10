"""Calendar tables with order counts per period, and orders and feed records enriched with calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date, when

from martwright.functions import dates
from martwright.functions.clock import Clock
from martwright.functions.columns import as_timestamp
from martwright.operators import calendars, date_columns
from martwright.operators.frames import union_with_label, stack_variants
from martwright.plans import calendar_tables
from martwright.plans.exploration import with_order_row_counts
from martwright.sources.tables import TableFolder
from martwright.sources.warehouse import Warehouse

PACIFIC_TIME_ZONE = "America/Los_Angeles"


def _read_order_times(
    spark: SparkSession, data_dir: str, timestamp_column: str, date_alias: str
) -> DataFrame:
    """Read each order row's ID and `timestamp_column`, as both a date (`date_alias`) and a timestamp (`time`)."""
    timestamp = col(timestamp_column).cast("timestamp")
    orders = TableFolder(spark, data_dir).read("raw_orders")
    return orders.select(
        "order_id", to_date(timestamp).alias(date_alias), timestamp.alias("time")
    )


def date_spines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour, day, week and month spines as of 2018-11-01, with order row counts per period."""
    purchases = _read_order_times(
        spark, data_dir, "order_purchase_timestamp", "purchase_date"
    )
    clock = Clock("2018-11-01")
    full_range = ("2016-01-01", "2018-12-31")
    fixed_ranges = {
        "minute": ("2017-11-24", "2017-11-28"),
        "day": full_range,
        "month": full_range,
    }
    lookbacks = {"hour": 672, "week": 52}
    ranges = fixed_ranges | {
        unit: calendars.get_lookback_range(unit, periods, clock)
        for unit, periods in lookbacks.items()
    }
    spines = {
        unit: calendars.base_dates(
            spark,
            *fixed_ranges.get(unit, ()),
            periods_back=lookbacks.get(unit),
            period=unit,
            clock=clock,
        ).withColumnRenamed(f"date_{unit}", "period_start")
        for unit in ranges
    }
    # Spine positions are computed arithmetically, so one per-minute aggregation rolls up to all five spines.
    minute = col("minute")
    positions = {
        unit: {
            "position": when(
                minute >= as_timestamp(start),
                dates.periods_elapsed(unit, as_timestamp(start), minute) + 1,
            )
        }
        for unit, (start, _) in ranges.items()
    }
    order_counts = (
        purchases.groupBy(dates.period_start("minute", "time").alias("minute"))
        .count()
        .select(stack_variants("spine", positions), "count")
        .groupBy("spine", "position")
        .agg(F.sum("count").alias("order_rows"))
    )
    return (
        union_with_label("spine", spines)
        .join(order_counts, ["spine", "position"], "left")
        .fillna({"order_rows": 0})
    )


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full date dimension and return it with daily order row counts."""
    calendar = Warehouse.scratch(spark).replace(
        "date_dimension", calendar_tables.build_day_calendar(spark)
    )
    return with_order_row_counts(
        calendar, "date_day", TableFolder(spark, data_dir).read("raw_orders")
    )


def fiscal_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the retail calendar and return it with daily order row counts."""
    calendar = Warehouse.scratch(spark).replace(
        "fiscal_calendar", calendar_tables.build_retail_calendar(spark)
    )
    return with_order_row_counts(
        calendar, "date_day", TableFolder(spark, data_dir).read("raw_orders")
    )


def order_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row with the date parts and calendar names of its purchase timestamp."""
    purchases = _read_order_times(
        spark, data_dir, "order_purchase_timestamp", "purchase_date"
    )
    return date_columns.with_calendar_parts(purchases, "time").drop("time")


def order_week_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row with the Sunday-based week and ISO week of its purchase date."""
    purchases = _read_order_times(
        spark, data_dir, "order_purchase_timestamp", "purchase_date"
    )
    return date_columns.with_week_buckets(purchases.drop("time"), "purchase_date")


def order_relative_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order row's estimated delivery date relative to the evening of 2018-10-31, US Pacific time."""
    due_dates = _read_order_times(
        spark, data_dir, "order_estimated_delivery_date", "due_date"
    )
    return date_columns.with_relative_periods(
        due_dates.drop("time"),
        "due_date",
        Clock("2018-11-01 03:00:00", PACIFIC_TIME_ZONE),
    )


def feed_normalized_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed record's times to timestamps, local times, nearest midnights and epoch seconds."""
    feed = TableFolder(spark, data_dir).read("order_feed")
    time_zones = {"pacific": PACIFIC_TIME_ZONE, "sao_paulo": "America/Sao_Paulo"}
    return date_columns.with_normalized_time(
        feed, "extracted_ms", "extracted", "milliseconds", time_zones
    ).select(
        "record_id",
        "extracted_at",
        "extracted_pacific",
        "extracted_sao_paulo",
        "nearest_midnight",
        "nearest_pacific_midnight",
        dates.to_unixtimestamp("received_at").alias("received_epoch"),
    )
