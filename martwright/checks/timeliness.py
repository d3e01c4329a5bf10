"""Checks for data freshness and gaps in time series.

`as_of` is a UTC timestamp that overrides the current time, and `tz` is the time zone of the checked timestamps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, lit, to_date

from martwright.checks.base import (
    Check,
    Expression,
    QueryCheck,
    group_keys,
    kind,
    parse_expression,
    apply_row_condition,
)
from martwright.functions import dates
from martwright.functions.clock import Clock
from martwright.functions.columns import TimestampLike, as_timestamp
from martwright.operators.frames import repeated, with_summary
from martwright.sources.scratch import checkpointed


def _latest_times(
    timestamp_column: Expression,
    group_by: Sequence[Expression] | None,
    datepart: str,
    interval: int,
    clock: Clock,
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that computes each group's non-future `latest_time` and the freshness `cutoff`."""
    keys = group_keys(group_by)
    now = clock.now().cast("timestamp")
    cutoff = dates.add_periods(datepart, -interval, now)
    return lambda df: (
        df.select(
            *keys.values(),
            parse_expression(timestamp_column).cast("timestamp").alias("_time"),
        )
        .dropna(subset=list(keys))
        .filter(col("_time") <= now)
        .groupBy(*keys)
        .agg(F.max("_time").alias("latest_time"), cutoff.alias("cutoff"))
    )


@kind
def expect_row_values_to_have_recent_data(
    column_name: Expression,
    datepart: str,
    interval: int,
    *,
    row_condition: Expression | None = None,
    as_of: TimestampLike | None = None,
    tz: str = "UTC",
) -> Check:
    """Expect the table's `latest_time` to be at or after the `cutoff`, `interval` periods before now.

    Future timestamps are ignored. The check fails if no timestamps remain.
    """
    get_latest_times = _latest_times(
        column_name, None, datepart, interval, Clock(as_of, tz)
    )
    return QueryCheck(
        get_latest_times,
        expr("latest_time IS NOT NULL AND latest_time >= cutoff"),
        row_condition,
    )


@kind
def expect_grouped_row_values_to_have_recent_data(
    timestamp_column: Expression,
    datepart: str,
    interval: int,
    group_by: Sequence[Expression] | None = None,
    *,
    row_condition: Expression | None = None,
    as_of: TimestampLike | None = None,
    tz: str = "UTC",
) -> Check:
    """Expect each group's `latest_time` to be at or after the `cutoff`, `interval` periods before now.

    Future timestamps are ignored. Groups with no remaining timestamps or a null key are skipped.
    """
    get_latest_times = _latest_times(
        timestamp_column, group_by, datepart, interval, Clock(as_of, tz)
    )
    return QueryCheck(get_latest_times, expr("latest_time >= cutoff"), row_condition)


@kind
def expect_row_values_to_have_data_for_every_n_datepart(
    date_col: Expression,
    date_part: str = "day",
    interval: int = 1,
    *,
    row_condition: Expression | None = None,
    exclusion_condition: Expression | None = None,
    test_start_date: TimestampLike | None = None,
    test_end_date: TimestampLike | None = None,
) -> Check:
    """Expect at least one row in every bucket of `interval` periods. Gaps are reported as `date_<date_part>`.

    Buckets run from the period of `test_start_date` (inclusive) to that of `test_end_date` (exclusive); these
    default to the earliest and latest dates in the data. If `exclusion_condition` is set, only gaps that
    satisfy it are reported, e.g. `dayofweek(date_day) <> 1` ignores Sundays.
    """
    if interval < 1:
        raise ValueError(f"interval must be positive; got {interval}")
    period = dates.period_start(date_part, parse_expression(date_col).cast("timestamp"))

    def resolve_bound(override: TimestampLike | None, default: Column) -> Column:
        return dates.period_start(
            date_part, to_date(default) if override is None else as_timestamp(override)
        )

    def find_gaps(df: DataFrame) -> DataFrame:
        periods_df = checkpointed(df.select(period.alias("period")).distinct())
        bounds_df = periods_df.agg(
            resolve_bound(test_start_date, F.min("period")).alias("start"),
            resolve_bound(test_end_date, F.max("period")).alias("end"),
        )
        spine_df = repeated(
            bounds_df,
            ceil(dates.periods_elapsed(date_part, "start", "end") / interval),
            "span",
        )
        observed_df = with_summary(periods_df, bounds_df).select(
            floor(dates.periods_elapsed(date_part, "start", "period") / interval).alias(
                "span"
            )
        )
        gaps_df = spine_df.join(observed_df, "span", "anti").select(
            dates.add_periods(date_part, col("span") * interval, "start").alias(
                f"date_{date_part}"
            )
        )
        return apply_row_condition(gaps_df, exclusion_condition)

    return QueryCheck(find_gaps, lit(False), row_condition)
