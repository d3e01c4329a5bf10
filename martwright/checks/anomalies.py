"""Z-score anomaly checks that compare totals across groups or against a rolling window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lag, log, stddev_samp, when, zeroifnull

from martwright.checks.base import (
    STATISTIC_PLACES,
    Check,
    Expression,
    QueryCheck,
    group_keys,
    kind,
    parse_expression,
)
from martwright.functions import dates
from martwright.functions.clock import Clock
from martwright.functions.columns import TimestampLike
from martwright.operators.frames import with_summary

# A standard deviation below this is floating-point noise in a constant series, so no anomaly is flagged.
MIN_STDDEV = 1e-9


def _z_score(value: Column, mean: Column, stdev: Column) -> Column:
    return when(stdev >= MIN_STDDEV, (value - mean) / stdev)


def _z_score_between(lower: float, upper: float) -> Column:
    return F.round("z_score", STATISTIC_PLACES).between(lower, upper)


@kind
def expect_column_values_to_be_within_n_stdevs(
    column_name: Expression,
    group_by: Sequence[Expression] | None = None,
    sigma_threshold: float = 3,
    row_condition: Expression | None = None,
) -> Check:
    """Each group's `total` must lie within `sigma_threshold` sample standard deviations of the mean of all totals.

    Without `group_by` there is a single total, which passes. Group by the primary key to check individual rows.
    """

    def score_totals(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*group_keys(group_by).values()).agg(
            F.sum(parse_expression(column_name)).alias("total")
        )
        stats = totals.agg(
            avg("total").cast("double").alias("mean_total"),
            stddev_samp("total").alias("stdev_total"),
        )
        return with_summary(totals, stats).withColumn(
            "z_score", _z_score(col("total"), col("mean_total"), col("stdev_total"))
        )

    return QueryCheck(
        score_totals, _z_score_between(-sigma_threshold, sigma_threshold), row_condition
    )


@kind
def expect_column_values_to_be_within_n_moving_stdevs(
    column_name: Expression,
    date_column_name: Expression,
    group_by: Sequence[Expression] | None = None,
    *,
    period: str = "day",
    lookback_periods: int = 1,
    trend_periods: int = 7,
    test_periods: int = 14,
    sigma_threshold: float = 3,
    sigma_threshold_upper: float | None = None,
    sigma_threshold_lower: float | None = None,
    take_diffs: bool = True,
    take_logs: bool = True,
    row_condition: Expression | None = None,
    as_of: TimestampLike | None = None,
    tz: str = "UTC",
) -> Check:
    """The rolling z-score must stay within the thresholds for the last `test_periods` complete periods.

    Each time series has one point per non-empty period; gaps are not filled. The metric is the period's
    `total` or, with `take_logs`, its logarithm (0 for non-positive totals). `change` is the metric itself or,
    with `take_diffs`, its difference from the metric `lookback_periods` points earlier. `z_score`
    standardises the change against the preceding `trend_periods` changes.
    """
    keys = group_keys(group_by)
    event_time = parse_expression(date_column_name).cast("timestamp")
    current_period = dates.period_start(period, Clock(as_of, tz).now())

    def score_recent_periods(df: DataFrame) -> DataFrame:
        period_totals = (
            df.filter(event_time < current_period)
            .groupBy(
                *keys.values(),
                dates.period_start(period, event_time).alias("period_start"),
            )
            .agg(zeroifnull(F.sum(parse_expression(column_name))).alias("total"))
        )
        # After aggregation, each window partition has at most one row per period, regardless of group size.
        series_window = Window.partitionBy(*keys).orderBy("period_start")
        trend_window = series_window.rowsBetween(-trend_periods, -1)
        metric = zeroifnull(log("total")) if take_logs else col("total").cast("double")
        change = (
            metric - lag(metric, lookback_periods, 0).over(series_window)
            if take_diffs
            else metric
        )
        z_score = _z_score(
            col("change"),
            avg("change").over(trend_window),
            stddev_samp("change").over(trend_window),
        )
        return (
            period_totals.withColumn("change", change)
            .withColumn("z_score", z_score)
            .filter(
                col("period_start")
                >= dates.add_periods(period, -test_periods, current_period)
            )
        )

    lower = -sigma_threshold if sigma_threshold_lower is None else sigma_threshold_lower
    upper = sigma_threshold if sigma_threshold_upper is None else sigma_threshold_upper
    return QueryCheck(
        score_recent_periods, _z_score_between(lower, upper), row_condition
    )
