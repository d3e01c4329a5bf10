"""Exact arithmetic on monetary amounts. Uses decimals because sums of doubles depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, try_divide, when

from martwright.functions.columns import ColumnOrName, column

AMOUNT_TYPE = "decimal(24,9)"
TOTAL_TYPE = "decimal(38,9)"


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast a stored amount to decimal so that values such as 19.9 are represented exactly."""
    return column(amount).cast(AMOUNT_TYPE)


def zero_if_null(amount: ColumnOrName) -> Column:
    """Cast an amount to `TOTAL_TYPE`, replacing null with 0."""
    return coalesce(column(amount).cast(TOTAL_TYPE), lit(0).cast(TOTAL_TYPE))


def total(amount: ColumnOrName) -> Column:
    """Aggregate function: return the exact sum of the non-null amounts, or 0 if there are none."""
    return zero_if_null(F.sum(amount))


def times(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Multiply an amount by a row count, limiting precision so that Spark keeps all nine decimal places."""
    return column(amount).cast(AMOUNT_TYPE) * column(count).cast("decimal(13,0)")


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the ratio rounded half away from zero to nine decimal places, or null if `denominator` is zero.

    Dividing two `AMOUNT_TYPE` values rounds to 14 places first, and double rounding can change the
    ninth. With operands at currency scale (four places) the quotient keeps 24, which avoids this.
    """
    quotient = try_divide(
        column(numerator).cast("decimal(14,4)"),
        column(denominator).cast("decimal(24,4)"),
    )
    return quotient.cast(AMOUNT_TYPE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is zero or null."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(count: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Return `count` as a percentage of `total_count`, rounded half up to two places; null if the total is 0."""
    quotient = try_divide(
        (column(count) * 100).cast("decimal(18,0)"),
        column(total_count).cast("decimal(18,0)"),
    )
    return quotient.cast("decimal(5,2)")


def format_amount(amount: ColumnOrName) -> Column:
    """Format an amount with two decimal places, such as `49.90`."""
    return column(amount).cast("decimal(24,2)").cast("string")


def name_of_largest(name: ColumnOrName, amount: ColumnOrName) -> Column:
    """Aggregate function: return the non-null name with the largest amount, breaking ties by ascending name."""
    candidate = struct(
        (-zero_if_null(amount)).alias("rank"), column(name).alias("name")
    )
    return F.min(when(column(name).isNotNull(), candidate))["name"]
