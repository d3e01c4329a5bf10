"""Helpers for converting column names and Python values to Column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

ColumnOrName = Column | str
TimestampLike = Column | datetime | date | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def as_timestamp(value: TimestampLike) -> Column:
    """Cast to timestamp, treating strings, dates and naive datetimes as UTC regardless of the system time zone."""
    return (value if isinstance(value, Column) else lit(str(value))).cast("timestamp")


def literal(value: Any) -> Column:
    """Convert a Python value to a literal Column, using `as_timestamp` for datetimes."""
    return as_timestamp(value) if isinstance(value, datetime) else lit(value)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL `AND`; true for empty input."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with SQL `OR`; false for empty input."""
    return reduce(or_, conditions, lit(False))


def quote_identifier(name: str) -> str:
    """Quote an identifier so that Spark treats any dots, spaces or backticks in it literally."""
    return f"`{name.replace('`', '``')}`"
