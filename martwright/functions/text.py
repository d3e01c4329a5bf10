"""Text normalisation that trims all Unicode whitespace; Spark's `trim` strips only spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower

from martwright.functions.columns import ColumnOrName

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def trim_whitespace_sql(expr: str) -> str:
    """Return the SQL equivalent of `trim_whitespace`, for use in view definitions."""
    escaped_chars = "".join(f"\\u{ord(char):04x}" for char in WHITE_SPACE)
    return f"btrim({expr}, '{escaped_chars}')"


def standardise_text(text: ColumnOrName) -> Column:
    """Trim and lower-case text, for comparing statuses and payment types."""
    return lower(trim_whitespace(text))
