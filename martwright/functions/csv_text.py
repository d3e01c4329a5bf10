"""Parse CSV text into records and fields using native Spark expressions.

Spark's CSV reader maps fields by position under a single schema and does not expose per-record field counts.
Each delivered file has its own column order, and records with the wrong field count must be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

from martwright.functions.columns import ColumnOrName, column

# A quote opens a field only if it is closed within this many lines, so an unmatched quote cannot consume the file.
MAX_FIELD_LINES = 10_000

# All repeated groups are possessive, so matching takes linear time and constant stack space for any input length.
_QUOTED_LINE = r'(?:[^"\n]+|"")*+'
_QUOTED = rf'(?:"{_QUOTED_LINE}(?:\n{_QUOTED_LINE}){{0,{MAX_FIELD_LINES}}}+")?+'
_FIELD = rf"{_QUOTED}(?:[^,\r\n]+|\r(?!\n))*+"
_RECORD = rf"(?!\A\uFEFF|\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_ENDS_WITH_OPEN_QUOTE = rf'(?:(?:"{_QUOTED_LINE}"|(?!"))[^,]*+,)*+"{_QUOTED_LINE}\z'


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, header first, dropping the byte-order mark, line endings and blank lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def csv_header(text: ColumnOrName) -> Column:
    """Return the lower-cased column names from the first record of a file."""
    return transform(csv_fields(regexp_extract(text, _RECORD, 0)), lower)


def csv_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    record = column(record)
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_QUOTED}[^,]*)"))
    return when(record.contains('"'), transform(raw_fields, _unquote_field)).otherwise(
        split(record, ",")
    )


def closes_field(line: ColumnOrName) -> Column:
    """Check whether the line closes a quoted field continued from the previous line."""
    return column(line).contains('"') & column(line).rlike(rf'\A{_QUOTED_LINE}"')


def leaves_field_open(line: ColumnOrName, starts_in_field: bool) -> Column:
    """Check whether the line opens a quoted field without closing it. An opening quote must start its field."""
    prefix_pattern = rf'{_QUOTED_LINE}"[^,]*+,' if starts_in_field else ""
    return column(line).rlike(rf"\A{prefix_pattern}{_ENDS_WITH_OPEN_QUOTE}")


def _unquote_field(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = substring(field, 2, length(field) - 2)
    return when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
