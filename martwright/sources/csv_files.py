"""Read and write CSV files with a common header using Spark's built-in CSV data source."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources.filesystem import SUCCESS_MARKER_CONF

# RFC 4180: quotes inside a quoted field are escaped by doubling, and surrounding whitespace is preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    pattern: str = "*.csv",
    schema: StructType | str | None = None,
    start_date: datetime | date | None = None,
) -> DataFrame:
    """Read the CSV files under `path` that match the glob `pattern` and were modified after `start_date` (UTC).

    Types are inferred unless `schema` is given. The read fails if a file's header does not match the
    schema; use `martwright.sources.landing` when headers vary between files.
    """
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        pathGlobFilter=pattern,
    )
    if start_date is not None:
        reader = reader.options(
            modifiedAfter=f"{start_date:%Y-%m-%dT%H:%M:%S}", timeZone="UTC"
        )
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` to the new directory `path`, one file with a header per task. Nulls become empty fields."""
    df.write.options(**CSV_OPTIONS, **SUCCESS_MARKER_CONF).csv(path)


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read back exactly the rows written by `write_csv`."""
    # A null marker that is never written lets Spark distinguish an empty field from the empty string "".
    return spark.read.options(**CSV_OPTIONS, multiLine=True, nullValue="\0").csv(
        path, schema
    )
