"""Landing zones for CSV files: a drop folder, or a table that stores each file's text.

Both return the same schema from `records`, so every loader works with either.
"""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode_outer,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from martwright.functions.columns import TimestampLike, as_timestamp
from martwright.functions.csv_text import (
    MAX_FIELD_LINES,
    closes_field,
    csv_header,
    csv_records,
    leaves_field_open,
)
from martwright.session import configure
from martwright.sources.schemas import SOURCES, Source
from martwright.sources.scratch import Stager, staged
from martwright.sources.tables import TableFolder, file_stream_options

# An earlier modification time indicates an unset system clock, so the file is not trusted.
EARLIEST_MODIFICATION = datetime(2000, 1, 1)

RECORDS_PER_CHUNK = 2_000


class Landing(ABC):
    """Reader for landed files that match a file pattern in `sources` and were modified after `modified_after`.

    A source's `start_date` overrides `modified_after`. Each file is assigned to the first matching source.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sources: Sequence[Source] = SOURCES,
        modified_after: TimestampLike = EARLIEST_MODIFICATION,
    ) -> None:
        self.spark = configure(spark)
        self.path = str(path)
        self.sources = tuple(sources)
        self.modified_after = modified_after

    @abstractmethod
    def contents(self) -> DataFrame:
        """Read the file contents in the format that `records` expects."""

    @abstractmethod
    def arriving_contents(self, files_per_batch: int | None = None) -> DataFrame:
        """Read `contents` as a stream. A file is never split across micro-batches."""

    @abstractmethod
    def records(self, contents: DataFrame, stage: Stager = staged) -> DataFrame:
        """Return the `source`, `file_path`, lowercase `header` names and raw text (`record`) of each record.

        Placeholder rows with a null `record` may be added so that header-only files still appear.
        `stage` materializes any small intermediate tables.
        """

    @abstractmethod
    def headers(self) -> DataFrame:
        """Return the `source`, `file_path` and lowercase `header` names of each file."""

    def fingerprint(self) -> str:
        """Return a short, stable hash of the path, source names, file patterns and `modified_after`."""
        criteria = (
            self.path,
            [(src.name, src.file_pattern) for src in self.sources],
            str(self.modified_after),
        )
        return hashlib.sha256(repr(criteria).encode()).hexdigest()[:12]

    def _chosen(self, files: DataFrame) -> DataFrame:
        file_name = substring_index("file_path", "/", -1)

        def matches_source(source: Source) -> Column:
            is_recent = col("modified_at") > as_timestamp(
                source.start_date or self.modified_after
            ).cast("timestamp_ntz")
            return file_name.rlike(rf"\A(?:{source.file_pattern})\z") & is_recent

        source_name = coalesce(
            *(when(matches_source(src), src.name) for src in self.sources)
        )
        return files.withColumn("source", source_name).dropna(subset=["source"])


class FileTable(Landing):
    """A landing zone backed by the `landing_files` table in `path`: each file's path, modification time and text."""

    TABLE = "landing_files"

    def contents(self) -> DataFrame:
        return self._chosen(TableFolder(self.spark, self.path).read(self.TABLE))

    def arriving_contents(self, files_per_batch: int | None = None) -> DataFrame:
        return self._chosen(
            TableFolder(self.spark, self.path).stream(self.TABLE, files_per_batch)
        )

    def headers(self) -> DataFrame:
        return self.contents().select(
            "source", "file_path", csv_header("content").alias("header")
        )

    def records(self, contents: DataFrame, stage: Stager = staged) -> DataFrame:
        # A single task splits each file into records, so rebalance to distribute a backfill across the cluster.
        numbered_records = posexplode_outer(csv_records("content")).alias(
            "number", "record"
        )
        return (
            contents.withColumn("header", csv_header("content"))
            .select("source", "file_path", "header", numbered_records)
            .withColumn("chunk", floor(col("number") / RECORDS_PER_CHUNK))
            .hint("rebalance", "file_path", "chunk")
            .select(
                "source",
                "file_path",
                "header",
                when(col("number") > 0, col("record")).alias("record"),
            )
        )


class DropFolder(Landing):
    """A landing zone that reads UTF-8 files recursively from `path`.

    Files are read line by line using Spark's input splits, so large files are processed in parallel.
    The header must occupy exactly the first line.
    """

    _TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

    def contents(self) -> DataFrame:
        return self._lines(
            self.spark.read.options(**self._TEXT_OPTIONS).text(self.path)
        )

    def arriving_contents(self, files_per_batch: int | None = None) -> DataFrame:
        reader = self.spark.readStream.options(
            **self._TEXT_OPTIONS, **file_stream_options(files_per_batch)
        )
        return self._lines(reader.text(self.path))

    def headers(self) -> DataFrame:
        first_splits = (
            self.contents()
            .filter("split = 0")
            .withColumn("line_number", monotonically_increasing_id())
        )
        return first_splits.groupBy("source", "file_path").agg(
            _parse_header(min_by("line", "line_number"))
        )

    def records(self, contents: DataFrame, stage: Stager = staged) -> DataFrame:
        lines = _with_line_numbers(contents, stage)
        fragments = _find_multiline_fragments(lines, stage)
        join_keys = ["file_path", "number"]
        file_columns = ["source", "file_path", "header"]
        multiline_records = (
            lines.join(fragments, join_keys)
            .groupBy(*file_columns, "record_start")
            .agg(
                array_join(
                    sort_array(collect_list(struct("number", "line")))["line"], "\n"
                ).alias("line")
            )
        )
        record = nullif(regexp_replace("line", r"\r\z", ""), lit("")).alias("record")
        single_line_records = lines.join(fragments, join_keys, "anti")
        return single_line_records.select(*file_columns, record).union(
            multiline_records.select(*file_columns, record)
        )

    def _lines(self, df: DataFrame) -> DataFrame:
        return self._chosen(
            df.select(
                "_metadata.file_path",
                col("_metadata.file_modification_time")
                .cast("timestamp_ntz")
                .alias("modified_at"),
                col("_metadata.file_block_start").alias("split"),
                col("value").alias("line"),
            )
        )


def _with_line_numbers(contents: DataFrame, stage: Stager) -> DataFrame:
    """Add each line's `number` within its file and the file's `header`, and set `line` to null on header rows."""
    lines = contents.withColumn("line_id", monotonically_increasing_id())
    file_window = Window.partitionBy("file_path").orderBy("split")
    splits = stage(
        lines.groupBy("file_path", "split")
        .agg(
            count("*").alias("lines"),
            F.min("line_id").alias("first_id"),
            min_by("line", "line_id").alias("first_line"),
        )
        .select(
            "file_path",
            "split",
            _parse_header(first("first_line").over(file_window)),
            (F.sum("lines").over(file_window) - col("lines") - col("first_id")).alias(
                "id_to_number"
            ),
        )
    )
    line_number = col("line_id") + col("id_to_number")
    line_columns = {"number": line_number, "line": when(line_number > 0, col("line"))}
    return lines.join(splits, ["file_path", "split"]).withColumns(line_columns)


def _find_multiline_fragments(lines: DataFrame, stage: Stager) -> DataFrame:
    """Return the `file_path`, `number` and `record_start` line number for each line of a multiline record.

    Only boundary lines, those with an unpaired quote, can open or close a quoted field. Each is evaluated for both
    start states: inside and outside a field. If the end states agree, the state after that line is known.
    Otherwise the line either preserves or toggles the previous state.
    """
    line_number = col("number")
    previous_number = col("previous")
    boundaries = stage(
        lines.filter(closes_field("line")).select(
            "file_path",
            "split",
            "number",
            leaves_field_open("line", starts_in_field=False).alias("opens"),
            leaves_field_open("line", starts_in_field=True).alias("reopens"),
        )
    )
    if boundaries.filter("opens").isEmpty():
        return boundaries.select(
            "file_path", "number", line_number.alias("record_start")
        ).limit(0)

    boundaries = stage(
        _with_preceding_aggregate(boundaries, "previous", F.max, line_number)
    )
    from_outside = col("opens").cast("int")
    within_line_limit = line_number - previous_number <= MAX_FIELD_LINES
    from_inside = when(within_line_limit, col("reopens").cast("int")).otherwise(
        from_outside
    )
    boundaries = stage(
        _with_preceding_aggregate(
            boundaries, "swaps", F.sum, (from_outside > from_inside).cast("int")
        )
    )
    # The line number makes `max` pick the latest known state. The low bit is that state minus prior toggles, mod 2.
    known_state = when(
        from_outside == from_inside, 2 * line_number + (from_outside + col("swaps")) % 2
    )
    boundaries = stage(
        _with_preceding_aggregate(boundaries, "known", F.max, known_state)
    )
    is_continuation = within_line_limit & ((col("known") + col("swaps")) % 2 == 1)
    boundaries = _with_preceding_aggregate(
        boundaries, "record_start", F.max, when(~is_continuation, line_number)
    )
    range_start = when(
        previous_number == col("record_start"), previous_number
    ).otherwise(previous_number + 1)
    fragment_numbers = explode(sequence(range_start, line_number)).alias("number")
    return stage(
        boundaries.filter(is_continuation).select(
            "file_path", fragment_numbers, "record_start"
        )
    )


def _with_preceding_aggregate(
    df: DataFrame, name: str, aggregate: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Add the sum or maximum of `value` over a file's preceding rows (0 if none), avoiding a whole-file window."""
    split_keys = ["file_path", "split"]
    preceding_frame = (Window.unboundedPreceding, -1)
    preceding_splits = (
        Window.partitionBy("file_path").orderBy("split").rowsBetween(*preceding_frame)
    )
    # Seed each split with the aggregate of all preceding splits. The seed row's `number` is null, so it sorts first.
    seed_rows = df.groupBy(*split_keys).agg(
        aggregate(aggregate(value)).over(preceding_splits).alias(name)
    )
    split_window = (
        Window.partitionBy(*split_keys).orderBy("number").rowsBetween(*preceding_frame)
    )
    return (
        df.withColumn(name, value)
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(name, zeroifnull(aggregate(col(name)).over(split_window)))
        .dropna(subset=["number"])
    )


def _parse_header(line: Column) -> Column:
    return csv_header(concat(line, lit("\n"))).alias("header")
