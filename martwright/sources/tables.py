"""Read input tables by name from a folder of Parquet data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.session import configure
from martwright.sources.filesystem import Folder
from martwright.sources.schemas import TABLE_SCHEMAS

TableReader = Callable[[str], DataFrame]


class TableFolder:
    """A folder that stores each table as a file or subfolder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = configure(spark)
        self._folder = Folder(spark, path)

    def location(self, name: str) -> Folder:
        """Return the table's location, whether or not it exists."""
        return self._folder / f"{name}.parquet"

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""
        return self.location(name).exists()

    def read(self, name: str) -> DataFrame:
        """Read the table with its declared schema, if any, to avoid a schema inference job."""
        if name not in TABLE_SCHEMAS:
            return self.read_as_stored(name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self.location(name).path
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with the schema stored in its files, for profiling and schema checks."""
        return self.spark.read.parquet(self.location(name).path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that processes each file once, including files added later."""
        if not self.exists(name):
            raise FileNotFoundError(self.location(name).path)
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name]).options(
            **file_stream_options(files_per_batch)
        )
        # The file stream source rejects a single-file path, but accepts a glob that matches only that path.
        return reader.parquet((self._folder / f"{{{name}.parquet}}").path)


def file_stream_options(files_per_batch: int | None) -> dict[str, str]:
    """Return file stream options that include old files. By default Spark skips files a week older than the latest."""
    options = {"maxFileAge": "36500d"}
    if files_per_batch is not None:
        options["maxFilesPerTrigger"] = str(files_per_batch)
    return options
