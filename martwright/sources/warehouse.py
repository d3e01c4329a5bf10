"""Named tables, views and CSV exports, published atomically so that readers never see a partial write.

Every rebuild writes a new version directory, and readers use the latest version that has a
`_SUCCESS` marker:

    <root>/dim_sellers/v000002/load_batch=0/part-*.parquet
    <root>/fact_orders/v000002/load_batch=0/table_part=201711/part-*.parquet
    <root>/exports/monthly_sales/v000002/part-*.csv

An interrupted job therefore leaves the previous version intact, and in-flight queries against it
can finish. Data from earlier runs is never deleted; `Warehouse.superseded` lists the versions that a
retention job may expire.
"""

from __future__ import annotations

import dataclasses
import hashlib
import re
import uuid
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.functions.columns import quote_identifier
from martwright.session import configure, run_concurrently
from martwright.sources.csv_files import read_written_csv, write_csv
from martwright.sources.filesystem import Folder, ManagedFolder
from martwright.sources.scratch import create_scratch_folder
from martwright.sources.tables import TableFolder
from martwright.sources.versions import (
    BASE_BATCH,
    BATCH_COLUMN,
    PARTITION_COLUMN,
    TableDefinition,
    PartitionLayout,
    VersionStore,
)

# Number of superseded versions that a stream retains for in-flight queries.
RETAINED_OLD_VERSIONS = 3

DESCRIPTION_FILE = "description.txt"


class Warehouse:
    """Versioned tables stored under `root`. Supports one writer per table at a time.

    Tables not stored in the warehouse are looked up in the read-only `raw_folder`.
    If `database` is set, tables and views are also registered in that catalog database for SQL users;
    otherwise, views are scoped to the Spark session.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_folder: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.root = Folder(spark, root)
        self._raw = TableFolder(spark, raw_folder) if raw_folder else None
        self._database = database and _validate_identifier(database)
        self._own_versions: dict[str, ManagedFolder] = {}
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._database}")

    @classmethod
    def scratch(cls, spark: SparkSession, raw_folder: str | None = None) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the Spark application ends."""
        return cls(spark, create_scratch_folder(spark).path, raw_folder)

    def exists(self, name: str) -> bool:
        """Return whether a fully written table with this name exists."""
        return self._location(name) is not None

    def materialization(self, name: str) -> str | None:
        """Return `table` or `view`, or None if nothing has been published under this name."""
        if self.exists(name):
            return "table"
        return "view" if self._in_catalog(name) else None

    def description(self, name: str) -> str | None:
        """Return the description of a table or view. Column descriptions are stored in the schema."""
        if self.exists(name):
            return self._definition(name).description
        version = self._view_versions(name).current()
        return version and (version / DESCRIPTION_FILE).read_text()

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        partitions: Collection[Any] | None = None,
    ) -> DataFrame:
        """Read the current contents of a table or view.

        `schema` overrides a table's stored schema. `partitions` prunes the scan to the given partitions.
        """
        location = self._location(name)
        if location is None:
            if not self._in_catalog(name):
                raise LookupError(f"{name} has not been published in {self.root.path}")
            return self.spark.table(self.sql_name(name))
        definition = self._definition(name)
        if partitions is not None and not definition.layout:
            raise ValueError(f"{name} has no partitions")
        is_whole_folder = partitions is None and not definition.partial
        paths = (
            [location.path]
            if is_whole_folder
            else self._partition_paths(name, partitions)
        )
        return self._read_paths(paths, schema or definition.schema)

    def partitions_of(self, name: str, df: DataFrame) -> list[Any]:
        """Return the table partitions that may contain the keys in `df`."""
        return self._definition(name).layout.partitions_of(df)

    def replace(
        self,
        name: str,
        df: DataFrame,
        layout: PartitionLayout | None = None,
        description: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with `df` and return the stored table."""
        self._write_version(name, df, TableDefinition(df.schema, layout, description))
        return self.read(name)

    def replace_partitions(self, name: str, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df`, leaving the others unchanged."""
        self._write_version(
            name, df, dataclasses.replace(self._definition(name), partial=True)
        )

    def compact(self, name: str) -> None:
        """Compact a table's appended batches into a single batch without changing its rows."""
        self._write_version(
            name,
            self.read(name),
            dataclasses.replace(self._definition(name), partial=False),
        )

    def append(self, name: str, df: DataFrame, batch: str) -> bool:
        """Append `df` to a table under the label `batch`, creating the table if needed.

        The append is atomic and idempotent. If the batch already exists, for example after a restart,
        skip the write and return False.
        """
        self.create(name, df.schema)
        if self.has_batch(name, batch):
            return False
        definition = self._definition(name)
        if definition.partial:
            raise ValueError(
                f"{name} has replaced partitions, and must be compacted before rows are appended"
            )
        staging_dir = self.root / name / f"pending-{uuid.uuid4().hex}"
        definition.write(df, staging_dir)
        staging_dir.move_to(self._batch_folder(name, batch))
        self._keep_exposed(name)
        return True

    def append_all(self, tables: Mapping[str, DataFrame], batch: str) -> None:
        """Run `append` on several tables concurrently."""
        run_concurrently(
            self.spark, lambda name: self.append(name, tables[name], batch), tables
        )

    def create(
        self, name: str, schema: StructType | str, layout: PartitionLayout | None = None
    ) -> None:
        """Create a table if it is not already stored: a copy of the raw table if one exists, otherwise empty."""
        if self._table_versions(name).current() is None:
            has_raw = self._raw and self._raw.exists(name)
            self.replace(
                name,
                self._read_paths(
                    [self._raw.location(name).path] if has_raw else [], schema
                ),
                layout,
            )

    def has_batch(self, name: str, batch: str) -> bool:
        """Return whether this batch has been appended since the table was last replaced or compacted."""
        return self._batch_folder(name, batch).exists()

    def read_batch(self, name: str, batch: str) -> DataFrame:
        """Read the rows stored under the label `batch`."""
        return self._read_paths(
            [self._batch_folder(name, batch).path], self._definition(name).schema
        )

    def read_other_batches(
        self, name: str, batch: str, partitions: Collection[Any]
    ) -> DataFrame:
        """Read the given partitions, excluding rows stored under the label `batch`."""
        paths = [
            path
            for path in self._partition_paths(name, partitions)
            if f"/{_batch_partition_name(batch)}/" not in path
        ]
        return self._read_paths(paths, self._definition(name).schema)

    def appended_batches(self, name: str) -> int:
        """Count the batches appended since the table was last replaced or compacted."""
        return (
            len(self._table_versions(name).current().matching(f"{BATCH_COLUMN}=*")) - 1
        )

    def superseded(self, name: str) -> list[str]:
        """List the paths of the superseded versions of a table or export."""
        return (
            self._table_versions(name).superseded()
            + self._export_versions(name).superseded()
        )

    def release_superseded(self, name: str) -> None:
        """Delete superseded table versions written by this instance, keeping the latest `RETAINED_OLD_VERSIONS`."""
        for path in self._table_versions(name).superseded()[:-RETAINED_OLD_VERSIONS]:
            if path in self._own_versions:
                self._own_versions.pop(path).remove()

    def sql_name(self, name: str) -> str:
        """Return the SQL identifier of a view or exposed table. Temporary views get a per-warehouse prefix."""
        if self._database:
            return f"{self._database}.{_validate_identifier(name)}"
        return f"warehouse_{hashlib.sha256(self.root.path.encode()).hexdigest()[:12]}_{_validate_identifier(name)}"

    def publish_view(
        self,
        name: str,
        query: str,
        description: str | None = None,
        columns: Mapping[str, str | None] | None = None,
    ) -> None:
        """Publish a SQL query as a view. Spark stores the query text, so the view always reflects its sources.

        `columns` maps every column of the view, in order, to a description or None.
        """
        view_type = "VIEW" if self._database else "TEMPORARY VIEW"
        columns_sql = ", ".join(
            quote_identifier(column) + _comment_clause(comment)
            for column, comment in (columns or {}).items()
        )
        view_spec = f"{self.sql_name(name)} {f'({columns_sql})' if columns_sql else ''}{_comment_clause(description)}"
        self.spark.sql(f"CREATE OR REPLACE {view_type} {view_spec} AS {query}")
        # Spark does not retain comments on temporary views, so the warehouse persists descriptions itself.
        if (
            description
            and not self.exists(name)
            and description != self.description(name)
        ):
            (self._view_versions(name).unused() / DESCRIPTION_FILE).write_text(
                description
            )

    def expose(self, name: str) -> str:
        """Register a table as a SQL view that tracks later appends and rebuilds, and return its SQL name."""
        location = self._location(name)
        if location is None:
            raise LookupError(f"{name} has not been published in {self.root.path}")
        definition = self._definition(name)
        fields = definition.schema or ()
        paths = self._partition_paths(name) if definition.layout else [location.path]
        if definition.partial:
            location = (
                self.root
                / name
                / f"{{{','.join('/'.join(path.split('/')[-3:]) for path in paths)}}}"
            )
        if paths:
            columns_sql = (
                ", ".join(quote_identifier(field.name) for field in fields) or "*"
            )
            query = f"SELECT {columns_sql} FROM parquet.{quote_identifier(location.absolute())}"
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quote_identifier(field.name)}"
                for field in fields
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        column_comments = {
            field.name: field.metadata.get("comment") for field in fields
        }
        self.publish_view(name, query, definition.description, column_comments)
        return self.sql_name(name)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a CSV export with `df`, including a header row, and return the data read back from it."""
        version = self._export_versions(name).unused()
        write_csv(df, version.path)
        return read_written_csv(self.spark, version.path, df.schema)

    def export_all(self, exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Run `export_csv` for several exports concurrently."""
        return dict(
            zip(
                exports,
                run_concurrently(
                    self.spark, lambda item: self.export_csv(*item), exports.items()
                ),
            )
        )

    def export_path(self, name: str) -> str:
        """Return the path of an export's current version."""
        version = self._export_versions(name).current()
        if version is None:
            raise LookupError(f"{name} has not been exported to {self.root.path}")
        return version.path

    def checkpoint_path(self, job: str) -> str:
        """Return a streaming job's checkpoint location, stored alongside the tables that it writes."""
        return (self.root / "checkpoints" / _validate_identifier(job)).path

    def _write_version(
        self, name: str, df: DataFrame, definition: TableDefinition
    ) -> None:
        version = self._table_versions(name).unused().create()
        self._own_versions[version.path] = version
        definition.store(version)
        definition.write(df, version / _batch_partition_name(BASE_BATCH))
        self._keep_exposed(name)

    def _keep_exposed(self, name: str) -> None:
        if self._database or self._in_catalog(name):
            self.expose(name)

    def _table_versions(self, name: str) -> VersionStore:
        return VersionStore(
            self.root / _validate_identifier(name),
            f"{_batch_partition_name(BASE_BATCH)}/_SUCCESS",
        )

    def _view_versions(self, name: str) -> VersionStore:
        return VersionStore(
            self.root / "views" / _validate_identifier(name), DESCRIPTION_FILE
        )

    def _export_versions(self, name: str) -> VersionStore:
        return VersionStore(
            self.root / "exports" / _validate_identifier(name), "_SUCCESS"
        )

    def _batch_folder(self, name: str, batch: str) -> Folder:
        return self._table_versions(name).current() / _batch_partition_name(batch)

    def _partition_paths(
        self, name: str, partitions: Collection[Any] | None = None
    ) -> list[str]:
        return [
            path
            for paths in self._table_versions(name)
            .partition_folders(partitions)
            .values()
            for path in paths
        ]

    def _location(self, name: str) -> Folder | None:
        version = self._table_versions(name).current()
        if version is None and self._raw and self._raw.exists(name):
            return self._raw.location(name)
        return version

    def _definition(self, name: str) -> TableDefinition:
        version = self._table_versions(name).current()
        return TableDefinition.of(version) if version else TableDefinition()

    def _in_catalog(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))

    def _read_paths(
        self, paths: Collection[str], schema: StructType | str | None
    ) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(*paths).drop(BATCH_COLUMN, PARTITION_COLUMN)


def _batch_partition_name(batch: str) -> str:
    return f"{BATCH_COLUMN}={_validate_identifier(batch)}"


def _validate_identifier(name: str) -> str:
    """Validate that `name` is safe to use in both paths and SQL statements, and return it."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits and underscores, and not start with an underscore"
        )
    return name


def _comment_clause(text: str | None) -> str:
    return (
        ""
        if text is None
        else " COMMENT '{}'".format(re.sub(r"['\\]", r"\\\g<0>", text))
    )
