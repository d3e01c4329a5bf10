"""Versioned storage and partition layouts for warehouse tables."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from martwright.sources.filesystem import SUCCESS_MARKER_CONF, Folder

BATCH_COLUMN = "load_batch"
PARTITION_COLUMN = "table_part"

# Batch ID of the rows written by a table's most recent overwrite.
BASE_BATCH = "0"

DEFINITION_FILE = "_table.json"


class PartitionLayout(NamedTuple):
    """A layout partitioned by the SQL expression `partition`, with each file sorted by the expression `order`."""

    partition: str
    order: str

    @classmethod
    def bucketed(cls, key: str, num_buckets: int) -> PartitionLayout:
        """Return a layout that hash-partitions rows into `num_buckets` buckets by the SQL expression `key`."""
        return cls(f"pmod(xxhash64({key}), {num_buckets})", key)

    def partitions_of(self, df: DataFrame) -> list[Any]:
        """Return the distinct partition values in `df`."""
        return [
            value for (value,) in df.selectExpr(self.partition).distinct().collect()
        ]


@dataclass(frozen=True)
class TableDefinition:
    """Metadata stored with a version's data files. A `partial` version overwrites only the partitions it contains."""

    schema: StructType | None = None
    layout: PartitionLayout | None = None
    description: str | None = None
    partial: bool = False

    @classmethod
    def of(cls, version: Folder) -> TableDefinition:
        """Load a version's definition, or return an empty one if it has none."""
        if not (version / DEFINITION_FILE).exists():
            return cls()
        fields = json.loads((version / DEFINITION_FILE).read_text())
        layout = fields["layout"] and PartitionLayout(*fields["layout"])
        return cls(
            **fields
            | {"schema": StructType.fromJson(fields["schema"]), "layout": layout}
        )

    def store(self, version: Folder) -> None:
        (version / DEFINITION_FILE).write_text(
            json.dumps(vars(self) | {"schema": self.schema.jsonValue()})
        )

    def write(self, df: DataFrame, folder: Folder) -> None:
        """Write `df` to a new folder using the table's partition layout."""
        writer = df.write
        if self.layout:
            writer = (
                df.withColumn(PARTITION_COLUMN, expr(self.layout.partition))
                .hint("rebalance", PARTITION_COLUMN)
                .sortWithinPartitions(PARTITION_COLUMN, expr(self.layout.order))
                .write.partitionBy(PARTITION_COLUMN)
            )
        writer.options(**SUCCESS_MARKER_CONF).parquet(folder.path)


class VersionStore:
    """The version folders of one table or export. A version is committed once it contains `marker`."""

    def __init__(self, folder: Folder, marker: str) -> None:
        self._folder = folder
        self._marker = marker
        self._numbers = sorted(
            int(name[1:]) for name in folder.children() if re.fullmatch(r"v\d+", name)
        )

    def current(self) -> Folder | None:
        return next(self._complete(), None)

    def unused(self) -> Folder:
        return self._numbered(max(self._numbers, default=0) + 1)

    def partition_folders(
        self, partitions: Collection[Any] | None = None
    ) -> dict[str, list[str]]:
        """Map version paths to their active partition folders, optionally filtered to `partitions`."""
        selected = None if partitions is None else {str(value) for value in partitions}
        folders, replaced = {}, set()
        for version in self._complete():
            matches = version.matching(f"{BATCH_COLUMN}=*/{PARTITION_COLUMN}=*")
            values = {folder.path: folder.path.rpartition("=")[2] for folder in matches}
            folders[version.path] = [
                path
                for path, value in values.items()
                if value not in replaced and (selected is None or value in selected)
            ]
            replaced.update(values.values())
            if not TableDefinition.of(version).partial:
                break
        return folders

    def superseded(self) -> list[str]:
        """Return the paths of versions before the current one that contain no active data, oldest first."""
        current = self.current()
        if current is None:
            return []
        paths = [self._numbered(number).path for number in self._numbers]
        active_folders = (
            self.partition_folders()
            if TableDefinition.of(current).partial
            else {current.path: []}
        )
        # Retain the latest full version even if all its partitions were overwritten, since it masks older versions.
        retained = {
            list(active_folders)[-1],
            *(path for path, folders in active_folders.items() if folders),
        }
        return [
            path for path in paths[: paths.index(current.path)] if path not in retained
        ]

    def _complete(self) -> Iterator[Folder]:
        newest_first = map(self._numbered, reversed(self._numbers))
        return (
            version for version in newest_first if (version / self._marker).exists()
        )

    def _numbered(self, number: int) -> Folder:
        return self._folder / f"v{number:06d}"
