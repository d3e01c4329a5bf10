"""File system operations that the DataFrame API lacks, for any Hadoop-compatible store."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession

# Write options that force a `_SUCCESS` marker on completion, even if the cluster disables it.
SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Folder:
    """A path on the file system that Spark reads and writes: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, f"{self.path}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, which resolves to the same location in any process."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def matching(self, glob: str) -> list[Folder]:
        """Return the paths that match `glob`, evaluated relative to this folder."""
        file_system, pattern = (self / glob)._resolve()
        return [
            Folder(self._spark, status.getPath().toString())
            for status in file_system.globStatus(pattern) or ()
        ]

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, text: str) -> None:
        """Write a small text file to this path, which must not exist yet."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(text.encode())

    def move_to(self, target: Folder) -> None:
        """Rename the folder. The target must not exist yet."""
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        if target.exists() or not file_system.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def create(self, temporary: bool = False) -> ManagedFolder:
        """Create the folder, which must not exist yet. If `temporary`, delete it when the Spark application exits."""
        file_system, path = self._resolve()
        if file_system.exists(path) or not file_system.mkdirs(path):
            raise OSError(f"could not create {self.path} as a new folder")
        if temporary:
            file_system.deleteOnExit(path)
        return ManagedFolder(self._spark, self.path)

    def _resolve(self):
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


class ManagedFolder(Folder):
    """A folder created by the current run. The library never deletes any other folder."""

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)
