"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

# Marker file written to each directory this process creates. It only deletes directories with it.
_OWN_MARK = f"_MADE-BY-{uuid.uuid4().hex}"


class Location:
    """A file or directory on HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def matches(self) -> list[str]:
        """Expand this location as a glob pattern and return the matching paths."""
        statuses = self._system.globStatus(self._path)
        return [status.getPath().toString() for status in statuses or []]

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def make_folder(self) -> None:
        """Create a directory with an ownership marker, failing if it already exists."""
        if self.exists():
            raise FileExistsError(str(self))
        self._system.create(self._path.suffix(f"/{_OWN_MARK}"), False).close()

    def make_temporary(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self.make_folder()
        self._system.deleteOnExit(self._path)

    def move_to(self, target: "Location") -> None:
        """Move this directory to ``target``, failing if the target already exists."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def remove_if_own(self) -> None:
        """Delete this directory recursively, but only if this process created it."""
        if self._system.exists(self._path.suffix(f"/{_OWN_MARK}")):
            self._system.delete(self._path, True)


def write_new(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, deleting the directory if the write fails."""
    output_dir = Location(df.sparkSession, path)
    output_dir.make_folder()
    try:
        df.write.mode("append").parquet(path)
    except Exception:
        output_dir.remove_if_own()
        raise
