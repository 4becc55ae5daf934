"""Basic file operations on the Hadoop file systems that Spark is configured with."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from epipanel.errors import UnsafeWriteError


class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        root = self._path_type(str(path))
        self._system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}" if name else self.path

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._entry(""))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in the folder, or in ``subfolder`` if given."""
        path = self._entry(subfolder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def size(self, name: str) -> int:
        """Return the total size of an entry in bytes, including everything under it."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def first_data_file(self) -> str | None:
        """Search recursively for any file not hidden from Spark and return its path, or None."""
        listing = self._system.listFiles(self._entry(""), True)
        while listing.hasNext():
            path = listing.next().getPath().toString()
            if not re.search("/[_.]", path.removeprefix(self.path)):
                return path
        return None

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._entry(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._entry(new_name)
        if self._system.exists(target) or not self._system.rename(
            self._entry(name), target
        ):
            raise UnsafeWriteError(f"another writer has created {self.child(new_name)}")

    def _entry(self, name: str):
        return self._path_type(self.child(name))
