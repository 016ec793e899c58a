"""Small-file operations on any Hadoop-compatible file system (HDFS, object store, local)."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Files:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, location: str) -> bool:
        fs, path = self._resolve(location)
        return fs.exists(path)

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def matches(self, pattern: str) -> list[str]:
        """Return all paths that match a glob, in sorted order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sorted order that matches a glob, or None."""
        statuses = self._glob(pattern)
        return statuses[-1].getPath().toString() if statuses else None

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self._resolve(location)
        return fs.getContentSummary(path).getLength()

    def has_file(self, location: str) -> bool:
        """Check whether the location is a file, or a folder containing a file Spark would read."""
        return self._first_file(location) is not None

    def parquet_lacks(self, location: str, columns: Sequence[str]) -> bool:
        """Check whether the first Parquet file is missing any of the columns. Runs no Spark job."""
        if (path := self._first_file(location)) is None:
            return False
        parquet = self._jvm.org.apache.parquet.hadoop
        footer = parquet.ParquetFileReader.readFooter(self._settings, path)
        schema = footer.getFileMetaData().getSchema()
        return not all(map(schema.containsField, columns))

    def read_text(self, location: str) -> str:
        fs, path = self._resolve(location)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, location: str, text: str) -> None:
        """Create a text file atomically, without overwriting an existing file."""
        fs, path = self._resolve(location)
        temp_path = self._path(f"{location}.{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(location)

    def folder_until_exit(self, parent: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        location = f"{parent.rstrip('/')}/martwright-{uuid.uuid4().hex}"
        fs, path = self._resolve(location)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return location

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        location = f"{parent.rstrip('/')}/step-{uuid.uuid4().hex}"
        fs, path = self._resolve(location)
        fs.mkdirs(path)
        try:
            yield location
        finally:
            fs.delete(path, True)

    def _first_file(self, location: str):
        fs, path = self._resolve(location)
        listing = fs.listStatusIterator(path)
        while listing.hasNext():
            status = listing.next()
            if not re.match(r"\.|_[^=]*$", status.getPath().getName()):
                child = status.getPath()
                if file_path := (
                    child if status.isFile() else self._first_file(child.toString())
                ):
                    return file_path
        return None

    def _glob(self, pattern: str):
        fs, path = self._resolve(pattern)
        return fs.globStatus(path) or []

    def _resolve(self, location: str):
        path = self._path(location)
        return path.getFileSystem(self._settings), path
