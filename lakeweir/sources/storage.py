"""Access to small metadata files on any file system that Spark supports: local, HDFS or an object store."""

import re
import uuid

import pyarrow.fs
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve_arrow_file_system(location: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return a location's Arrow file system and path, which tasks use for raw I/O that Spark does not support."""
    if local_match := re.fullmatch(r"(?:file:(?://)?)?(/.*)", location, re.DOTALL):
        return pyarrow.fs.LocalFileSystem(), local_match[1]
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", location))


class Folder:
    """A folder addressed by a Hadoop path. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(root).toString()

    def _path(self, name: str):
        return self._path_class(f"{self.location}/{name}")

    def create(self, name: str = "") -> None:
        if not self.exists(name):
            self._files.mkdirs(self._path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the location is a single file rather than a folder."""
        return self._files.isFile(self._path(""))

    def glob(self, pattern: str) -> list[str]:
        return [self._name(match) for match in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching name in sort order. Hadoop sorts the matches, so only the last is fetched."""
        matches = self._matches(pattern)
        return self._name(matches[len(matches) - 1]) if matches else None

    def _matches(self, pattern: str):
        if any(character in self.location for character in "*?[]{}\\"):
            raise ValueError(
                f"{self.location} would be taken for a pattern; choose a plainer location"
            )
        return self._files.globStatus(self._path(pattern)) or []

    def _name(self, status) -> str:
        return status.getPath().toString().removeprefix(f"{self.location}/")

    def modified_millis(self, name: str) -> int:
        return self._files.getFileStatus(self._path(name)).getModificationTime()

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._files.create(self._path(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically, failing if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        if self.exists(name) or not self._files.rename(
            self._path(temp_name), self._path(name)
        ):
            raise FileExistsError(f"{self.location}/{name} was written by someone else")

    def move(self, source: str, target: str) -> None:
        """Rename a folder idempotently, resuming a rename that an object store left incomplete."""
        if not self.exists(source):
            return
        if self._files.isDirectory(self._path(target)):
            for status in self._files.listStatus(self._path(source)):
                self.move(
                    f"{source}/{status.getPath().getName()}",
                    f"{target}/{status.getPath().getName()}",
                )
            return
        self.create(target.rpartition("/")[0])
        try:
            self._files.rename(self._path(source), self._path(target))
        except Py4JJavaError:
            # A concurrent caller may have already completed the rename.
            if not self.exists(target):
                raise
        if not self.exists(target):
            raise OSError(f"{self.location}/{source} could not be moved to {target}")

    def remove(self, name: str) -> None:
        """Delete a path recursively. Use only for paths that the caller wrote during this run."""
        self._files.delete(self._path(name), True)
