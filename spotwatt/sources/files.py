"""Basic file operations on any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or folder path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self._text}/{name}")

    def address(self) -> str:
        """Return the fully qualified URI, using the default scheme and working directory."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def make_folder(self) -> None:
        """Create the folder and its parents, unless they exist."""
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self, prefix: str) -> Location:
        """Create a temporary subfolder that is deleted when the application exits."""
        folder = self._make_unique_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def working_folder(self, prefix: str) -> Iterator[Location]:
        """Yield a temporary subfolder that is deleted when the ``with`` block exits."""
        folder = self._make_unique_folder(prefix)
        try:
            yield folder
        finally:
            folder.remove()

    def remove(self) -> None:
        """Delete the path recursively. Use only on paths that the caller created in this run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. The file must not already exist."""
        temp_file = Location(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename this file or folder to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self} to {target}")

    def _make_unique_folder(self, prefix: str) -> Location:
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder.make_folder()
        return folder
