"""Folder operations on any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

DONE_MARKER = "_DONE"

# Maps Hadoop URI schemes to their PyArrow equivalents where the names differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Folder:
    """A directory on HDFS, an object store or a local disk. It may not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified path on the file system that Spark resolves it to."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def arrow_uri(self) -> str:
        """Return the URI for ``open_store``. PyArrow would treat a path without a scheme as local to each node."""
        fs, path = self._resolve()
        uri = fs.makeQualified(path).toUri()
        scheme = _ARROW_SCHEMES.get(uri.getScheme(), uri.getScheme())
        return f"{scheme}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def holds(self, other: Folder) -> bool:
        """Return whether ``other`` is this folder or a descendant, comparing fully qualified paths."""
        return f"{other.qualified()}/".startswith(f"{self.qualified().rstrip('/')}/")

    def size(self) -> int:
        """Return the total size in bytes of all files in the folder, recursively."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def sizes(self) -> dict[str, int]:
        """Return each entry's size in bytes by name, or an empty dict if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return {}
        return {
            status.getPath().getName(): status.getLen()
            for status in fs.listStatus(path)
        }

    def mark_done(self) -> None:
        """Write a marker file to record that all writes to this folder are complete."""
        self.write_file(DONE_MARKER, b"")

    def is_done(self) -> bool:
        return (self / DONE_MARKER).exists()

    def done_names(self) -> list[str]:
        """Return the sorted names of the subfolders that have a completion marker."""
        fs, pattern = (self / "*" / DONE_MARKER)._resolve()
        return sorted(
            status.getPath().getParent().getName()
            for status in fs.globStatus(pattern) or []
        )

    def claim(self, name: str) -> bool:
        """Claim the folder for ``name`` if it is unclaimed, and return whether ``name`` is its sole owner."""
        if not self.done_names():
            (self / name).mark_done()
        return self.done_names() == [name]

    def create(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def write_file(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its path."""
        fs, path = (self / name)._resolve()
        with closing(fs.create(path)) as stream:
            stream.write(content)
        return (self / name).path

    def new_scratch(self, prefix: str = "scratch") -> Folder:
        """Create a uniquely named temporary subfolder that is deleted when the application exits."""
        temp_folder = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, path = temp_folder._resolve()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return temp_folder

    @contextmanager
    def brief_scratch(self, prefix: str = "scratch") -> Iterator[Folder]:
        """Yield a temporary subfolder from ``new_scratch`` and delete it when the context exits."""
        temp_folder = self.new_scratch(prefix)
        try:
            yield temp_folder
        finally:
            fs, path = temp_folder._resolve()
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def move_to(self, target: Folder) -> None:
        fs, path = self._resolve()
        if not fs.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@lru_cache(maxsize=16)
def open_store(arrow_uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI, for use on executors, which have no SparkSession."""
    return FileSystem.from_uri(arrow_uri)
