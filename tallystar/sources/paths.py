"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import copy
import os.path
import uuid
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallystar.errors import PublishError


def unique_name() -> str:
    """Generate a folder or file name that is unique across runs."""
    return uuid.uuid4().hex


def paths_to_glob(paths: Sequence[str]) -> str:
    """Combine paths on one file system into a glob pattern, for readers that take a single path."""
    if len(paths) == 1:
        return paths[0]
    prefix = os.path.commonprefix(paths)
    return f"{prefix}{{{','.join(path.removeprefix(prefix) for path in paths)}}}"


class StoragePath:
    """A path on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, child: str) -> StoragePath:
        return self._at(self._path_class(self._path, child))

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def modified(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def matches(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> StoragePath | None:
        statuses = self._glob(pattern)
        return self._at(statuses[-1].getPath()) if statuses else None

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file, which must not already exist."""
        temp_path = self._at(self._path.getParent()) / f"_pending-{unique_name()}"
        stream = self._files.create(temp_path._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path, failing rather than overwriting an existing target."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise PublishError(f"cannot create {target}; has another writer done so?")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def _glob(self, pattern: str) -> Sequence:
        return self._files.globStatus(self._path_class(self._path, pattern)) or []

    def _at(self, path) -> StoragePath:
        clone = copy.copy(self)
        clone._path = path
        return clone
