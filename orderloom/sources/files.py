"""Lightweight metadata operations on any file system Spark supports. Not used to read or write table data."""

from __future__ import annotations

import os
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CREATE_IF_ABSENT = "fs.option.create.conditional.overwrite"


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._system.makeQualified(location)
        self.path: str = self._location.toString()
        self.is_local = self.path.startswith("file:")

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def exists(self, name: str | None = None) -> bool:
        """Return whether this path exists or, if ``name`` is given, whether that child entry exists."""
        return self._system.exists(self._child(name) if name else self._location)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._location)

    def names(self, suffix: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries that end in ``suffix``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(
            name
            for name in names
            if name.endswith(suffix) and not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small text file. Return False if the name is already taken.

        The commit is a single operation that never overwrites: a conditional write on object stores that
        support it, a hard link on local disk, or a rename elsewhere (relying on HDFS rename semantics).
        """
        target_path = self._child(name)
        if self._system.hasPathCapability(target_path, _CREATE_IF_ABSENT):
            try:
                _write_text(
                    self._system.createFile(target_path)
                    .must(_CREATE_IF_ABSENT, "true")
                    .build(),
                    text,
                )
            except Py4JJavaError:
                if not self.exists(name):
                    raise
            return self.read_text(name) == text
        temp_path = self._child(f"_{uuid.uuid4().hex}.pending")
        _write_text(self._system.create(temp_path, False), text)
        try:
            if not self.is_local:
                return not self.exists(name) and self._system.rename(
                    temp_path, target_path
                )
            os.link(temp_path.toUri().getPath(), target_path.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def set_modified(self, name: str, epoch_millis: int) -> None:
        """Set a file's modification time."""
        self._system.setTimes(self._child(name), epoch_millis, -1)


def _write_text(stream, text: str) -> None:
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


class WorkFolder(Folder):
    """A randomly named temporary directory, created on construction. The library deletes no other directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately instead of at application exit."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
