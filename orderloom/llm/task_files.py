"""Task-side I/O and commit protocol for custom-format files in a shared folder.

A task may run twice or fail midway, so each attempt uses unique file names and renames a file into place
only once it is complete. A manifest lists the committed files. A small commit marker, written last and only
once, points to the manifest. A job that fails before the commit can be rerun in the same folder.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from orderloom.errors import ConcurrentWriteError, InvalidInputError
from orderloom.sources.files import Folder

_PUBLISHED = "PUBLISHED"
_BUFFER_BYTES = 1 << 20


def part_name(file_index: int, suffix: str) -> str:
    """Return a unique part file name for this task attempt. Names sort by partition, then by ``file_index``.

    A random UUID is appended because Spark's attempt ids are not unique across applications.
    """
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``name`` if the block exits without error."""
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{name}.pending"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential or random-access reads of its raw bytes."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """The full path of a folder to write to. One that is published already is refused."""
    target = Folder(spark, folder)
    if target.exists(_PUBLISHED):
        raise ConcurrentWriteError(
            f"{target.path} is published already. Choose a new folder."
        )
    return target.path


def write_manifest(files: DataFrame, folder: str) -> None:
    """Publish a folder's files atomically. If two writers race, the later one fails without affecting readers."""
    target = Folder(files.sparkSession, folder)
    manifest_name = f"manifest-{uuid.uuid4().hex}"
    files.write.parquet(f"{target.path}/{manifest_name}")
    if not target.publish_text(_PUBLISHED, manifest_name):
        raise ConcurrentWriteError(f"Another writer published {target.path} first.")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest, which has one row per published file."""
    source = Folder(spark, folder)
    if not source.exists(_PUBLISHED):
        raise InvalidInputError(f"No job has finished writing {source.path}.")
    return spark.read.parquet(f"{source.path}/{source.read_text(_PUBLISHED)}")


def repartition_by_file(files: DataFrame, column: str) -> DataFrame:
    """Repartition a file listing to about one file per partition, since each row is tiny but expensive to process."""
    return files.repartitionByRange(max(files.count(), 1), column)
