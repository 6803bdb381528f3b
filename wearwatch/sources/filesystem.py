"""Lightweight metadata operations for HDFS, object stores and local file systems."""

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the scheme, in the form Spark uses to report file paths."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children."""
    fs, path = _get_fs_and_path(spark, directory)
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


class FileEntry(NamedTuple):
    """A file listed by `walk`: its root-relative ``path``, size, and accessors for modification time and content."""

    path: str
    length: int
    modified_millis: Callable[[], int]
    read: Callable[[], bytes]


def walk(spark: SparkSession, root: str) -> Iterator[FileEntry]:
    """Recursively yield every file, regardless of name, without loading a full directory listing into memory."""
    fs, root_path = _get_fs_and_path(spark, root)
    uri = fs.makeQualified(root_path).toUri()
    return (
        _walk_local(uri.getPath(), "")
        if uri.getScheme() == "file"
        else _walk_remote(fs, root_path, "")
    )


def _walk_remote(system, directory, prefix: str) -> Iterator[FileEntry]:
    """Walk an HDFS or object store directory using paginated listings."""
    entries = system.listStatusIterator(directory)
    while entries.hasNext():
        status = entries.next()
        path = status.getPath()
        relative_path = prefix + path.getName()
        if status.isDirectory():
            yield from _walk_remote(system, path, f"{relative_path}/")
        else:
            yield FileEntry(
                relative_path,
                status.getLen(),
                status.getModificationTime,
                partial(_read, system, path),
            )


def _walk_local(directory: str, prefix: str) -> Iterator[FileEntry]:
    """Walk a local directory without Hadoop, which lists eagerly, hides some file names and cannot open others."""
    with os.scandir(directory) as entries:
        for entry in entries:
            if entry.is_dir():
                yield from _walk_local(entry.path, f"{prefix}{entry.name}/")
            elif entry.is_file():
                yield _local_file_entry(entry, prefix)


def _local_file_entry(entry: os.DirEntry, prefix: str) -> FileEntry:
    status = entry.stat()
    return FileEntry(
        prefix + entry.name,
        status.st_size,
        lambda: status.st_mtime_ns // 10**6,
        Path(entry).read_bytes,
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    return _read(*_get_fs_and_path(spark, location)).decode()


def _read(system, path) -> bytes:
    stream = system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    publish(spark, temp_path.toString(), location)


def publish(spark: SparkSession, temp_location: str, location: str) -> None:
    """Rename a fully written file or directory to its final location, which must not already exist."""
    fs, path = _get_fs_and_path(spark, location)
    if fs.exists(path) or not fs.rename(
        _get_fs_and_path(spark, temp_location)[1], path
    ):
        raise FileExistsError(f"{location} was written by another job in the meantime")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a temporary directory at ``prefix`` plus a random suffix, and delete it on exit."""
    location = f"{prefix}-{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)
