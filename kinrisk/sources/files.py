"""File listing and marker file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileInfo(NamedTuple):
    """A file or folder with its size in bytes and its modification time in milliseconds."""

    path: str
    size: int
    modified: int


class TemporaryFolder:
    """A temporary folder under ``parent``, deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/kinrisk-{generate_unique_name()}"
        self._system, self._target = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._target)
        self._system.deleteOnExit(self._target)

    def remove(self) -> None:
        """Delete the folder recursively. This is idempotent."""
        self._system.delete(self._target, True)
        self._system.cancelDeleteOnExit(self._target)


def digest(value: Any) -> str:
    """Return a short, deterministic hash of a JSON-serializable value."""
    return hashlib.sha256(json.dumps(value, sort_keys=True).encode()).hexdigest()[:16]


def generate_unique_name() -> str:
    """Generate a random file or folder name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI that includes its file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_info(spark: SparkSession, path: str) -> FileInfo | None:
    """Return metadata for the file or folder at ``path``, or ``None`` if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        _to_file_info(fs.getFileStatus(hadoop_path)) if fs.exists(hadoop_path) else None
    )


def list_leaf_files(spark: SparkSession, path: str) -> list[FileInfo]:
    """Recursively list the files at or under ``path``, sorted by path. ``path`` must exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def walk(root: JavaObject) -> Iterator[FileInfo]:
        for status in fs.listStatus(root):
            yield from (
                walk(status.getPath())
                if status.isDirectory()
                else [_to_file_info(status)]
            )

    return sorted(walk(hadoop_path))


def signature(spark: SparkSession, path: str) -> str | None:
    """Hash the path, size and mtime of all files at or under ``path``; ``None`` if it is missing."""
    return digest(list_leaf_files(spark, path)) if exists(spark, path) else None


def read_json(spark: SparkSession, path: str) -> Any:
    """Read the value that :func:`publish_json` wrote to ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{generate_unique_name()}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1, sort_keys=True).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was published by another run")


def publish_or_verify_json(spark: SparkSession, path: str, value: Any) -> None:
    """Publish ``value`` if ``path`` does not exist, otherwise raise if the stored value differs."""
    if not exists(spark, path):
        publish_json(spark, path, value)
    elif (stored_value := read_json(spark, path)) != value:
        raise ValueError(
            f"{path.rpartition('/')[0]} was built with {stored_value}, not {value}"
        )


def _to_file_info(status: JavaObject) -> FileInfo:
    return FileInfo(
        status.getPath().toString(), status.getLen(), status.getModificationTime()
    )


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
