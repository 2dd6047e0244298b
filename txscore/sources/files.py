"""Utilities for paths and small control files on any file system that Spark supports."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import quote

from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSystem
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, regexp_replace, split, xxhash64


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_reachable(spark: SparkSession, location: str | None) -> bool:
    """Check whether a location from input data exists. Empty, malformed or unsupported paths return False."""
    try:
        return bool(location) and exists(spark, location)
    except IllegalArgumentException:
        return False
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            != "UnsupportedFileSystemException"
        ):
            raise
        return False


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including its scheme."""
    return _resolve_path(spark, path)[1].toString()


def resolve_executor_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualify_path`` result to a PyArrow file system and path, since tasks cannot access Spark's."""
    scheme, _, remainder = location.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(remainder, '/:@')}"
    )


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components below the file system root."""
    return _resolve_path(spark, path)[1].depth()


def literal(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def require_path(spark: SparkSession, path: str, hint: str) -> str:
    """Return the path if it exists; otherwise raise FileNotFoundError with ``hint`` in the message."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist; {hint}")
    return path


def find_first_existing(spark: SparkSession, locations: Sequence[str]) -> str:
    for location in locations:
        if exists(spark, location):
            return location
    raise FileNotFoundError(f"none of these locations exists: {list(locations)}")


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in a folder, excluding those Spark treats as hidden. A missing folder returns []."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[index].getPath().getName() for index in range(len(statuses)))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_path(spark, folder)
    fs.mkdirs(hadoop_path)


def _open_text(spark: SparkSession, path: str):
    fs, hadoop_path = _resolve_path(spark, path)
    jvm = spark._jvm
    stream_reader = getattr(jvm, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    return closing(getattr(jvm, "java.io.BufferedReader")(stream_reader))


def read_json(spark: SparkSession, path: str) -> Any:
    with _open_text(spark, path) as reader:
        return json.loads("\n".join(iter(reader.readLine, None)))


def read_marker(spark: SparkSession, path: str) -> Any:
    """Read a JSON completion marker. Return None if it is missing or was truncated by an interrupted write."""
    try:
        return read_json(spark, path) if exists(spark, path) else None
    except json.JSONDecodeError:
        return None


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    text = json.dumps(content, indent=2, allow_nan=False)
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def write_json_atomic(spark: SparkSession, path: str, content: Any) -> None:
    """Create a JSON file atomically. Raise FileExistsError if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    rename(spark, temp_path, path)


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move a file or folder. The destination must not already exist."""
    fs, hadoop_path = _resolve_path(spark, destination)
    if fs.exists(hadoop_path):
        raise FileExistsError(f"{destination} already exists")
    if not fs.rename(_resolve_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not move {source} to {destination}")


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the paths, sizes and modification times of all data files under a path, without reading their contents."""
    if not exists(spark, path):
        return None
    return _format_fingerprint(
        *_list_files(spark, [path]).agg(*_count_and_digest()).first()
    )


def compute_fingerprints(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, str | None]:
    """Compute the ``fingerprint`` of each named entry of a folder in a single scan."""
    hashes = {
        name: _format_fingerprint()
        for name in names
        if exists(spark, f"{folder}/{name}")
    }
    if hashes:
        relative_path = regexp_replace("path", "^[^/]*(//[^/]*)?/", "")
        entry_col = split(relative_path, "/")[depth(spark, folder)]
        by_entry = _list_files(spark, [f"{folder}/{name}" for name in hashes]).groupBy(
            entry_col
        )
        hashes |= {
            name: _format_fingerprint(*stats)
            for name, *stats in by_entry.agg(*_count_and_digest()).collect()
        }
    return {name: hashes.get(name) for name in names}


def _list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(map(literal, paths)))
    )


def _count_and_digest() -> list[Column]:
    return [count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))]


def _format_fingerprint(n_files: int = 0, digest: int | None = None) -> str:
    return f"{n_files}:{digest}"


class ManagedFolder:
    """A uniquely named folder owned by this process, and therefore the only kind it may delete."""

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._file_system, self._target = _resolve_path(spark, self.path)

    def remove(self) -> None:
        self._file_system.delete(self._target, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._target)
