"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    modified_ms: int


class PathStats(NamedTuple):
    """Size, file count and modification time of a path. A change means the path has been written to."""

    size: int
    file_count: int
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the folder's direct children, or return an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        FileEntry(status.getPath().getName(), status.getModificationTime())
        for status in fs.listStatus(hadoop_path)
    ]


def names(spark: SparkSession, folder: str) -> list[str]:
    """List entry names only. Fetching them from the JVM in bulk is much faster than ``list_folder`` on big folders."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
    )
    return [path.rpartition("/")[2] for path in joined_paths.splitlines()]


def get_path_stats(spark: SparkSession, path: str) -> PathStats:
    """Return the size in bytes, file count and modification time of a file or folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathStats(
        summary.getLength(),
        summary.getFileCount(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON document."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a plain or compressed text file, including its line ending."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf())
    codec = codec_factory.getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        head = bytes(
            (codec.createInputStream(stream) if codec else stream).readNBytes(1 << 16)
        )
    finally:
        stream.close()
    return b"".join(head.splitlines(keepends=True)[:1]).decode(errors="replace")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document to a new path."""
    write_bytes(spark, path, json.dumps(document, indent=2, default=str).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically write a small file to a new path, so that readers never see partial content."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent.rstrip('/')}/cohortlake-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path
