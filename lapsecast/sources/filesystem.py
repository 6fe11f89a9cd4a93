"""Hadoop FileSystem helpers for small files and directory listings on local disk, HDFS or an object store."""

import json
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(spark: SparkSession, folder: str, relative: str) -> str:
    """Resolve a relative path, which may contain ``..``, against ``folder``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        f"{folder}/{relative}"
    ).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path, or None if ``path`` is on HDFS or an object store."""
    fs, hadoop_path = resolve_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob pattern, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small directory by streaming it through the driver. Existing files are never overwritten."""
    delete_source = overwrite = False
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *resolve_path(spark, source),
        *resolve_path(spark, target),
        delete_source,
        overwrite,
        spark._jsc.hadoopConfiguration(),
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file. Fails without overwriting if the file already exists."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Create a small JSON file. Non-serializable values, such as dates, are written as strings."""
    write_text(spark, path, json.dumps(value, indent=2, default=str))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = resolve_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()
