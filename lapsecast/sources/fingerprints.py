"""Fingerprints of settings, files and rows, used to detect stale outputs."""

import hashlib
import json
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, xxhash64

from lapsecast.functions import ColumnOrName, as_column
from lapsecast.sources import filesystem
from lapsecast.sources.outputs import (
    find_current_version,
    new_version,
    read_files,
    write_files,
)


def settings_fingerprint(settings: Any) -> str:
    """Fingerprint plain Python values, such as a configuration, ignoring the order of mapping keys."""
    return hashlib.sha256(
        json.dumps(settings, sort_keys=True, default=str).encode()
    ).hexdigest()[:16]


def rows_fingerprint(columns: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate expression combining the row count and the sum of row hashes.

    Duplicates affect the result; row order and partitioning do not.
    """
    cols = list(map(as_column, columns))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*cols, *(col.isNull() for col in cols)).cast("decimal(20)")
    return concat_ws(":", count("*"), F.sum(row_hash))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List ``path``, ``length`` and ``modificationTime`` for data files under a path or glob, without opening them."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select("path", "length", "modificationTime")


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Fingerprint the paths, sizes and modification times of the files under ``path``, or its current version if any.

    The result changes when a file is added, removed or rewritten. Only a listing is needed, regardless of file size.
    """
    files = list_data_files(spark, find_current_version(spark, path) or path)
    return files.agg(rows_fingerprint(files.columns)).first()[0]


def refresh_output(
    spark: SparkSession, path: str, dependencies: Any, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path`` if its ``dependencies`` (settings and fingerprints) match; otherwise rebuild it."""
    version_dir = find_current_version(spark, path)
    fingerprint = settings_fingerprint(dependencies)
    if version_dir and filesystem.exists(
        spark, f"{version_dir}/_made_from_{fingerprint}.json"
    ):
        return read_files(spark, version_dir)
    with new_version(spark, path) as version_dir:
        df = write_files(build(), version_dir)
        filesystem.write_json(
            spark, f"{version_dir}/_made_from_{fingerprint}.json", dependencies
        )
    return df
