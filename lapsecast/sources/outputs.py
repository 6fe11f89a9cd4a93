"""Versioned job outputs that are replaced atomically and never overwritten in place.

Each write creates a new numbered version under the output directory and adds a completion marker last.
Readers use the latest complete version, so a failed job leaves the previous result readable. This
requires no renames or deletes and works the same on HDFS and object stores. The owner of the
directory is responsible for cleaning up old versions.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsecast.sources import filesystem
from lapsecast.sources.csv_files import read_csv, write_csv
from lapsecast.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"
LAYOUT_FILE = "_layout.json"
_VERSION_PATTERN = re.compile(r"v([0-9]{8})-[0-9a-f]{8}")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the shared scratch directory."""
    return output_dir.rstrip("/") if output_dir else new_scratch_path(spark, "output")


def _list_version_matches(spark: SparkSession, path: str) -> list[re.Match]:
    return [
        match
        for name in filesystem.list_names(spark, path, "v*")
        if (match := _VERSION_PATTERN.fullmatch(name))
    ]


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the directories of an output's complete versions, newest first."""
    version_dirs = (
        f"{path}/{match[0]}" for match in reversed(_list_version_matches(spark, path))
    )
    return (
        version_dir
        for version_dir in version_dirs
        if filesystem.exists(spark, f"{version_dir}/{COMPLETE_MARKER}")
    )


def find_current_version(spark: SparkSession, path: str) -> str | None:
    """Return the directory of an output's latest complete version, or None if there is none."""
    return next(iter_complete_versions(spark, path), None)


def require_current_version(spark: SparkSession, path: str) -> str:
    """Like :func:`find_current_version`, but raise ``FileNotFoundError`` if there is no complete version."""
    version_dir = find_current_version(spark, path)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been written completely to {path}")
    return version_dir


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version if the block exits without error."""
    version = (
        max((int(match[1]) for match in _list_version_matches(spark, path)), default=0)
        + 1
    )
    version_dir = f"{path}/v{version:08}-{uuid.uuid4().hex[:8]}"
    yield version_dir
    filesystem.write_text(spark, f"{version_dir}/{COMPLETE_MARKER}", "")


def write_files(
    rows: DataFrame,
    directory: str,
    partition_by: Sequence[str] = (),
    csv: bool = False,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write Parquet or CSV files to a new directory, save their schema, and return a DataFrame backed by them.

    ``options`` are passed to the Parquet writer.
    """
    if csv:
        write_csv(rows, directory, partition_by)
    else:
        rows.write.options(**(options or {})).partitionBy(*partition_by).parquet(
            directory
        )
    return finalize_files(rows.sparkSession, directory, rows.schema, csv)


def finalize_files(
    spark: SparkSession, directory: str, schema: StructType, csv: bool = False
) -> DataFrame:
    """Save the schema of a fully written directory and return a DataFrame backed by its files."""
    filesystem.write_json(
        spark, f"{directory}/{LAYOUT_FILE}", {"csv": csv, "schema": schema.jsonValue()}
    )
    return _read_with_schema(spark, directory, schema, csv)


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory written by :func:`write_files`, restoring the original column types and order."""
    layout = filesystem.read_json(spark, f"{directory}/{LAYOUT_FILE}")
    return _read_with_schema(
        spark, directory, StructType.fromJson(layout["schema"]), layout["csv"]
    )


def _read_with_schema(
    spark: SparkSession, directory: str, schema: StructType, csv: bool
) -> DataFrame:
    rows = (
        read_csv(spark, directory, schema)
        if csv
        else spark.read.schema(schema).parquet(directory)
    )
    return rows if rows.columns == schema.names else rows.select(*schema.names)


def write_output(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), csv: bool = False
) -> DataFrame:
    """Write ``rows`` as a new version of the table at ``path`` and return a DataFrame backed by the new files."""
    with new_version(rows.sparkSession, path) as version_dir:
        return write_files(rows, version_dir, partition_by, csv)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_output`."""
    return read_files(spark, require_current_version(spark, path))


def read_or_build_output(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Read the table at ``path``, or build and write it with the Parquet ``options`` if no complete version exists."""
    if version_dir := find_current_version(spark, path):
        return read_files(spark, version_dir)
    with new_version(spark, path) as version_dir:
        return write_files(build(), version_dir, options=options)


def write_report(rows: DataFrame, path: str, **aggregates: Column) -> None:
    """Compute data quality metrics over ``rows``, log them and save them alongside the job's tables."""
    metrics = (
        rows.agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .first()
        .asDict()
    )
    log.info("%s: %s", path, metrics)
    with new_version(rows.sparkSession, path) as version_dir:
        filesystem.write_json(rows.sparkSession, f"{version_dir}/report.json", metrics)


def read_report(spark: SparkSession, path: str) -> dict[str, int]:
    """Read the latest metrics written by :func:`write_report`."""
    return filesystem.read_json(
        spark, f"{require_current_version(spark, path)}/report.json"
    )
