"""Read source tables from a data directory, or any table by path."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapsecast.sources import filesystem
from lapsecast.sources.large_csv import scan_csv
from lapsecast.sources.outputs import LAYOUT_FILE, find_current_version, read_files
from lapsecast.sources.schemas import SCHEMAS, to_ddl


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema.

    Looks for ``<name>.parquet``, then ``<name>.csv``, then an ingest job's output directory ``<name>``.
    """
    path = f"{data_dir}/{name}"
    schema = to_ddl(SCHEMAS[name])
    if not filesystem.exists(spark, f"{path}.parquet"):
        if filesystem.exists(spark, f"{path}.csv"):
            return scan_csv(spark, f"{path}.csv", schema)
        if version_dir := find_current_version(spark, path):
            return spark.read.schema(schema).parquet(
                version_dir, recursiveFileLookup=True
            )
    return spark.read.schema(schema).parquet(f"{path}.parquet")


def open_table(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read a job output, CSV (``.csv``, ``.csv.gz``) or Parquet path. A DataFrame is returned unchanged."""
    if isinstance(source, DataFrame):
        return source
    if source.endswith((".csv", ".csv.gz")):
        return scan_csv(spark, source, schema=None)
    if not source.endswith(".parquet"):
        source = find_current_version(spark, source) or source
        if filesystem.exists(spark, f"{source}/{LAYOUT_FILE}"):
            return read_files(spark, source)
    return spark.read.parquet(source)


def create_small_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from rows held on the driver, such as one row per fitted model."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
