"""CSV I/O that preserves quotes, backslashes, newlines and leading and trailing whitespace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's reader cannot split multiline CSV files, so keep each file small.
ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write CSV files to a new directory, each with a header."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).partitionBy(
        *partition_by
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str | None,
    single_line: bool = False,
) -> DataFrame:
    """Read CSV files, treating empty strings as null.

    The job fails if a header does not match the schema or a value cannot be parsed as its column type.
    If ``schema`` is None, types are inferred, which requires an extra pass over the files.
    Set ``single_line`` only if no value spans lines; it lets Spark split a large file across tasks.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, multiLine=not single_line, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema, inferSchema=schema is None)
