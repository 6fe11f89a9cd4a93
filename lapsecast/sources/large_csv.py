"""Parallel reader for large multiline CSV files, which Spark's built-in reader cannot split across tasks."""

import csv
import io
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    format_string,
    from_csv,
    left,
    length,
    lit,
    lower,
    octet_length,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from lapsecast.sources.csv_files import CSV_OPTIONS, read_csv
from lapsecast.sources.fingerprints import list_data_files
from lapsecast.sources.quoted_text import (
    QuoteAwareCounter,
    compute_running_totals,
    concat_fragments,
    count_occurrences,
)

# Larger records are assumed to result from a stray quote and are rejected before they exhaust task memory.
MAX_RECORD_BYTES = 256 << 20

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"
_INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")


def scan_csv(spark: SparkSession, path: str, schema: str | None) -> DataFrame:
    """Read with :func:`read_csv`, or :func:`read_csv_in_splits` if a splittable file exceeds the max partition size."""
    splittable_files = list_data_files(spark, path).where(
        ~F.col("path").endswith(".gz")
    )
    if splittable_files.where(
        F.col("length") > spark._jconf.filesMaxPartitionBytes()
    ).isEmpty():
        return read_csv(spark, path, schema)
    return read_csv_in_splits(spark, path, schema)


def read_csv_in_splits(
    spark: SparkSession, path: str, schema: str | None, position: str | None = None
) -> DataFrame:
    """Read CSV files in parallel input splits. If ``position`` is set, add a row index column with that name.

    Files are read line by line. A line starts a new record if it is preceded by an even number of quotes, and
    only lines of multiline records are shuffled. Row indexes are consecutive and start at 0 in each file. Blank
    lines are skipped and empty strings become null. If ``schema`` is None, types are inferred.

    Quoting must follow RFC 4180. The job fails on a quote inside an unquoted value, a header that does not match
    the schema, or a value that cannot be parsed as its column type, so rows are never silently dropped or merged.
    """
    lines = spark.read.text(path, lineSep="\n")
    partition_schema = lines.drop("value").schema
    records = _assemble_records(lines)
    declared_schema = schema and StructType.fromDDL(schema)
    names = _validate_header(
        records,
        declared_schema
        and [
            name for name in declared_schema.names if name not in partition_schema.names
        ],
    )
    fields = [
        declared_schema[name] if declared_schema else StructField(name, StringType())
        for name in names
    ]

    options = {
        **{key: str(value) for key, value in CSV_OPTIONS.items()},
        "mode": "FAILFAST",
    }
    row_struct = from_csv(
        _escape_for_from_csv(F.col("value")), StructType(fields).toDDL(), options
    )
    parsed = records.where(F.col("_record") > 1).withColumn("_row", row_struct)
    rows = parsed.select(
        "_row.*",
        *partition_schema.names,
        *([(F.col("_record") - 2).alias(position)] if position else []),
    )
    if declared_schema:
        return rows.to(
            declared_schema.add(position, "long") if position else declared_schema
        )
    return _with_inferred_types(rows, names)


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records: the text in ``value``, a 1-based ``_record`` number and any partition columns."""
    value = F.col("value")
    is_non_empty = ~value.isin("", "\r")
    fragments, file_totals = compute_running_totals(
        lines,
        count_occurrences(value, '"'),
        {"_record": QuoteAwareCounter(is_non_empty, lit(0))},
    )
    if malformed_file := file_totals.where("_ends_quoted").first():
        raise ValueError(
            f"{malformed_file['_file']} ends inside a quoted value: it is cut off, or has a stray quote"
        )

    record_keys = [*lines.drop("value").columns, "_file", "_record"]
    is_multiline = F.col("_starts_quoted") | F.col("_ends_quoted")
    multiline_groups = fragments.where(is_multiline).groupBy(*record_keys)
    record_sizes = multiline_groups.agg(F.sum(octet_length(value) + 1).alias("bytes"))
    if oversized_record := record_sizes.where(
        F.col("bytes") > MAX_RECORD_BYTES
    ).first():
        raise ValueError(
            "record {_record} of {_file} has a stray quote, or {bytes} bytes".format_map(
                oversized_record
            )
        )
    error_message = format_string(
        "record %d of %s has a stray quote", "_record", "_file"
    )
    multiline_records = multiline_groups.agg(concat_fragments("\n").alias("value"))
    multiline_records = multiline_records.withColumn(
        "value",
        when(value.rlike(_VALID_RECORD_PATTERN), value).otherwise(
            raise_error(error_message)
        ),
    )
    records = (
        fragments.where(~is_multiline & is_non_empty)
        .select(*record_keys, "value")
        .union(multiline_records)
    )
    return records.withColumn(
        "value",
        when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value),
    )


def _escape_for_from_csv(record: Column) -> Column:
    """Quote all values in records containing U+FFFF, which ``from_csv`` treats as a record terminator if unquoted."""
    all_quoted = regexp_replace(record, r'"((?:[^"]++|"")*+)"|([^",]++)', '"$1$2"')
    return when(record.contains("\uffff"), all_quoted).otherwise(record)


def _validate_header(
    records: DataFrame, expected_names: Sequence[str] | None
) -> Sequence[str]:
    """Check that all file headers match each other and the schema, ignoring case, and return the column names."""
    for (line,) in (
        records.where(F.col("_record") == 1)
        .select("value")
        .distinct()
        .toLocalIterator()
    ):
        names = next(csv.reader(io.StringIO(line, newline="")))
        expected_names = expected_names or names
        if list(map(str.lower, names)) != list(map(str.lower, expected_names)):
            raise ValueError(
                f"the CSV header {line!r} differs from the columns {', '.join(expected_names)}"
            )
    if not expected_names:
        raise ValueError("there is no CSV header to take the columns from")
    return expected_names


def _with_inferred_types(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast each string column to the first candidate type that is valid for all its non-null values."""

    def all_castable(col: Column, dtype: str) -> Column:
        # Casts alone are too lenient: they accept "y" as a boolean and a timestamp as a date.
        matches_format = {
            "boolean": lower(col).isin("true", "false"),
            "date": length(col) == 10,
        }.get(dtype, lit(True))
        return bool_and(
            when(col.isNotNull(), matches_format & col.try_cast(dtype).isNotNull())
        )

    string_cols = [rows[i] for i in range(len(names))]
    type_exprs = (
        coalesce(*(when(all_castable(col, dtype), dtype) for dtype in _INFERRED_TYPES))
        for col in string_cols
    )
    dtypes = rows.agg(*type_exprs).first()
    return rows.withColumns(
        {
            name: col.cast(dtype)
            for name, col, dtype in zip(names, string_cols, dtypes)
            if dtype
        }
    )
