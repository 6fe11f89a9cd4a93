"""Maintain monthly counts of new licenses and renewals per census tract as extracts arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, trunc
from pyspark.sql.streaming import StreamingQuery

from lapsecast.functions.geo import COORDINATE_COLUMNS
from lapsecast.operators.records import RECORD_KEY, filter_dated, with_dates
from lapsecast.operators.tracts import TractLocator
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.sources.workspace import materialize
from lapsecast.streaming.files import (
    FileStreamSource,
    deduplicate_stream,
    create_upsert_writer,
)

NO_TRACT = "none"

_KEY_COLUMNS = ["geoid_2010", "issue_month"]
_COUNT_COLUMNS = ["records", "new_licenses", "renewals"]


def tract_count_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_tract_counts`, sorted by month so batches can skip older months."""
    return KeyedTable(spark, f"{output_dir}/tract_monthly_counts", _KEY_COLUMNS[::-1])


def track_tract_counts(
    spark: SparkSession,
    source: FileStreamSource,
    locator: TractLocator,
    output_dir: str,
) -> StreamingQuery:
    """Start a query that counts new records by 2010 tract and issue month, no matter how late they arrive."""
    table = tract_count_table(spark, output_dir)

    def compute_updated_counts(batch_df: DataFrame) -> DataFrame:
        application_type = col("application_type")
        located_df = locator.place(materialize(batch_df), RECORD_KEY).fillna(
            {"geoid_2010": NO_TRACT}
        )
        increments_df = located_df.groupBy(_KEY_COLUMNS).agg(
            count("*"),
            count_if(application_type == "ISSUE"),
            count_if(application_type == "RENEW"),
        )
        increments_df = increments_df.toDF(*_KEY_COLUMNS, *_COUNT_COLUMNS)
        if table.last_batch() is None:
            return increments_df
        increments_df = materialize(increments_df)
        joined_df = increments_df.alias("added").join(
            table.matching(increments_df.select(*_KEY_COLUMNS)).alias("stored"),
            _KEY_COLUMNS,
            "left",
        )
        return joined_df.selectExpr(
            *_KEY_COLUMNS,
            *(
                f"added.{name} + coalesce(stored.{name}, 0) AS {name}"
                for name in _COUNT_COLUMNS
            ),
        )

    records_df = filter_dated(with_dates(source.read(spark, "licenses")))
    records_df = records_df.select(
        "license_id",
        *COORDINATE_COLUMNS,
        "application_type",
        trunc("issued", "month").alias("issue_month"),
    )
    writer = create_upsert_writer(
        deduplicate_stream(records_df, "license_id"), table, compute_updated_counts
    )
    return source.start(spark, writer, f"{output_dir}/progress/tract_monthly_counts")
