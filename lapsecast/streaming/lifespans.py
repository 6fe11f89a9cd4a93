"""Maintain each site's lifespan and current status as license extracts arrive."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsecast.operators.records import (
    SITE,
    recency_struct,
    filter_dated,
    filter_undated,
    with_dates,
)
from lapsecast.operators.sites import lifespan_aggregates
from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.streaming.files import (
    FileStreamSource,
    create_append_writer,
    deduplicate_stream,
    create_upsert_writer,
)


def lifespan_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_lifespans`."""
    return KeyedTable(spark, f"{output_dir}/site_lifespans", SITE)


def track_lifespans(
    spark: SparkSession, source: FileStreamSource, output_dir: str
) -> list[StreamingQuery]:
    """Start two queries: one upserts the sites changed by each batch, the other appends undated records to ``quarantine``.

    A site's status comes from its latest record by date, regardless of arrival order.
    """
    licenses_df = source.read(spark, "licenses")
    records_df = filter_dated(with_dates(licenses_df)).select(
        "license_id", *SITE, "issued", "term_end", "license_status"
    )
    latest_status = F.max(recency_struct("license_status"))["license_status"].alias(
        "latest_status"
    )
    sites_df = (
        deduplicate_stream(records_df, "license_id")
        .groupBy(*SITE)
        .agg(*lifespan_aggregates(), latest_status)
    )
    writers = {
        "site_lifespans": create_upsert_writer(
            sites_df, lifespan_table(spark, output_dir)
        ),
        "quarantine": create_append_writer(
            deduplicate_stream(filter_undated(licenses_df), "license_id"),
            f"{output_dir}/quarantine",
        ),
    }
    return [
        source.start(spark, writer, f"{output_dir}/progress/{name}")
        for name, writer in writers.items()
    ]
