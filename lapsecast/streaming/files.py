"""Structured Streaming over a directory of incoming Parquet files."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lapsecast.sources.keyed_table import KeyedTable
from lapsecast.sources.schemas import SCHEMAS, to_ddl
from lapsecast.sources.workspace import temporary_tables

# Duplicate and late records can arrive at any time, so state is never evicted and must be kept off-heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming input directory with its trigger and rate limit settings.

    Without an ``interval`` (such as ``"5 minutes"``), the query processes the available files and then stops.
    ``state_partitions`` is fixed when the query first starts; it defaults to the session's shuffle partitions.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read incoming files as a stream, using the source table's declared schema."""
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(to_ddl(SCHEMAS[table_name]))
            .options(**read_options)
            .parquet(self.path)
        )

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query, or resume it from ``checkpoint_path``. The session configuration is restored afterwards."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        stream_conf = {
            name: spark.conf.get(name, None) or value
            for name, value in _ROCKSDB_STATE_CONF.items()
        }
        if self.state_partitions:
            stream_conf["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        previous_conf = {name: spark.conf.get(name, None) for name in stream_conf}
        try:
            _apply_conf(spark, stream_conf)
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )
        finally:
            _apply_conf(spark, previous_conf)


def _apply_conf(spark: SparkSession, conf: dict[str, str | None]) -> None:
    for name, value in conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, no matter how often or how late duplicates arrive.

    Spark shuffles all rows with the same key to one task, so each Arrow batch is deduplicated first to reduce skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[key].to_numpy(zero_copy_only=False), return_index=True)[
                    1
                ]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def create_upsert_writer(
    stream_df: DataFrame,
    table: KeyedTable,
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Create a writer that upserts each micro-batch into a keyed table exactly once."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # A batch replayed after a restart must still be fully consumed so Spark can rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_tables(table.spark):
                table.upsert(transform_batch(batch_df), batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def create_append_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Create a writer that appends each row to a Parquet table exactly once."""
    return stream_df.writeStream.format("parquet").option("path", path)
