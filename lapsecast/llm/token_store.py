"""Storage of token ids as Parquet list columns, laid out for selective reads.

Tasks write shards with one row per document. Row group and page sizes are configured explicitly and Parquet
maintains a page index, so reading specific documents, a token range or only the metadata scans little
extra data. A small shard table maps shard-local offsets to corpus-wide offsets.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    regexp_extract,
    shiftleft,
    shiftright,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from lapsecast.llm.batches import (
    rebatch_by_text_size,
    frees_memory,
    sizes_to_offsets,
    small_batches,
)
from lapsecast.llm.corpus import text_or_empty
from lapsecast.llm.tokenizing import BatchEncoder
from lapsecast.sources.outputs import (
    new_version,
    read_files,
    require_current_version,
    write_files,
)

# Row limit for broadcasting the shard offset table, which holds two integers per shard.
MAX_BROADCAST_SHARDS = 4_000_000
_MIN_SHARD_BYTES = 1 << 20
_BATCH_BYTES = 2 << 20


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token ids. ``encoding`` is ``dictionary`` (bit-packed per row group) or ``delta`` (no dictionary)."""

    encoding: str = "dictionary"
    shard_text_bytes: int = 64 << 20
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict[str, Any]:
        """Return Spark's Parquet writer options. With dictionary encoding disabled, Parquet v2 delta-encodes integers."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError("encoding must be dictionary or delta")
        return {
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenStore:
    """The output of one completed :func:`write_tokens` call."""

    rows: DataFrame
    shards: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the latest version of the store at ``path``."""
        version_dir = require_current_version(spark, path)
        return cls(
            read_files(spark, f"{version_dir}/tokens"),
            read_files(spark, f"{version_dir}/shards"),
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids`` and any ``metadata``."""
        shard_starts = self.shards.select("shard", "shard_start")
        joined = self.rows.join(
            (
                broadcast(shard_starts)
                if shard_starts.count() <= MAX_BROADCAST_SHARDS
                else shard_starts
            ),
            "shard",
        )
        other_columns = [
            name
            for name in self.rows.columns
            if name not in ("doc_id", "shard", "offset", "end_offset")
        ]
        return joined.select(
            "doc_id",
            (col("shard_start") + col("offset")).alias("start"),
            *other_columns,
        )

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the tokens at global offsets ``[start, end)`` as rows of ``doc_id``, ``start`` and ``ids``."""
        shards = self.shards.where(
            (col("shard_start") < end) & (col("shard_start") + col("n_tokens") > start)
        )
        first, last = (
            shards.select(struct("shard", "shard_start").alias("at"))
            .agg(F.min("at"), F.max("at"))
            .first()
        )
        predicate = lit(False)
        if first and start < end:
            # Compare against literals so that predicate pushdown lets the Parquet reader skip row groups and pages.
            shard = col("shard")
            ends_after_start = (shard > first.shard) | (
                col("end_offset") > start - first.shard_start
            )
            starts_before_end = (shard < last.shard) | (
                col("offset") < end - last.shard_start
            )
            predicate = (
                shard.between(first.shard, last.shard)
                & ends_after_start
                & starts_before_end
            )
        slice_start = greatest("start", lit(start))
        slice_length = least(col("start") + col("n_tokens"), lit(end)) - slice_start
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            slice_length.cast("int"),
        )
        overlapping_docs = TokenStore(self.rows.where(predicate), shards).documents()
        return overlapping_docs.select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    sort_by_id: bool = True,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
    special_as_text: bool = False,
) -> TokenStore:
    """Tokenize each text in full, append ``end_id``, and write the ids to ``path``, replacing any existing store.

    With ``sort_by_id``, documents are written in ascending ``doc_id`` order. Otherwise the input order is preserved:
    partition order or, for rows read directly from Spark-written files, the original write order. The
    ``metadata`` columns are stored in a struct, and other columns are not read. With ``special_as_text``,
    special token strings in the input are encoded as ordinary text.

    Every input row is written, including duplicates. When sorting, null ids come last and ties are broken by
    a row hash. Null or empty text produces only ``end_id``, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    tokenizer_json = Tokenizer.from_file(tokenizer_path).to_str()
    df = docs.select(
        "doc_id",
        text_or_empty(),
        *([struct(*metadata).alias("metadata")] if metadata else []),
    )
    if sort_by_id:
        df = _sort_by_doc_id(df, layout.shard_text_bytes)
    df = df.withColumn(
        "shard", spark_partition_id() if sort_by_id else _input_order_shard_id(df)
    )

    @frees_memory
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current_shard, shard_offset = None, -1, 0
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            encoder = encoder or BatchEncoder(tokenizer_json, end_id, special_as_text)
            ids = encoder.encode(batch["text"])
            n_tokens = ids.value_lengths().cast(pa.int64())
            shard_ids = (
                batch["shard"].fill_null(TaskContext.get().partitionId()).to_numpy()
            )
            offsets = shard_offset + sizes_to_offsets(n_tokens.to_numpy())
            shard_starts = np.maximum.accumulate(
                np.where(np.diff(shard_ids, prepend=current_shard), offsets[:-1], 0)
            )
            current_shard = shard_ids[-1]
            shard_offset = offsets[-1] - shard_starts[-1]
            passthrough = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            offset_columns = {
                "offset": offsets[:-1] - shard_starts,
                "end_offset": offsets[1:] - shard_starts,
            }
            yield pa.record_batch(
                {
                    **passthrough,
                    "shard": shard_ids,
                    **offset_columns,
                    "n_tokens": n_tokens,
                    "ids": ids,
                }
            )

    token_fields = StructType.fromDDL(
        "offset bigint, end_offset bigint, n_tokens bigint, ids array<int>"
    )
    encoded = df.mapInArrow(
        encode_partition, StructType([*df.drop("text").schema, *token_fields])
    )
    with new_version(spark, path) as version_dir, small_batches(spark):
        tokens_df = write_files(
            encoded, f"{version_dir}/tokens", options=layout.writer_options()
        )
        shard_sizes = tokens_df.groupBy("shard").agg(
            count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
        )
        running_total = F.sum("n_tokens").over(
            Window.partitionBy(lit(0)).orderBy("shard")
        )
        write_files(
            shard_sizes.withColumn("shard_start", running_total - col("n_tokens")),
            f"{version_dir}/shards",
        )
    return TokenStore.open(spark, path)


def _input_order_shard_id(df: DataFrame) -> Column:
    """Return a shard id for each input split (rows one task reads consecutively) that increases with input order.

    Spark bin-packs files into partitions by size, so for file sources the partition id does not reflect that
    order. The id instead combines the task number and file counter from the file name with the split's offset.

    Other sources get null, which each task replaces with its own partition id. For an in-memory table, the
    optimizer would evaluate ``spark_partition_id`` at planning time and return 0 for every row.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return lit(None).cast("bigint")
    task_id, file_counter = (
        regexp_extract(
            file_metadata.file_name, r"^part-(\d+)-.*c(\d+)\.", group
        ).try_cast("bigint")
        for group in (1, 2)
    )
    return (
        shiftleft(task_id, 40)
        + shiftleft(file_counter, 30)
        + shiftright(file_metadata.file_block_start, 6)
    )


def _sort_by_doc_id(df: DataFrame, shard_bytes: int) -> DataFrame:
    total_bytes = df.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        1,
        math.ceil(total_bytes / shard_bytes),
        min(parallelism, total_bytes // _MIN_SHARD_BYTES),
    )
    # Use the input partition id as the last range key, so that even identical rows are spread across shards.
    with_tiebreakers = df.withColumns(
        {"tie": xxhash64(*df.columns), "origin": spark_partition_id()}
    )
    sort_keys = asc_nulls_last("doc_id"), "tie"
    return (
        with_tiebreakers.repartitionByRange(n_shards, *sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select(*df.columns)
    )
